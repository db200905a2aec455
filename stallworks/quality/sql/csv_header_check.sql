WITH files AS (
    SELECT
        file_path, table_name,
        any_value([lower(coalesce(cell, '')) FOR cell IN cells])
            FILTER (record_no = 0 AND without_mark <> '') AS found,
        count(*) FILTER (is_data) AS data_records
    FROM table_records
    GROUP BY file_path, table_name
), headers AS (
    SELECT table_name, list(column_name ORDER BY ordinal) AS declared
    FROM source_columns
    GROUP BY table_name
)
SELECT
    file_path, table_name,
    CASE
        WHEN found IS NULL THEN 'missing'
        WHEN found = declared THEN 'ok'
        WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
        ELSE 'different'
    END AS verdict,
    data_records
FROM files
JOIN headers USING (table_name)
