SELECT
    file_path,
    file_path LIKE 'raw/%.csv' AS landed,
    (SELECT min(table_name) FROM table_records WHERE file_path = raw_csv.file_path) AS table_name,
    count(*) AS record_count,
    CASE WHEN landed THEN CAST(sum(strlen(record_text) + 1) AS BIGINT) END AS byte_count
FROM raw_csv
GROUP BY file_path
