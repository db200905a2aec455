WITH judged AS (
    SELECT
        *,
        len(cells) - (SELECT count(*) FROM source_columns WHERE table_name = record.table_name)
            AS surplus,
        (
            SELECT arg_min(column_name, ordinal)
            FROM typed_cells
            WHERE file_path = record.file_path AND record_no = record.record_no
                AND cell IS NOT NULL AND value IS NULL
        ) AS bad_column
    FROM table_records AS record
    WHERE is_data
)
SELECT
    file_path, record_no, table_name,
    CASE sign(surplus) WHEN -1 THEN 'too_few_cells' WHEN 1 THEN 'too_many_cells' ELSE 'bad_cell' END
        AS reason,
    CASE WHEN surplus = 0 THEN bad_column END AS first_bad_column,
    record_text
FROM judged
WHERE surplus <> 0 OR bad_column IS NOT NULL
