SELECT
    *,
    record_no <> 0 AND record_text <> '' AS is_data,
    [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(without_mark || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
FROM (
    SELECT
        *,
        regexp_extract(file_path, '^raw/([^/]+)/[^/]*\.csv$', 1) AS table_name,
        if(record_no = 0, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) AS without_mark
    FROM raw_csv
)
WHERE table_name IN (SELECT table_name FROM source_columns)
