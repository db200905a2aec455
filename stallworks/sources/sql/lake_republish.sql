SELECT
    table_name,
    row_count AS rows_before,
    count(*) FILTER (is_data) AS rows_after,
    rows_after AS rows_after_rerun
FROM source_row_counts
LEFT JOIN table_records USING (table_name)
GROUP BY table_name, row_count
