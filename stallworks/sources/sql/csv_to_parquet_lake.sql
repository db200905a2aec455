SELECT
    table_name, column_name,
    count(record_no) AS row_count,
    count(record_no) - count(value) AS null_count
FROM source_columns
LEFT JOIN typed_cells USING (table_name, column_name)
GROUP BY table_name, column_name
