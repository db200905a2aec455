-- One row per record and declared column. `value` is the cell's text if it fits the column's type.
SELECT
    file_path, record_no, table_name, column_name, ordinal, cells[ordinal] AS cell,
    CASE WHEN CASE column_type
        WHEN 'int'
            THEN regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL
        WHEN 'double'
            THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf')
        WHEN 'time'
            THEN strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell
        ELSE true
    END THEN cell END AS value
FROM table_records
JOIN source_columns USING (table_name)
WHERE is_data
