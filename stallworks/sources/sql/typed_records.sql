SELECT table_name, list(value ORDER BY ordinal) AS cells
FROM typed_cells
GROUP BY table_name, file_path, record_no
