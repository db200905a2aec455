WITH compared AS (
    SELECT
        table_name, column_name,
        old.row_count AS rows_before,
        new.row_count AS rows_after,
        old.null_count / nullif(rows_before, 0) AS null_share_before,
        new.null_count / nullif(rows_after, 0) AS null_share_after,
        (old.null_count + new.null_count) / nullif(rows_before + rows_after, 0) AS pooled
    FROM source_null_counts AS old
    JOIN csv_to_parquet_lake AS new USING (table_name, column_name)
)
SELECT
    * EXCLUDE (pooled),
    CASE WHEN rows_before = 0 OR rows_after = 0 THEN rows_before > 0
    ELSE abs(null_share_after - null_share_before)
        > 0.01 + 4 * sqrt(pooled * (1 - pooled) * (1 / rows_before + 1 / rows_after))
    END AS has_drifted
FROM compared
