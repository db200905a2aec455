-- NaN is matched as text: DuckDB answers isnan() from Parquet statistics, which leave NaN out.
SELECT *
FROM order_items
WHERE order_id IS NOT NULL
    AND price >= 0 AND CAST(price AS VARCHAR) NOT LIKE '%nan'
    AND freight_value >= 0 AND CAST(freight_value AS VARCHAR) NOT LIKE '%nan'
