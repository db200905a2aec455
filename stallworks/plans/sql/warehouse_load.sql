SELECT
    'shop_orders' AS table_name,
    CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS partition_day,
    count(*) AS row_count
FROM shop_orders
GROUP BY partition_day
UNION ALL
SELECT table_name, NULL, row_count FROM source_row_counts WHERE table_name <> 'shop_orders'
