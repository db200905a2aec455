SELECT model, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id FROM stg_sellers
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'fct_orders', 'order_id', order_id FROM fct_orders
) AS key_values (model, column_name, key_value)
GROUP BY ALL
HAVING count(*) > 1
