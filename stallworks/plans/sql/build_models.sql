SELECT
    model,
    if(model LIKE 'stg%', 'staging', 'marts') AS layer,
    if(model LIKE 'stg%', 'view', 'table') AS materialization,
    row_count
FROM (
    SELECT 'stg_orders' AS model, count(*) AS row_count FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', count(*) FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', count(*) FROM stg_order_reviews
    UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_sellers', count(*) FROM stg_sellers
    UNION ALL SELECT 'stg_products', count(*) FROM stg_products
    UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', count(*) FROM fct_order_items
)
