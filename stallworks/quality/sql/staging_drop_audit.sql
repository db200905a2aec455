SELECT
    table_name, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM (
    SELECT 'shop_orders', CASE
        WHEN order_id IS NULL THEN 'order_id'
        WHEN customer_id IS NULL THEN 'customer_id'
        ELSE 'kept'
    END FROM shop_orders
    UNION ALL SELECT 'order_items', CASE
        WHEN order_id IS NULL THEN 'order_id'
        WHEN coalesce(price < 0 OR CAST(price AS VARCHAR) LIKE '%nan', true) THEN 'price'
        WHEN coalesce(freight_value < 0 OR CAST(freight_value AS VARCHAR) LIKE '%nan', true)
            THEN 'freight_value'
        ELSE 'kept'
    END FROM order_items
    UNION ALL SELECT 'order_payments', CASE
        WHEN order_id IS NULL THEN 'order_id'
        WHEN coalesce(payment_value < 0 OR CAST(payment_value AS VARCHAR) LIKE '%nan', true)
            THEN 'payment_value'
        ELSE 'kept'
    END FROM order_payments
    UNION ALL SELECT 'order_reviews', CASE
        WHEN order_id IS NULL THEN 'order_id'
        WHEN review_score BETWEEN 1 AND 5 THEN 'kept'
        ELSE 'review_score'
    END FROM order_reviews
    UNION ALL SELECT 'customers', if(customer_id IS NULL, 'customer_id', 'kept') FROM customers
    UNION ALL SELECT 'sellers', if(seller_id IS NULL, 'seller_id', 'kept') FROM sellers
    UNION ALL SELECT 'products', if(product_id IS NULL, 'product_id', 'kept') FROM products
) AS judged (table_name, outcome)
GROUP BY table_name, outcome
