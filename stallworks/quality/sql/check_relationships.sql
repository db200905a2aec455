SELECT 'fct_orders' AS model, 'customer_id' AS column_name, customer_id AS missing_key, order_id
FROM fct_orders
ANTI JOIN stg_customers USING (customer_id)
UNION ALL
SELECT 'fct_order_items', 'order_id', order_id, order_id
FROM fct_order_items
ANTI JOIN fct_orders USING (order_id)
