SELECT order_purchase_date AS purchase_date, customer_state, count(DISTINCT order_id) AS order_count
FROM stg_orders
LEFT JOIN stg_customers USING (customer_id)
WHERE order_purchase_date IS NOT NULL
GROUP BY purchase_date, customer_state
