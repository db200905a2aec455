SELECT customer_unique_id, stg_orders.*
FROM stg_orders
JOIN customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
