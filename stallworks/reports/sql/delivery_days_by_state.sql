SELECT
    customer_state, count(delivery_days) AS delivered_count, avg(delivery_days) AS avg_delivery_days
FROM fct_orders
GROUP BY customer_state
