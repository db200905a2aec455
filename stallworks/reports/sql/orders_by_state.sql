SELECT customer_state, count(*) AS order_count FROM fct_orders GROUP BY customer_state
