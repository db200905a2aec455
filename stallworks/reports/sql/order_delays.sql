SELECT
    *,
    CAST(timezone('UTC', order_delivered_customer_date) AS DATE) AS delivery_date,
    delivery_date - CAST(timezone('UTC', order_estimated_delivery_date) AS DATE) AS delay_days
FROM fct_orders
