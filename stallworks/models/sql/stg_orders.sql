SELECT
    *,
    CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS order_purchase_date,
    CAST(timezone('UTC', order_delivered_customer_date) AS DATE) - order_purchase_date
        AS delivery_days
FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
