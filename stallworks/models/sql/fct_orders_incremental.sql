SELECT
    order_id, customer_id, order_status, order_purchase_timestamp,
    CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS order_purchase_date,
    order_delivered_customer_date, order_estimated_delivery_date,
    CAST(timezone('UTC', order_delivered_customer_date) AS DATE) - order_purchase_date
        AS delivery_days,
    customer_city, customer_state,
    (SELECT sum(payment_value) FROM stg_order_payments WHERE order_id = placed.order_id)
        AS total_payment_value,
    (SELECT nullif(count(*), 0) FROM stg_order_payments WHERE order_id = placed.order_id)
        AS payment_count,
    (SELECT avg(review_score) FROM stg_order_reviews WHERE order_id = placed.order_id)
        AS avg_review_score
FROM orders_upsert AS placed
LEFT JOIN stg_customers USING (customer_id)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
