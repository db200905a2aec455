SELECT
    order_id, customer_id, order_status, order_purchase_timestamp, order_purchase_date,
    order_delivered_customer_date, order_estimated_delivery_date, delivery_days,
    customer_city, customer_state,
    (SELECT sum(payment_value) FROM stg_order_payments WHERE order_id = placed.order_id)
        AS total_payment_value,
    (SELECT nullif(count(*), 0) FROM stg_order_payments WHERE order_id = placed.order_id)
        AS payment_count,
    (SELECT avg(review_score) FROM stg_order_reviews WHERE order_id = placed.order_id)
        AS avg_review_score
FROM stg_orders AS placed
LEFT JOIN stg_customers USING (customer_id)
