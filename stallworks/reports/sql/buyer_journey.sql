WITH steps AS (
    SELECT customer_unique_id, order_id, event_no, event_name, event_time
    FROM buyer_orders, LATERAL (
        VALUES
            (1, 'purchased', order_purchase_timestamp),
            (2, 'approved', order_approved_at),
            (3, 'shipped', order_delivered_carrier_date),
            (4, 'delivered', order_delivered_customer_date)
    ) AS happened (event_no, event_name, event_time)
    UNION
    SELECT customer_unique_id, order_id, 5, 'reviewed', review_answer_timestamp
    FROM buyer_orders
    JOIN stg_order_reviews USING (order_id)
)
SELECT
    customer_unique_id, row_number() OVER journey AS step_no, order_id, event_name, event_time,
    (epoch_us(event_time) - lag(epoch_us(event_time)) OVER journey) / 3.6e9 AS hours_since_previous
FROM steps
WHERE event_time IS NOT NULL
WINDOW journey AS (PARTITION BY customer_unique_id ORDER BY event_time, event_no, order_id)
