SELECT DISTINCT
    placed.order_id, order_purchase_timestamp, review_id, review_score, review_answer_timestamp
FROM shop_orders AS placed
LEFT JOIN stg_order_reviews AS answered
    ON answered.order_id = placed.order_id
    AND epoch_us(review_answer_timestamp) - epoch_us(order_purchase_timestamp)
        BETWEEN 0 AND 720 * 3.6e9
WHERE placed.order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
