WITH sales AS (
    SELECT DISTINCT order_id, seller_id FROM stg_order_items WHERE seller_id IS NOT NULL
), purchases AS (
    SELECT order_id, seller_id, min(order_purchase_timestamp) AS purchased_at
    FROM sales
    JOIN shop_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY order_id, seller_id
), answers AS (
    SELECT seller_id AS reviewed_seller, review_score, review_answer_timestamp
    FROM sales
    JOIN stg_order_reviews USING (order_id)
)
SELECT
    order_id, seller_id, purchased_at,
    count(review_score) AS prior_reviews, avg(review_score) AS prior_avg_score
FROM purchases
LEFT JOIN answers ON reviewed_seller = seller_id AND review_answer_timestamp < purchased_at
GROUP BY order_id, seller_id, purchased_at
