SELECT
    'stg_orders' AS model, 'order_status' AS column_name,
    order_status AS bad_value, count(*) AS row_count
FROM stg_orders
WHERE order_status NOT IN (SELECT status FROM accepted_statuses)
GROUP BY order_status
UNION ALL
SELECT 'order_reviews', 'review_score', CAST(review_score AS VARCHAR), count(*)
FROM order_reviews
WHERE review_score NOT IN (1, 2, 3, 4, 5)
GROUP BY review_score
