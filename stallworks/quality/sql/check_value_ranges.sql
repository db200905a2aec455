SELECT
    'order_reviews' AS table_name, 'review_score' AS column_name, order_id, review_id,
    CAST(review_score AS DOUBLE) AS bad_value
FROM order_reviews WHERE review_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'order_items', 'price', order_id, NULL, price FROM order_items WHERE price < 0
UNION ALL
SELECT 'order_items', 'freight_value', order_id, NULL, freight_value
FROM order_items WHERE freight_value < 0
UNION ALL
SELECT 'order_payments', 'payment_value', order_id, NULL, payment_value
FROM order_payments WHERE payment_value < 0
