SELECT * EXCLUDE (review_comment_title, review_comment_message)
FROM order_reviews
WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
