SELECT
    term,
    count(*) AS review_count,
    count(*) FILTER (review_score <= 2) AS low_count,
    avg(review_score) AS avg_score
FROM order_reviews, unnest(list_distinct(flatten([
    regexp_extract_all(lower(nfc_normalize(coalesce(part, ''))), '\p{L}+')
    FOR part IN [review_comment_title, review_comment_message]
]))) AS terms (term)
WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
GROUP BY term
HAVING count(*) >= 5
