SELECT
    cells[1] AS review_id,
    cells[2] AS order_id,
    CAST(cells[3] AS INTEGER) AS review_score,
    cells[4] AS review_comment_title,
    cells[5] AS review_comment_message,
    CAST(cells[6] || '+00' AS TIMESTAMPTZ) AS review_creation_date,
    CAST(cells[7] || '+00' AS TIMESTAMPTZ) AS review_answer_timestamp
FROM typed_records
WHERE table_name = 'order_reviews'
