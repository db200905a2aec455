SELECT
    delay_days,
    count(*) AS order_count,
    count(avg_review_score) AS reviewed_count,
    avg(avg_review_score) AS mean_score,
    count(*) FILTER (avg_review_score <= 2) / nullif(reviewed_count, 0) AS low_share
FROM order_delays
GROUP BY delay_days
