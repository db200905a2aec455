SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, order_purchase_date) AS INTEGER) AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers,
    max(active_buyers) OVER (PARTITION BY cohort_month) AS cohort_size,
    active_buyers / cohort_size AS retention
FROM (
    SELECT
        *,
        CAST(date_trunc('month', min(order_purchase_date) OVER buyer) AS DATE) AS cohort_month
    FROM buyer_orders
    WHERE order_purchase_date IS NOT NULL
    WINDOW buyer AS (PARTITION BY customer_unique_id)
)
GROUP BY cohort_month, months_since
