SELECT
    customer_state,
    CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
    count(*) AS delivered_count,
    count(*) FILTER (delay_days > 0) AS late_count,
    late_count / delivered_count AS late_share,
    avg(delay_days) FILTER (delay_days > 0) AS avg_days_late
FROM order_delays
WHERE order_purchase_date IS NOT NULL AND delay_days IS NOT NULL
GROUP BY customer_state, purchase_month
