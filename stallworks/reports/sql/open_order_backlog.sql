WITH pursued AS (
    SELECT customer_state, order_purchase_date, delivery_date
    FROM order_delays
    WHERE order_purchase_date IS NOT NULL
        AND coalesce(delivery_days, 0) >= 0
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT CAST(unnest(
        generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY)
    ) AS DATE) AS calendar_day
    FROM pursued
)
SELECT
    customer_state, calendar_day,
    count(*) FILTER (order_purchase_date = calendar_day) AS placed_count,
    count(*) FILTER (delivery_date = calendar_day) AS delivered_count,
    count(*) FILTER (
        order_purchase_date <= calendar_day
        AND (delivery_date IS NULL OR delivery_date > calendar_day)
    ) AS open_count
FROM pursued, calendar
GROUP BY customer_state, calendar_day
