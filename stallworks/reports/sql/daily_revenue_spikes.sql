WITH calendar AS (
    SELECT CAST(unnest(
        generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY)
    ) AS DATE) AS purchase_date
    FROM fct_order_items
), daily AS (
    SELECT purchase_date, coalesce(sum(total_item_value), 0) AS revenue
    FROM calendar
    LEFT JOIN fct_order_items ON order_purchase_date = purchase_date
    GROUP BY purchase_date
)
SELECT
    *,
    CASE WHEN count(*) OVER four_weeks = 28 THEN avg(revenue) OVER four_weeks END AS baseline,
    coalesce(revenue > 2 * baseline, false) AS is_spike
FROM daily
WINDOW four_weeks AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
