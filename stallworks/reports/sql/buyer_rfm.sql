WITH paid_orders AS (
    SELECT
        customer_unique_id, order_id, max(order_purchase_date) AS purchase_date,
        (SELECT sum(payment_value) FROM stg_order_payments WHERE order_id = placed.order_id) AS paid
    FROM buyer_orders AS placed
    WHERE order_purchase_date IS NOT NULL
    GROUP BY customer_unique_id, order_id
), buyers AS (
    SELECT
        customer_unique_id,
        max(max(purchase_date)) OVER () - max(purchase_date) AS recency_days,
        count(*) AS order_count,
        round(coalesce(sum(paid), 0), 2) AS spend
    FROM paid_orders
    GROUP BY customer_unique_id
)
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER)
        AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers
