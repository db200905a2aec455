WITH changes AS (
    SELECT * FROM order_changes WHERE order_id IS NOT NULL
), promises AS (
    SELECT
        order_id,
        timezone('UTC', date_trunc('day', timezone('UTC', order_estimated_delivery_date))
            + INTERVAL 1 DAY) AS deadline
    FROM changes
    WHERE NOT is_deleted AND order_status = 'created' AND order_estimated_delivery_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1
), closes AS (
    SELECT order_id, min(changed_at) AS closed_at
    FROM changes
    WHERE is_deleted OR order_status IN ('delivered', 'canceled', 'unavailable')
    GROUP BY order_id
)
SELECT order_id, deadline, closed_at
FROM promises
LEFT JOIN closes USING (order_id)
WHERE deadline <= (SELECT max(changed_at) FROM changes) AND coalesce(closed_at >= deadline, true)
