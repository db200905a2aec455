SELECT
    order_id, item_cents, paid_cents,
    coalesce(paid_cents, 0) - coalesce(item_cents, 0) AS difference_cents,
    CASE
        WHEN paid_cents IS NULL THEN 'no_payment'
        WHEN item_cents IS NULL THEN 'no_items'
        WHEN paid_cents > item_cents THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM (
    SELECT order_id, CAST(round(sum(total_item_value) * 100) AS BIGINT) AS item_cents
    FROM stg_order_items GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, CAST(round(sum(payment_value) * 100) AS BIGINT) AS paid_cents
    FROM stg_order_payments GROUP BY order_id
) USING (order_id)
WHERE item_cents IS DISTINCT FROM paid_cents
