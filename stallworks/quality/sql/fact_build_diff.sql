WITH builds AS (
    SELECT * REPLACE (
        printf('%.8e', total_payment_value) AS total_payment_value,
        printf('%.8e', avg_review_score) AS avg_review_score
    )
    FROM (
        SELECT *, 1 AS old, 0 AS new FROM fct_orders
        UNION ALL SELECT *, 0, 1 FROM fct_orders_incremental
    )
),
orders AS (
    SELECT order_id, sum(old)::BIGINT AS old_rows, sum(new)::BIGINT AS new_rows
    FROM (SELECT * EXCLUDE (old, new), sum(old) AS old, sum(new) AS new FROM builds GROUP BY ALL)
    GROUP BY order_id
    HAVING bool_or(old <> new)
),
restated AS (
    SELECT DISTINCT order_id, name
    FROM (SELECT order_id, old, COLUMNS(* EXCLUDE (order_id, old, new))::VARCHAR FROM builds)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (order_id, old))))
    GROUP BY order_id, name, cell
    HAVING min(old) = max(old)
)
SELECT
    order_id,
    CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS difference,
    old_rows,
    new_rows,
    coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL AND old_rows * new_rows > 0), [])
        AS changed_columns
FROM orders
LEFT JOIN restated USING (order_id)
GROUP BY order_id, old_rows, new_rows
