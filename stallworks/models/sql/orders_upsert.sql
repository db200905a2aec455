SELECT *, CAST(NULL AS BIGINT) AS change_id
FROM shop_orders
ANTI JOIN winning_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE (changed_at, is_deleted) FROM winning_changes WHERE NOT is_deleted
