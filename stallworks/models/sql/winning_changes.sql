SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id, changed_at, is_deleted
FROM order_changes
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
