SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE product_id IS NOT NULL
