SELECT
    model, key_value, row_count,
    count(*) AS item_count,
    count(*) * (row_count - 1) AS surplus_items,
    sum(total_item_value) * (row_count - 1) AS surplus_revenue
FROM (
    SELECT 'stg_products', product_id, total_item_value FROM stg_order_items
    UNION ALL SELECT 'stg_sellers', seller_id, total_item_value FROM stg_order_items
    UNION ALL SELECT 'stg_orders', order_id, total_item_value FROM stg_order_items
) AS sales (model, key_value, total_item_value)
JOIN check_unique_keys USING (model, key_value)
GROUP BY model, key_value, row_count
