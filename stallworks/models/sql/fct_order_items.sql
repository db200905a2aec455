SELECT
    stg_order_items.*,
    product_category_name_english, seller_city, seller_state, order_purchase_date, order_status
FROM stg_order_items
LEFT JOIN stg_products USING (product_id)
LEFT JOIN stg_sellers USING (seller_id)
LEFT JOIN stg_orders USING (order_id)
