SELECT
    stg_order_items.*,
    product_category_name_english, seller_city, seller_state,
    CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS order_purchase_date,
    order_status
FROM stg_order_items
LEFT JOIN stg_products USING (product_id)
LEFT JOIN stg_sellers USING (seller_id)
LEFT JOIN (SELECT * FROM orders_upsert WHERE customer_id IS NOT NULL) USING (order_id)
