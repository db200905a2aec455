SELECT
    CAST(floor(distance_km / 100) * 100 AS INTEGER) AS band_km,
    count(*) AS item_count,
    avg(freight_value) AS avg_freight,
    avg(delivery_days) AS avg_delivery_days
FROM stg_order_items
JOIN stg_orders USING (order_id)
JOIN stg_customers USING (customer_id)
JOIN stg_sellers USING (seller_id)
LEFT JOIN zip_distances USING (customer_zip_code_prefix, seller_zip_code_prefix)
GROUP BY band_km
