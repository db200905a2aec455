SELECT
    customer_zip_code_prefix,
    customer_count,
    first(seller_zip_code_prefix ORDER BY distance_km, seller_zip_code_prefix)
        AS nearest_seller_zip,
    min(distance_km) AS distance_km,
    count(DISTINCT seller_id) FILTER (distance_km <= 50) AS sellers_within_50km
FROM (
    SELECT customer_zip_code_prefix, count(DISTINCT customer_id) AS customer_count
    FROM stg_customers
    JOIN zip_centroids ON zip_code_prefix = customer_zip_code_prefix
    GROUP BY customer_zip_code_prefix
)
LEFT JOIN (SELECT * FROM zip_distances JOIN stg_sellers USING (seller_zip_code_prefix))
    USING (customer_zip_code_prefix)
GROUP BY customer_zip_code_prefix, customer_count
