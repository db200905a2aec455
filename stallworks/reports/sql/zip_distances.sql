SELECT
    here.zip_code_prefix AS customer_zip_code_prefix,
    there.zip_code_prefix AS seller_zip_code_prefix,
    2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(there.lat - here.lat) / 2), 2)
        + cos(radians(here.lat)) * cos(radians(there.lat))
            * pow(sin(radians(there.lng - here.lng) / 2), 2)
    ))) AS distance_km
FROM zip_centroids AS here
JOIN zip_centroids AS there ON there.zip_code_prefix IN (SELECT seller_zip_code_prefix FROM sellers)
