SELECT
    *,
    first(spelling) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, spelling)
        AS preferred_spelling
FROM (
    SELECT
        trim(upper(found_state), ' ') AS state,
        spelling,
        trim(regexp_replace(lower(strip_accents(spelling)), '[^\p{L}\p{Nd}]+', ' ', 'g'))
            AS city_key,
        count(*) AS row_count
    FROM (
        SELECT customer_city AS spelling, customer_state AS found_state FROM customers
        UNION ALL SELECT seller_city, seller_state FROM sellers
        UNION ALL SELECT geolocation_city, geolocation_state FROM geolocation
    )
    GROUP BY ALL
)
WHERE state <> '' AND city_key <> ''
