SELECT
    city,
    coalesce(array_to_string([
        CASE
            WHEN i = 1 OR regexp_matches(city[i - 1], '[\s\v\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]')
            THEN upper(city[i])
            ELSE lower(city[i])
        END
        FOR i IN range(1, length(city) + 1)
    ], ''), '') AS title_cased
FROM (SELECT customer_city AS city FROM customers UNION SELECT seller_city FROM sellers)
WHERE city IS NOT NULL
