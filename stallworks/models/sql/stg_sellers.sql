SELECT sellers.* REPLACE (title_cased AS seller_city, upper(seller_state) AS seller_state)
FROM sellers
LEFT JOIN title_cased_cities ON city = seller_city
WHERE seller_id IS NOT NULL
