SELECT customers.* REPLACE (title_cased AS customer_city, upper(customer_state) AS customer_state)
FROM customers
LEFT JOIN title_cased_cities ON city = customer_city
WHERE customer_id IS NOT NULL
