SELECT
    product_id,
    product_category_name,
    coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
    COLUMNS('_(g|cm)$')
FROM products
LEFT JOIN category_translation USING (product_category_name)
WHERE product_id IS NOT NULL
