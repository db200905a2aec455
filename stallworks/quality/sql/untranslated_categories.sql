SELECT
    product_category_name,
    count(DISTINCT product_id) AS product_count,
    count(order_id) AS item_count,
    coalesce(sum(total_item_value), 0) AS revenue
FROM (SELECT DISTINCT product_id, product_category_name FROM products WHERE product_id IS NOT NULL)
ANTI JOIN (SELECT * FROM category_translation WHERE product_category_name_english IS NOT NULL)
    USING (product_category_name)
LEFT JOIN stg_order_items USING (product_id)
GROUP BY product_category_name
