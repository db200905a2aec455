SELECT
    product_category_name_english,
    CAST(row_number() OVER (
        PARTITION BY product_category_name_english
        ORDER BY round(sum(total_item_value), 2) DESC, product_id
    ) AS INTEGER) AS product_rank,
    product_id, count(*) AS item_count, round(sum(total_item_value), 2) AS revenue
FROM fct_order_items
WHERE product_category_name_english IS NOT NULL
GROUP BY product_category_name_english, product_id
QUALIFY product_rank <= 10
