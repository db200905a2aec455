SELECT
    product_category_name_english,
    count(*) AS item_count, sum(total_item_value) AS revenue, sum(price) AS price_revenue
FROM fct_order_items
GROUP BY product_category_name_english
