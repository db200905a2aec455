SELECT
    purchase_month, product_category_name_english,
    count(*) AS item_count, sum(total_item_value) AS revenue
FROM monthly_item_facts
GROUP BY purchase_month, product_category_name_english
