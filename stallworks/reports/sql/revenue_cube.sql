SELECT
    CAST(grouping(purchase_month, product_category_name_english, seller_state) AS INTEGER)
        AS total_level,
    purchase_month, product_category_name_english, seller_state,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(total_item_value) AS revenue
FROM monthly_item_facts
GROUP BY CUBE (purchase_month, product_category_name_english, seller_state)
HAVING count(*) > 0
