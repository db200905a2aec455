SELECT
    purchase_month,
    count(*) AS item_count, sum(total_item_value) AS revenue, sum(price) AS price_revenue
FROM monthly_item_facts
GROUP BY purchase_month
