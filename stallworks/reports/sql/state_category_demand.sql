WITH bought AS (
    SELECT customer_state, product_category_name_english, sum(total_item_value) AS revenue
    FROM fct_order_items
    JOIN fct_orders USING (order_id)
    WHERE customer_state IS NOT NULL AND product_category_name_english IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT customer_state, product_category_name_english, coalesce(revenue, 0) AS revenue
    FROM (SELECT DISTINCT customer_state FROM bought)
    JOIN (SELECT DISTINCT product_category_name_english FROM bought) ON true
    LEFT JOIN bought USING (customer_state, product_category_name_english)
)
SELECT
    *,
    revenue / nullif(sum(revenue) OVER (PARTITION BY customer_state), 0) AS state_share,
    state_share * sum(revenue) OVER ()
        / nullif(sum(revenue) OVER (PARTITION BY product_category_name_english), 0) AS demand_index
FROM grid
