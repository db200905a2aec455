WITH monthly AS (
    SELECT
        product_category_name_english AS category, purchase_month,
        sum(total_item_value) AS revenue
    FROM monthly_item_facts
    WHERE purchase_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    category AS product_category_name_english, purchase_month, revenue,
    revenue / (
        SELECT nullif(revenue, 0) FROM monthly
        WHERE category IS NOT DISTINCT FROM this.category
            AND purchase_month = this.purchase_month - INTERVAL 1 MONTH
    ) AS month_ratio,
    revenue / (
        SELECT nullif(revenue, 0) FROM monthly
        WHERE category IS NOT DISTINCT FROM this.category
            AND purchase_month = this.purchase_month - INTERVAL 1 YEAR
    ) AS year_ratio,
    sum(revenue) OVER (PARTITION BY category ORDER BY purchase_month) AS running_revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY purchase_month), 0) AS market_share
FROM monthly AS this
