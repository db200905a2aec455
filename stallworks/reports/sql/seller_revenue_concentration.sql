SELECT
    *,
    row_number() OVER ranking AS seller_rank,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT seller_id, round(sum(total_item_value), 2) AS revenue
    FROM stg_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
