WITH sold AS (
    SELECT
        *,
        (SELECT min(order_delivered_carrier_date) FROM shop_orders WHERE order_id = item.order_id)
            AS handover,
        (SELECT avg(review_score) FROM stg_order_reviews WHERE order_id = item.order_id) AS score,
        row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS is_first_of_order
    FROM valid_items AS item
    WHERE seller_id IS NOT NULL
)
SELECT
    seller_id,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    sum(price + freight_value) AS revenue,
    avg(CAST(handover > shipping_limit_date AS INTEGER)) AS late_handover_share,
    avg(score) FILTER (is_first_of_order) AS avg_review_score
FROM sold
GROUP BY seller_id
