WITH ranges AS (
    SELECT seller_id, product_id, count(*) OVER (PARTITION BY seller_id) AS size
    FROM stg_order_items
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY seller_id, product_id
    QUALIFY size >= 3
)
SELECT
    one.seller_id AS seller_a,
    other.seller_id AS seller_b,
    count(*) AS shared_products,
    count(*) / (one.size + other.size - count(*)) AS similarity
FROM ranges AS one
JOIN ranges AS other ON one.product_id = other.product_id AND one.seller_id < other.seller_id
GROUP BY seller_a, seller_b, one.size, other.size
HAVING similarity >= 0.5
