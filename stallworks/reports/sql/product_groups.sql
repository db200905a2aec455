WITH RECURSIVE reachable (product_id, other_id) AS (
    SELECT product_id, product_id FROM basket_members
    UNION
    SELECT product_b, other_id
    FROM reachable
    JOIN product_links ON product_a = product_id
    WHERE pair_orders >= 2 AND other_id < product_b
)
SELECT product_id, min(other_id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reachable
GROUP BY product_id
