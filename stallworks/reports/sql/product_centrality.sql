WITH RECURSIVE nodes AS (
    SELECT
        product_a AS product_id, count(*) AS neighbour_count, sum(pair_orders) AS weight,
        count(*) OVER () AS node_count
    FROM product_links
    GROUP BY product_a
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / node_count FROM nodes
    UNION ALL
    SELECT iteration + 1, product_b, 0.15 / node_count + 0.85 * sum(score * pair_orders / weight)
    FROM scores
    JOIN nodes USING (product_id)
    JOIN product_links ON product_a = product_id
    WHERE iteration < 10
    GROUP BY iteration, product_b, node_count
)
SELECT product_id, neighbour_count, score
FROM scores
JOIN nodes USING (product_id)
WHERE iteration = 10
