SELECT
    *,
    pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (orders_a * orders_b)
        AS lift
FROM (
    SELECT
        *,
        (SELECT count(*) FROM basket_members WHERE product_id = product_a) AS orders_a,
        (SELECT count(*) FROM basket_members WHERE product_id = product_b) AS orders_b
    FROM product_links
    WHERE product_a < product_b AND pair_orders >= 2
)
