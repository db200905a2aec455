SELECT one.product_id AS product_a, other.product_id AS product_b, count(*) AS pair_orders
FROM basket_members AS one
JOIN basket_members AS other ON one.order_id = other.order_id AND one.product_id <> other.product_id
GROUP BY product_a, product_b
