WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM stg_order_items
    JOIN stg_products USING (product_id)
    WHERE category <> 'unknown'
), baskets AS (
    SELECT order_id, count(*) OVER () AS basket_count FROM members GROUP BY order_id
), subsets (order_id, basket_count, categories) AS (
    SELECT order_id, basket_count, CAST([] AS VARCHAR[]) FROM baskets
    UNION ALL
    SELECT order_id, basket_count, list_append(categories, category) AS extended
    FROM subsets
    JOIN members USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY extended) >= greatest(3, basket_count / 1000)
)
SELECT
    categories,
    CAST(len(categories) AS INTEGER) AS set_size,
    count(*) AS order_count,
    count(*) / basket_count AS support
FROM subsets
WHERE len(categories) > 0
GROUP BY categories, basket_count
