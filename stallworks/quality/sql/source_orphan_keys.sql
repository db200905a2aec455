WITH children (child_table, child_column, key, parents) AS (
    SELECT 'shop_orders', 'customer_id', customer_id,
        (SELECT count(*) FROM customers WHERE customer_id = child.customer_id)
    FROM shop_orders AS child
    UNION ALL SELECT 'order_items', 'order_id', order_id,
        (SELECT count(*) FROM shop_orders WHERE order_id = child.order_id)
    FROM order_items AS child
    UNION ALL SELECT 'order_payments', 'order_id', order_id,
        (SELECT count(*) FROM shop_orders WHERE order_id = child.order_id)
    FROM order_payments AS child
    UNION ALL SELECT 'order_reviews', 'order_id', order_id,
        (SELECT count(*) FROM shop_orders WHERE order_id = child.order_id)
    FROM order_reviews AS child
    UNION ALL SELECT 'order_items', 'product_id', product_id,
        (SELECT count(*) FROM products WHERE product_id = child.product_id)
    FROM order_items AS child
    UNION ALL SELECT 'order_items', 'seller_id', seller_id,
        (SELECT count(*) FROM sellers WHERE seller_id = child.seller_id)
    FROM order_items AS child
    UNION ALL SELECT 'products', 'product_category_name', product_category_name, (
        SELECT count(*) FROM category_translation
        WHERE product_category_name = child.product_category_name
    )
    FROM products AS child
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', customer_zip_code_prefix, (
        SELECT count(*) FROM geolocation
        WHERE geolocation_zip_code_prefix = customer_zip_code_prefix
    )
    FROM customers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix, (
        SELECT count(*) FROM geolocation
        WHERE geolocation_zip_code_prefix = seller_zip_code_prefix
    )
    FROM sellers
)
SELECT
    child_table, child_column,
    count(parents) AS child_rows,
    count(parents) - count(key) AS null_rows,
    count(key) FILTER (parents = 0) AS orphan_rows,
    count(DISTINCT key) FILTER (parents = 0) AS orphan_keys,
    count(key) FILTER (parents > 1) AS ambiguous_rows
FROM (
    VALUES
        ('shop_orders', 'customer_id'), ('order_items', 'order_id'), ('order_payments', 'order_id'),
        ('order_reviews', 'order_id'), ('order_items', 'product_id'), ('order_items', 'seller_id'),
        ('products', 'product_category_name'), ('customers', 'customer_zip_code_prefix'),
        ('sellers', 'seller_zip_code_prefix')
) AS links (child_table, child_column)
LEFT JOIN children USING (child_table, child_column)
GROUP BY child_table, child_column
