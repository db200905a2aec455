SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'order_items', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_items)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'order_payments', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_payments)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'order_reviews', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_reviews)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'customers', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM customers)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'sellers', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM sellers)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'products', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM products)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'geolocation', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM geolocation)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL SELECT 'category_translation', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM category_translation)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
)
