WITH nulls AS (
    SELECT 'stg_orders' AS model,
        count(*) - count(COLUMNS(['order_id', 'customer_id', 'order_status'])) FROM stg_orders
    UNION ALL BY NAME SELECT 'fct_orders' AS model,
        count(*) - count(COLUMNS(['order_id', 'customer_id', 'order_status'])) FROM fct_orders
    UNION ALL BY NAME SELECT 'stg_order_items' AS model,
        count(*) - count(COLUMNS(['order_id', 'order_item_id', 'product_id', 'seller_id', 'price']))
        FROM stg_order_items
    UNION ALL BY NAME SELECT 'fct_order_items' AS model,
        count(*) - count(
            COLUMNS(['order_id', 'price', 'seller_id', 'product_category_name_english'])
        )
        FROM fct_order_items
    UNION ALL BY NAME SELECT 'stg_order_payments' AS model,
        count(*) - count(COLUMNS(['order_id', 'payment_sequential'])) FROM stg_order_payments
    UNION ALL BY NAME SELECT 'stg_order_reviews' AS model,
        count(*) - count(COLUMNS(['review_id', 'order_id', 'review_score'])) FROM stg_order_reviews
    UNION ALL BY NAME SELECT 'stg_customers' AS model,
        count(*) - count(customer_id) AS customer_id FROM stg_customers
    UNION ALL BY NAME SELECT 'stg_sellers' AS model,
        count(*) - count(seller_id) AS seller_id FROM stg_sellers
    UNION ALL BY NAME SELECT 'stg_products' AS model,
        count(*) - count(product_id) AS product_id FROM stg_products
), outcomes AS (
    SELECT model, column_name, 'not_null' AS test_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE model) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT model, column_name, 'unique', count(key_value)
    FROM (
        VALUES ('stg_orders', 'order_id'), ('fct_orders', 'order_id'), ('stg_sellers', 'seller_id'),
            ('stg_customers', 'customer_id'), ('stg_products', 'product_id')
    ) AS tested (model, column_name)
    LEFT JOIN check_unique_keys USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT model, column_name, 'relationships', count(missing_key)
    FROM (
        VALUES ('fct_orders', 'customer_id'), ('fct_order_items', 'order_id')
    ) AS tested (model, column_name)
    LEFT JOIN check_relationships USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT 'stg_orders', 'order_status', 'accepted_values', count(*)
    FROM check_accepted_values WHERE model = 'stg_orders'
    UNION ALL
    SELECT 'stg_order_reviews', 'review_score', 'accepted_values', count(DISTINCT review_score)
    FROM stg_order_reviews WHERE review_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'stg_order_reviews', 'review_score', 'valid_review_scores', count(*)
    FROM stg_order_reviews WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'stg_order_items', 'price', 'no_negative_prices', count(*)
    FROM stg_order_items WHERE price < 0
)
SELECT *, failures = 0 AS passed FROM outcomes
