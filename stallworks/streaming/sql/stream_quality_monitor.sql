SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start,
    count(*) AS change_count,
    count(*) FILTER (null_key) AS null_keys,
    count(*) FILTER (bad_status) AS bad_statuses,
    count(*) FILTER (unknown_customer) AS unknown_customers,
    count(*) FILTER (null_key OR bad_status OR unknown_customer) AS failed_count
FROM (
    SELECT DISTINCT
        change_id,
        changed_at,
        order_id IS NULL OR customer_id IS NULL AS null_key,
        NOT EXISTS (SELECT 1 FROM accepted_statuses WHERE status = order_status) AS bad_status,
        customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM customers WHERE customer_id = change.customer_id)
            AS unknown_customer
    FROM order_changes AS change
    WHERE NOT is_deleted
)
GROUP BY hour_start
