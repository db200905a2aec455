SELECT
    purchase_month, payment_type,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    sum(payment_value) AS paid_value,
    paid_value / nullif(sum(paid_value) OVER (PARTITION BY purchase_month), 0) AS value_share,
    avg(payment_installments) AS avg_installments
FROM stg_order_payments
LEFT JOIN (
    SELECT
        order_id,
        CAST(date_trunc('month', timezone('UTC', min(order_purchase_timestamp))) AS DATE)
            AS purchase_month
    FROM shop_orders
    GROUP BY order_id
) USING (order_id)
GROUP BY purchase_month, payment_type
