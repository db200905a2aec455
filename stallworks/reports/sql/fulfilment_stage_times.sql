SELECT
    CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
    stage,
    count(*) AS order_count,
    avg(micros / 3.6e9) AS avg_hours,
    quantile_cont(micros / 3.6e9, 0.5) AS median_hours,
    quantile_cont(micros / 3.6e9, 0.9) AS p90_hours
FROM stg_orders, LATERAL (
    VALUES
        ('approval', epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)),
        ('handling', epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)),
        ('transit',
            epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date))
) AS stages (stage, micros)
WHERE order_purchase_date IS NOT NULL AND micros >= 0
GROUP BY purchase_month, stage
