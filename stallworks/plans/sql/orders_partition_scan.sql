SELECT
    CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS purchase_date,
    count(*) AS order_count,
    avg(date_diff(
        'day',
        timezone('UTC', order_purchase_timestamp),
        timezone('UTC', order_delivered_customer_date)
    )) AS avg_delivery_days
FROM shop_orders
WHERE order_status = 'delivered' AND purchase_date BETWEEN '2017-10-01' AND '2017-12-31'
GROUP BY purchase_date
