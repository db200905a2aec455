SELECT order_id, violation, count(*) AS row_count
FROM shop_orders, LATERAL (
    VALUES
        ('approval_before_purchase', order_approved_at < order_purchase_timestamp),
        ('carrier_before_approval', order_delivered_carrier_date < order_approved_at),
        ('delivery_before_carrier', order_delivered_customer_date < order_delivered_carrier_date),
        ('delivery_before_purchase', order_delivered_customer_date < order_purchase_timestamp),
        ('delivered_without_date',
            order_status = 'delivered' AND order_delivered_customer_date IS NULL),
        ('date_without_delivered',
            coalesce(order_status, '') <> 'delivered' AND order_delivered_customer_date IS NOT NULL)
) AS checks (violation, holds)
WHERE holds AND order_id IS NOT NULL
GROUP BY order_id, violation
