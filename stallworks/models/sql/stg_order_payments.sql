SELECT *
FROM order_payments
WHERE order_id IS NOT NULL AND payment_value >= 0 AND CAST(payment_value AS VARCHAR) NOT LIKE '%nan'
