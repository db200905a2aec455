SELECT
    cells[1] AS order_id,
    cells[2] AS customer_id,
    cells[3] AS order_status,
    CAST(cells[4] || '+00' AS TIMESTAMPTZ) AS order_purchase_timestamp,
    CAST(cells[5] || '+00' AS TIMESTAMPTZ) AS order_approved_at,
    CAST(cells[6] || '+00' AS TIMESTAMPTZ) AS order_delivered_carrier_date,
    CAST(cells[7] || '+00' AS TIMESTAMPTZ) AS order_delivered_customer_date,
    CAST(cells[8] || '+00' AS TIMESTAMPTZ) AS order_estimated_delivery_date
FROM typed_records
WHERE table_name = 'shop_orders'
