SELECT
    cells[1] AS order_id,
    CAST(cells[2] AS INTEGER) AS order_item_id,
    cells[3] AS product_id,
    cells[4] AS seller_id,
    CAST(cells[5] || '+00' AS TIMESTAMPTZ) AS shipping_limit_date,
    CAST(cells[6] AS DOUBLE) AS price,
    CAST(cells[7] AS DOUBLE) AS freight_value
FROM typed_records
WHERE table_name = 'order_items'
