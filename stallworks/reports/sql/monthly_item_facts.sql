SELECT *, CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month
FROM fct_order_items
