SELECT
    seller_state, customer_state,
    count(*) AS shipment_count, avg(freight) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM (
    SELECT order_id, seller_id, seller_state, sum(freight_value) AS freight
    FROM fct_order_items
    GROUP BY ALL
)
JOIN fct_orders USING (order_id)
GROUP BY seller_state, customer_state
