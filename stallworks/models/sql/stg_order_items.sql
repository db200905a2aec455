SELECT * EXCLUDE (shipping_limit_date), price + freight_value AS total_item_value
FROM valid_items
