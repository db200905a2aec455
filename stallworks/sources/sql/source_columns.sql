SELECT table_name, column_name, column_type, ordinal
FROM (
    VALUES
        ('shop_orders', 'order_id customer_id order_status order_purchase_timestamp:time '
            || 'order_approved_at:time order_delivered_carrier_date:time '
            || 'order_delivered_customer_date:time order_estimated_delivery_date:time'),
        ('order_items', 'order_id order_item_id:int product_id seller_id '
            || 'shipping_limit_date:time price:double freight_value:double'),
        ('order_payments', 'order_id payment_sequential:int payment_type '
            || 'payment_installments:int payment_value:double'),
        ('order_reviews', 'review_id order_id review_score:int review_comment_title '
            || 'review_comment_message review_creation_date:time review_answer_timestamp:time'),
        ('customers', 'customer_id customer_unique_id customer_zip_code_prefix '
            || 'customer_city customer_state'),
        ('sellers', 'seller_id seller_zip_code_prefix seller_city seller_state'),
        ('products', 'product_id product_category_name product_name_lenght:int '
            || 'product_description_lenght:int product_photos_qty:int product_weight_g:double '
            || 'product_length_cm:double product_height_cm:double product_width_cm:double'),
        ('geolocation', 'geolocation_zip_code_prefix geolocation_lat:double '
            || 'geolocation_lng:double geolocation_city geolocation_state'),
        ('category_translation', 'product_category_name product_category_name_english')
) AS declared (table_name, fields),
unnest(string_split(fields, ' ')) WITH ORDINALITY AS listed (field, ordinal),
LATERAL (SELECT split_part(field, ':', 1) AS column_name, split_part(field, ':', 2) AS column_type)
