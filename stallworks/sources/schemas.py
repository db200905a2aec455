"""Input schemas. All columns are nullable: key and range constraints are tested, not enforced."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The nine tables of the marketplace export, with columns in CSV field order.
# Zip prefixes are strings to preserve leading zeros; "lenght" is the export's own spelling.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    "order_items": _schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "order_payments": _schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    "order_reviews": _schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "customers": _schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "sellers": _schema(
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "products": _schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "category_translation": _schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
ORDER_COLUMNS = tuple(SOURCE_SCHEMAS["shop_orders"].names)

# The source tables, plus the order change feed and the raw delivery (one row per CSV record).
INPUT_SCHEMAS: dict[str, StructType] = {
    **SOURCE_SCHEMAS,
    "order_changes": StructType(
        _schema(change_id=LongType(), changed_at=TIME, is_deleted=BooleanType()).fields
        + SOURCE_SCHEMAS["shop_orders"].fields
    ),
    "raw_csv": _schema(file_path=TEXT, record_no=LongType(), record_text=TEXT),
}
