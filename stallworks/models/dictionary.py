"""Fact table schemas with column comments, which `DESCRIBE` shows in the warehouse."""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, LongType, StructField, StructType

from stallworks.sources.schemas import DOUBLE, INT, TEXT, TIME


def _schema_with_comments(**columns: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, (data_type, comment) in columns.items()
        ]
    )


FACT_SCHEMAS: dict[str, StructType] = {
    "fct_orders": _schema_with_comments(
        order_id=(
            TEXT,
            "The order. Unique unless the sources repeat it or its customer.",
        ),
        customer_id=(TEXT, "The customer entry, which is new for each order."),
        order_status=(TEXT, "The status as the source gives it."),
        order_purchase_timestamp=(TIME, "When the order was placed."),
        order_purchase_date=(DateType(), "The UTC day on which the order was placed."),
        order_delivered_customer_date=(TIME, "When it arrived; null until then."),
        order_estimated_delivery_date=(TIME, "The day that was promised at purchase."),
        delivery_days=(LongType(), "UTC calendar days from purchase to arrival."),
        customer_city=(TEXT, "In title case; null for an unknown customer."),
        customer_state=(TEXT, "In upper case; null for an unknown customer."),
        total_payment_value=(
            DOUBLE,
            "The sum of the valid payments; null without any.",
        ),
        payment_count=(LongType(), "The number of valid payments; null without any."),
        avg_review_score=(
            DOUBLE,
            "The mean of the scores from 1 to 5; null without any.",
        ),
    ),
    "fct_order_items": _schema_with_comments(
        order_id=(TEXT, "The order that the item was sold in."),
        order_item_id=(INT, "The position of the item in its order, from 1."),
        product_id=(TEXT, "What was sold."),
        seller_id=(TEXT, "Who sold it."),
        price=(DOUBLE, "The price of the item, never negative."),
        freight_value=(DOUBLE, "The freight charged for the item, never negative."),
        total_item_value=(
            DOUBLE,
            "Price plus freight, which reports count as revenue.",
        ),
        product_category_name_english=(
            TEXT,
            "The word unknown if there is no translation; null for an unknown product.",
        ),
        seller_city=(TEXT, "In title case; null for an unknown seller."),
        seller_state=(TEXT, "In upper case; null for an unknown seller."),
        order_purchase_date=(
            DateType(),
            "The UTC day of purchase; null for an unknown order.",
        ),
        order_status=(TEXT, "The status of the order; null for an unknown order."),
    ),
}
