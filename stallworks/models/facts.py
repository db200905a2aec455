"""The two fact tables, built from the staging models.

All joins are left joins: an unmatched key produces nulls and a duplicate key fans out the row.
Both are deliberately left in the output so that the data tests can detect them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, nullifzero

from stallworks.operators.joins import join_dimensions, salted_lookup_join
from stallworks.sources.parquet import Layout

CATEGORY = "product_category_name_english"
BY_PURCHASE_MONTH = Layout("purchase_month", "trunc(order_purchase_date, 'month')")


def purchase_month() -> Column:
    """Return the purchase date truncated to the month, aliased as `purchase_month`."""
    return expr(BY_PURCHASE_MONTH.date_sql).alias(BY_PURCHASE_MONTH.column)


def locate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to customer locations, giving the order facts without payments or reviews."""
    locations = customers.select("customer_id", "customer_city", "customer_state")
    return join_dimensions(orders, customer_id=locations).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_purchase_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "delivery_days",
        "customer_city",
        "customer_state",
    )


def order_facts(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Enrich each order with its customer location, payment totals and average review score.

    Payments and reviews are unioned and reduced to one row per order in a single aggregation, so
    they cannot fan out each other or the order.
    """
    order_totals = (
        payments.select("order_id", "payment_value")
        .unionByName(
            reviews.select("order_id", "review_score"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("total_payment_value"),
            nullifzero(count("payment_value")).alias("payment_count"),
            avg("review_score").alias("avg_review_score"),
        )
    )
    return salted_lookup_join(
        locate_orders(orders, customers), order_totals, "order_id", keys_from=orders
    )


def item_facts(
    items: DataFrame, products: DataFrame, sellers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Enrich each order item with its category, seller location, and order date and status."""
    return join_dimensions(
        items,
        product_id=products.select("product_id", CATEGORY),
        seller_id=sellers.select("seller_id", "seller_city", "seller_state"),
        order_id=orders.select("order_id", "order_purchase_date", "order_status"),
    )


@dataclass(frozen=True)
class DerivedModel:
    """A transformation of staging models, which `apply` receives in the order of `reads`."""

    apply: Callable[..., DataFrame]
    reads: tuple[str, ...]


FACT_MODELS: dict[str, DerivedModel] = {
    "fct_orders": DerivedModel(
        order_facts,
        ("stg_orders", "stg_customers", "stg_order_payments", "stg_order_reviews"),
    ),
    "fct_order_items": DerivedModel(
        item_facts, ("stg_order_items", "stg_products", "stg_sellers", "stg_orders")
    ),
}
