"""The four dashboard metrics, covering all order statuses. Revenue includes freight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_format, lit

from stallworks.jobs import job
from stallworks.models.facts import CATEGORY, purchase_month
from stallworks.models.tables import LOCATED_ORDERS, TableProvider, open_tables
from stallworks.operators.counts import union_all


def aggregate_revenue_by(item_facts: DataFrame, dimension: str | Column) -> DataFrame:
    """Aggregate item count and revenue with and without freight by `dimension`, including null."""
    return item_facts.groupBy(dimension).agg(
        count("*").alias("item_count"),
        F.sum("total_item_value").alias("revenue"),
        F.sum("price").alias("price_revenue"),
    )


def count_orders_by_state(order_facts: DataFrame) -> DataFrame:
    """Count orders by customer state."""
    return order_facts.groupBy("customer_state").agg(count("*").alias("order_count"))


def compute_delivery_days_by_state(order_facts: DataFrame) -> DataFrame:
    """Compute the delivered order count and average delivery days by customer state."""
    return order_facts.groupBy("customer_state").agg(
        count("delivery_days").alias("delivered_count"),
        avg("delivery_days").alias("avg_delivery_days"),
    )


def build_dashboard_metrics(tables: TableProvider) -> DataFrame:
    """Return all four metrics in long format: `metric`, `label` and `metric_value`."""
    items = tables["fct_order_items"]
    orders = tables["fct_orders"]
    month = date_format("purchase_month", "yyyy-MM")
    metrics = {
        "revenue_by_category": aggregate_revenue_by(items, CATEGORY).select(
            CATEGORY, "revenue"
        ),
        "revenue_by_month": aggregate_revenue_by(items, purchase_month()).select(
            month, "revenue"
        ),
        "orders_by_state": count_orders_by_state(orders),
        "delivery_days_by_state": compute_delivery_days_by_state(orders).drop(
            "delivered_count"
        ),
    }
    return union_all(
        df.toDF("label", "metric_value").select(
            lit(metric_name).alias("metric"),
            "label",
            col("metric_value").cast("double"),
        )
        for metric_name, df in metrics.items()
    )


@job
def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by product category."""
    return aggregate_revenue_by(
        open_tables(spark, data_dir)["fct_order_items"], CATEGORY
    )


@job
def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by purchase month."""
    return aggregate_revenue_by(
        open_tables(spark, data_dir)["fct_order_items"], purchase_month()
    )


@job
def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts by customer state."""
    return count_orders_by_state(open_tables(spark, data_dir)[LOCATED_ORDERS])


@job
def delivery_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average delivery days by customer state."""
    return compute_delivery_days_by_state(open_tables(spark, data_dir)[LOCATED_ORDERS])
