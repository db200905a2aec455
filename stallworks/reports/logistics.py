"""Logistics reports on delivery times, fulfilment stage durations and order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    percentile_approx,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from stallworks.functions.dates import calendar_days, elapsed_hours, utc_date
from stallworks.jobs import job
from stallworks.models.facts import purchase_month
from stallworks.models.tables import LOCATED_ORDERS, open_tables
from stallworks.operators.quantiles import exact_quantiles
from stallworks.scratch import materialize

# Start and end timestamp columns for each fulfilment stage.
FULFILMENT_STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}
ABANDONED_STATUSES = ("canceled", "unavailable")

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def delay_days() -> Column:
    """Return calendar days from the estimated to the actual delivery date; negative if early."""
    return calendar_days(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute mean, median and p90 duration in hours by fulfilment stage and purchase month."""
    hours = (
        elapsed_hours(*bounds).alias(stage)
        for stage, bounds in FULFILMENT_STAGES.items()
    )
    durations = (
        orders.where(col("order_purchase_timestamp").isNotNull())
        .select(purchase_month(), *hours)
        .unpivot("purchase_month", list(FULFILMENT_STAGES), "stage", "hours")
        .where("hours >= 0")
    )
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    stats = exact_quantiles(durations, ["purchase_month", "stage"], "hours", quantiles)
    return stats.withColumnsRenamed(
        {"value_count": "order_count", "value_mean": "avg_hours"}
    )


def compute_late_delivery_stats(order_facts: DataFrame) -> DataFrame:
    """Compute the late delivery rate and average days late by state and purchase month."""
    delay = col("delay")
    return (
        order_facts.withColumn("delay", delay_days())
        .where("order_purchase_date IS NOT NULL AND delay IS NOT NULL")
        .groupBy("customer_state", purchase_month())
        .agg(
            count("*").alias("delivered_count"),
            count_if(delay > 0).alias("late_count"),
            (count_if(delay > 0) / count("*")).alias("late_share"),
            avg(when(delay > 0, delay)).alias("avg_days_late"),
        )
    )


def compute_lane_metrics(item_facts: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Compute shipment count, average freight and delivery days by seller and customer state.

    A shipment is one seller's items in an order, counted once per matching row in `order_facts`.
    """
    shipments = item_facts.groupBy("order_id", "seller_id", "seller_state").agg(
        F.sum("freight_value").alias("freight")
    )
    # Pre-aggregate duplicate orders into weights to avoid join fan-out.
    destinations = order_facts.groupBy("order_id", "customer_state").agg(
        count("*").alias("copies"),
        count("delivery_days").alias("delivered"),
        F.sum("delivery_days").alias("days"),
    )
    return (
        shipments.join(destinations, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("copies").alias("shipment_count"),
            (F.sum(col("freight") * col("copies")) / F.sum("copies")).alias(
                "avg_freight"
            ),
            try_divide(F.sum("days"), F.sum("delivered")).alias("avg_delivery_days"),
        )
    )


def compute_daily_backlog(order_facts: DataFrame) -> DataFrame:
    """Count placed, delivered and open orders by state and calendar day.

    The open count is a running sum of placements minus deliveries. Each order emits at most two
    events, so the cost does not depend on how long orders stay open.
    """
    state = "customer_state"
    day = col("calendar_day")
    is_placed = col("event") == "placed"
    eligible_orders = order_facts.where(
        col("order_purchase_date").isNotNull()
        & (zeroifnull("delivery_days") >= 0)
        & (
            col("order_status").isNull()
            | ~col("order_status").isin(*ABANDONED_STATUSES)
        )
    )
    daily_counts = materialize(
        eligible_orders.select(
            state,
            col("order_purchase_date").alias("placed"),
            utc_date("order_delivered_customer_date").alias("delivered"),
        )
        .unpivot(state, ["placed", "delivered"], "event", "calendar_day")
        .groupBy(state, day)
        .agg(
            count_if(is_placed).alias("placed_count"),
            count_if(~is_placed).alias("delivered_count"),
        )
    )
    dates = (
        daily_counts.where("placed_count > 0")
        .agg(sequence(F.min(day), F.max(day)))
        .scalar()
    )
    date_spine = (
        daily_counts.select(state)
        .distinct()
        .withColumn("days", dates)
        .select(col(state).alias("state"), explode("days").alias("day"))
    )
    net_change = col("placed_count") - col("delivered_count")
    return (
        date_spine.join(
            daily_counts,
            date_spine.state.eqNullSafe(col(state)) & (date_spine.day == day),
            "left",
        )
        .select(
            date_spine.state.alias(state),
            date_spine.day.alias("calendar_day"),
            *daily_counts.columns[2:],
        )
        .fillna(0)
        .withColumn(
            "open_count", F.sum(net_change).over(Window.partitionBy(state).orderBy(day))
        )
    )


def estimate_delivery_percentiles(order_facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery time in hours by customer state."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = percentile_approx(
        "hours", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    hours = elapsed_hours("order_purchase_timestamp", "order_delivered_customer_date")
    return (
        order_facts.withColumn("hours", hours)
        .where("hours >= 0")
        .groupBy("customer_state")
        .agg(
            count("*").alias("delivered_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


@job
def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval, handling and transit durations by purchase month."""
    return compute_stage_durations(open_tables(spark, data_dir)["stg_orders"])


@job
def late_delivery_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late delivery rate and average days late by state and purchase month."""
    return compute_late_delivery_stats(open_tables(spark, data_dir)[LOCATED_ORDERS])


@job
def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping metrics between seller and customer states to identify bottlenecks."""
    tables = open_tables(spark, data_dir)
    return compute_lane_metrics(tables["fct_order_items"], tables[LOCATED_ORDERS])


@job
def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting delivery in each state at the end of each day."""
    return compute_daily_backlog(open_tables(spark, data_dir)[LOCATED_ORDERS])


@job
def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times by state, which averages do not capture."""
    return estimate_delivery_percentiles(open_tables(spark, data_dir)[LOCATED_ORDERS])
