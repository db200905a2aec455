"""Buyer behaviour over time, keyed by `customer_unique_id` (`customer_id` changes per order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from stallworks.functions.dates import elapsed_hours, month_number
from stallworks.jobs import job
from stallworks.models.facts import purchase_month
from stallworks.models.tables import TableProvider, open_tables
from stallworks.operators.joins import lookup_join, inner_join_dimension
from stallworks.operators.ordered import (
    GroupSum,
    OrderedGroups,
    Lag,
    RowNumber,
    RunningSum,
)
from stallworks.operators.sketches import distinct_sketch
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table

BUYER = "customer_unique_id"
SCORE_LEVELS = 5

# Journey events and their timestamp columns. This ordering breaks ties between equal timestamps.
ORDER_EVENTS = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}
JOURNEY_EVENTS = [*ORDER_EVENTS, "reviewed"]


def get_buyer_orders(tables: TableProvider, *customer_columns: str) -> DataFrame:
    """Add the buyer ID and `customer_columns` to staged orders, dropping those with no buyer."""
    customers = tables["stg_customers"].where(col(BUYER).isNotNull())
    buyers = customers.select("customer_id", BUYER, *customer_columns).distinct()
    return inner_join_dimension(tables["stg_orders"], buyers, "customer_id")


def build_journeys(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build each buyer's ordered event log with step numbers and hours since the previous event."""
    # Deduplicate orders first to avoid fan-out in the join to reviews.
    orders = materialize(
        orders.select(BUYER, "order_id", *ORDER_EVENTS.values()).distinct()
    )
    event_columns = posexplode(array(*ORDER_EVENTS.values())).alias(
        "event_no", "event_time"
    )
    order_events = orders.select(BUYER, "order_id", event_columns)
    review_times = reviews.select(
        "order_id", col("review_answer_timestamp").alias("event_time")
    )
    review_events = (
        orders.select(BUYER, "order_id")
        .distinct()
        .join(review_times.distinct(), "order_id")
        .withColumn("event_no", lit(JOURNEY_EVENTS.index("reviewed")))
    )
    events = (
        order_events.unionByName(review_events).dropna(subset="event_time").distinct()
    )
    steps = OrderedGroups.of(
        events, [BUYER], ["event_time", "event_no", "order_id"]
    ).annotate(step_no=RowNumber(), previous_time=Lag("event_time"))
    return steps.rows().select(
        BUYER,
        "step_no",
        "order_id",
        lit(JOURNEY_EVENTS)[col("event_no")].alias("event_name"),
        "event_time",
        elapsed_hours("previous_time", "event_time").alias("hours_since_previous"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase."""
    # collect_set is safe for frequent buyers: the date range bounds the number of months.
    active_months = collect_set(purchase_month()).alias("months")
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_size = first("active_buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        orders.groupBy(BUYER)
        .agg(active_months)
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def compute_rfm_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute days since last purchase, order count and total spend for each buyer.

    Recency is relative to the latest purchase in the data, so it does not depend on the run date.
    """
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    distinct_orders = (
        orders.where(col("order_purchase_timestamp").isNotNull())
        .groupBy(BUYER, "order_id")
        .agg(F.max("order_purchase_date").alias("last_purchase"))
    )
    buyers = materialize(
        lookup_join(distinct_orders, payment_totals, "order_id")
        .groupBy(BUYER)
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count("*").alias("order_count"),
            F.round(zeroifnull(F.sum("paid")), 2).alias("spend"),
        )
    )
    reference_date = buyers.agg(F.max("last_purchase")).first()[0]
    recency = datediff(lit(reference_date), "last_purchase").cast("bigint")
    return buyers.select(BUYER, recency.alias("recency_days"), "order_count", "spend")


def add_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 for each RFM metric, based on its quintile across all buyers.

    Only distinct values are ranked to find the lower bound of each score. These few thresholds are
    then applied as literals, which avoids sorting or joining the buyer rows.
    """
    rank_exprs = {
        "recency_score": -col("recency_days").cast("double"),
        "frequency_score": col("order_count").cast("double"),
        "spend_score": col("spend"),
    }
    buyer_count = col("count")
    histogram = (
        rfm_metrics.withColumns(rank_exprs)
        .unpivot([], list(rank_exprs), "score_name", "merit")
        .groupBy("score_name", "merit")
        .count()
    )
    ranked = OrderedGroups.of(histogram, ["score_name"], ["merit"]).annotate(
        at_most=RunningSum(buyer_count), everyone=GroupSum(buyer_count)
    )
    score = expr(f"1 + {SCORE_LEVELS} * (at_most - count) DIV everyone").alias("score")
    thresholds = (
        ranked.rows().groupBy("score_name", score).agg(F.min("merit")).collect()
    )
    scores = {name: lit(1) for name in rank_exprs}
    for name, level, lower_bound in sorted(thresholds):
        scores[name] = when(rank_exprs[name] >= lower_bound, level).otherwise(
            scores[name]
        )
    return rfm_metrics.withColumns(scores)


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct buyers per state and month."""
    return (
        orders.where(
            "customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL"
        )
        .groupBy("customer_state", purchase_month())
        .agg(distinct_sketch(col(BUYER)).alias("buyers"))
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by state and month. A null key means all states or all months."""
    return sketches.cube("customer_state", "purchase_month").agg(
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers")
    )


@job
def buyer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered event log of each buyer's purchases, deliveries and reviews."""
    tables = open_tables(spark, data_dir)
    return build_journeys(get_buyer_orders(tables), tables["stg_order_reviews"])


@job
def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly buyer retention by first-purchase cohort."""
    return compute_cohort_retention(get_buyer_orders(open_tables(spark, data_dir)))


@job
def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer on recency, frequency and spend against all other buyers."""
    tables = open_tables(spark, data_dir)
    return add_rfm_scores(
        compute_rfm_metrics(get_buyer_orders(tables), tables["stg_order_payments"])
    )


@job
def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save buyer sketches per state and month, and roll them up into distinct count estimates."""
    sketches = buyer_sketches(
        get_buyer_orders(open_tables(spark, data_dir), "customer_state")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/buyer_sketches"
    return roll_up_buyers(save_table(sketches, path))
