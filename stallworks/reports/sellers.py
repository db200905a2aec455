"""Seller performance and revenue concentration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from stallworks.jobs import job
from stallworks.models.staging import filter_valid_rows
from stallworks.models.tables import open_tables
from stallworks.operators.joins import lookup_join, salted_lookup_join
from stallworks.operators.ordered import GroupSum, OrderedGroups, RowNumber, RunningSum
from stallworks.scratch import materialize

# Orders with at most this many reviews always have them replicated to each of their sellers.
REVIEW_FANOUT_THRESHOLD = 32


def rank_sellers_by_revenue(items: DataFrame) -> DataFrame:
    """Rank all sellers by staged item revenue, with individual and cumulative shares."""
    revenue = col("revenue")
    sellers = (
        items.where(col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.round(F.sum("total_item_value"), 2).alias("revenue"))
        .withColumn("highest_first", -revenue)
    )
    ranked = OrderedGroups.of(sellers, [], ["highest_first", "seller_id"]).annotate(
        seller_rank=RowNumber(),
        revenue_so_far=RunningSum(revenue),
        market=GroupSum(revenue),
    )
    return ranked.rows().select(
        "seller_id",
        "revenue",
        "seller_rank",
        try_divide("revenue", "market").alias("revenue_share"),
        try_divide("revenue_so_far", "market").alias("cumulative_share"),
    )


def build_scorecard(
    source_items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each seller's volume, revenue, late handover rate and average order review score.

    Takes the source items because staging drops `shipping_limit_date`.
    """
    order_outcomes = (
        orders.select("order_id", "order_delivered_carrier_date")
        .unionByName(
            reviews.select("order_id", "review_score"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.min("order_delivered_carrier_date").alias("handover"),
            avg("review_score").alias("order_score"),
        )
    )
    items = filter_valid_rows("stg_order_items", source_items).where(
        col("seller_id").isNotNull()
    )
    is_late = col("handover") > col("shipping_limit_date")
    sales = (
        salted_lookup_join(items, order_outcomes, "order_id")
        .groupBy("seller_id", "order_id", "order_score")
        .agg(
            count("*").alias("items"),
            F.sum(col("price") + col("freight_value")).alias("revenue"),
            count(is_late).alias("timed_items"),
            count_if(is_late).alias("late_items"),
        )
    )
    return sales.groupBy("seller_id").agg(
        F.sum("items").alias("item_count"),
        count("*").alias("order_count"),
        F.sum("revenue").alias("revenue"),
        try_divide(F.sum("late_items"), F.sum("timed_items")).alias(
            "late_handover_share"
        ),
        avg("order_score").alias("avg_review_score"),
    )


def compute_rating_at_purchase(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the seller's point-in-time review count and average score for each sale.

    Sales and reviews are unioned into one timeline per seller and aggregated with running sums,
    which avoids a range join of sales to earlier reviews. An order with many sellers and reviews
    would fan out to their product, so it gets its own timeline that includes those sellers' sales.
    """
    sales = (
        items.where(col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )
    purchase_events = (
        orders.where(col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("moment"))
        .withColumns({"is_review": lit(False), "reviews": lit(0), "points": lit(0)})
    )
    review_events = (
        reviews.where(col("review_answer_timestamp").isNotNull())
        .groupBy("order_id", col("review_answer_timestamp").alias("moment"))
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
        .withColumn("is_review", lit(True))
    )

    def accumulate_by_seller(review_events: DataFrame) -> DataFrame:
        return _accumulate_prior_reviews(
            sales.join(purchase_events.unionByName(review_events), "order_id"),
            "seller_id",
        )

    def accumulate_by_order(order_ids: DataFrame) -> DataFrame:
        sellers = sales.join(order_ids, "order_id").withColumnRenamed(
            "order_id", "reviewed"
        )
        sale_events = lookup_join(
            sales.join(sellers, "seller_id"), purchase_events, "order_id", "inner"
        )
        order_reviews = review_events.join(order_ids, "order_id").withColumn(
            "reviewed", col("order_id")
        )
        return _accumulate_prior_reviews(
            sale_events.unionByName(order_reviews, allowMissingColumns=True), "reviewed"
        )

    high_fanout_orders = _find_high_fanout_orders(sales, review_events)
    if high_fanout_orders.isEmpty():
        rated_sales = accumulate_by_seller(review_events)
    else:
        rated_sales = (
            accumulate_by_seller(
                review_events.join(high_fanout_orders, "order_id", "left_anti")
            )
            .union(accumulate_by_order(high_fanout_orders))
            .groupBy("order_id", "seller_id", "purchased_at")
            .agg(
                *(
                    F.sum(col_name).alias(col_name)
                    for col_name in ("prior_reviews", "prior_points")
                )
            )
        )
    avg_score = try_divide("prior_points", "prior_reviews")
    return rated_sales.withColumn("prior_avg_score", avg_score).drop("prior_points")


def _accumulate_prior_reviews(events: DataFrame, partition_col: str) -> DataFrame:
    """Return each sale with the count and score sum of earlier reviews, per `partition_col`."""
    # On a timestamp tie, sort the sale first so the review is excluded from its totals.
    ordered_events = OrderedGroups.of(
        events, [partition_col], ["moment", "is_review", "order_id"]
    )
    return (
        ordered_events.annotate(
            prior_reviews=RunningSum("reviews"), prior_points=RunningSum("points")
        )
        .rows()
        .where("NOT is_review")
        .withColumnRenamed("moment", "purchased_at")
        .select(
            "order_id", "seller_id", "purchased_at", "prior_reviews", "prior_points"
        )
    )


def _find_high_fanout_orders(sales: DataFrame, review_events: DataFrame) -> DataFrame:
    """Find heavily reviewed orders whose review fan-out exceeds their sellers' total sale count."""
    review_counts = review_events.groupBy("order_id").agg(count("*").alias("copies"))
    candidate_orders = materialize(
        review_counts.where(col("copies") > REVIEW_FANOUT_THRESHOLD)
    )
    if candidate_orders.isEmpty():
        return candidate_orders.select("order_id")
    seller_sales = sales.groupBy("seller_id").agg(count("*").alias("sales"))
    return materialize(
        lookup_join(sales.join(candidate_orders, "order_id"), seller_sales, "seller_id")
        .groupBy("order_id")
        .agg((F.sum("copies") > F.sum("sales")).alias("is_costly"))
        .where("is_costly")
        .select("order_id")
    )


@job
def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with cumulative shares to show revenue concentration."""
    return rank_sellers_by_revenue(open_tables(spark, data_dir)["stg_order_items"])


@job
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each seller by volume, revenue, missed shipping deadlines and review scores."""
    tables = open_tables(spark, data_dir)
    return build_scorecard(
        tables["order_items"], tables["shop_orders"], tables["stg_order_reviews"]
    )


@job
def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its seller's rating as of the purchase time."""
    tables = open_tables(spark, data_dir)
    return compute_rating_at_purchase(
        tables["stg_order_items"], tables["shop_orders"], tables["stg_order_reviews"]
    )
