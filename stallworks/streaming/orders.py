"""Streaming jobs for orders: daily counts by customer state and order-to-review matching."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from stallworks.functions.dates import SECONDS_PER_HOUR
from stallworks.jobs import job
from stallworks.models.staging import STAGING_MODELS
from stallworks.models.tables import open_tables
from stallworks.operators.joins import (
    lookup_join,
    filter_to_referenced_keys,
    salted_join,
)
from stallworks.sources.parquet import read_or_empty
from stallworks.streaming.base import StreamJob
from stallworks.streaming.replay import replay_tables
from stallworks.streaming.sinks import (
    BatchLog,
    foreach_batch,
    foreach_deduplicated_batch,
    overwrite_totals_sink,
)

REVIEW_WINDOW_HOURS = 720


class DailyOrders(StreamJob):
    """Maintains the exact count of distinct orders per day and customer state in `daily_orders`.

    Spark cannot adapt a stateful query to key skew, so a stateless query first looks up each
    order's `customer_state` and deduplicates within the batch. A second, stateful query
    deduplicates across batches before counting, which also handles any batch written twice.
    """

    watches = ("shop_orders",)
    joins_tables = True

    _KEYS = "purchase_date date, customer_state string"

    def result(self) -> DataFrame:
        schema = f"{self._KEYS}, order_count bigint"
        return read_or_empty(self.spark, self._path("daily_orders"), schema)

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        orders = (
            STAGING_MODELS["stg_orders"]
            .apply(self._arrivals("shop_orders"))
            .where(col("order_purchase_timestamp").isNotNull())
            .selectExpr(
                "order_id", "customer_id", "order_purchase_date AS purchase_date"
            )
        )
        yield "located_orders", foreach_batch(orders, self._locate)

        counts = (
            self._watch(self._path("located_orders"), f"{self._KEYS}, order_id string")
            .dropDuplicates()
            .groupBy("purchase_date", "customer_state")
            .agg(count("*").alias("order_count"))
        )
        yield "daily_orders", overwrite_totals_sink(counts, self._path("daily_orders"))

    def _locate(self, orders: DataFrame, _: int) -> None:
        customers = filter_to_referenced_keys(
            self.tables["stg_customers"], orders, "customer_id"
        )
        states = customers.select("customer_id", "customer_state").distinct()
        enriched_orders = (
            lookup_join(orders, states, "customer_id").drop("customer_id").distinct()
        )
        enriched_orders.write.mode("append").parquet(self._path("located_orders"))


class ReviewMatcher(StreamJob):
    """Matches each purchase with the reviews answered in the 30 days after it.

    Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state and
    could never emit a purchase as unmatched. Instead, both sides are written to the `events`
    table, partitioned by 30-day period, and each batch is joined with its own and adjacent
    periods. New pairs are appended to `matches` immediately.
    """

    watches = ("shop_orders", "order_reviews")

    def result(self) -> DataFrame:
        """Return all matches, plus each still unmatched purchase with null review columns."""
        matches = self.matches()
        purchases = _select_purchases(self._events.read())
        unmatched = purchases.join(matches, purchases.columns, "left_anti")
        return matches.unionByName(unmatched, allowMissingColumns=True)

    def matches(self) -> DataFrame:
        """Return the purchase-review pairs matched so far."""
        return self._matches.read()

    @property
    def _events(self) -> BatchLog:
        schema = "order_id string, moment timestamp, review_id string, review_score int, period bigint"
        return BatchLog(self.spark, self._path("events"), schema, "period")

    @property
    def _matches(self) -> BatchLog:
        schema = (
            "order_id string, order_purchase_timestamp timestamp, "
            "review_id string, review_score int, review_answer_timestamp timestamp"
        )
        return BatchLog(self.spark, self._path("matches"), schema)

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        purchases = self._arrivals("shop_orders").selectExpr(
            "order_id", "order_purchase_timestamp AS moment"
        )
        reviews = (
            STAGING_MODELS["stg_order_reviews"]
            .apply(self._arrivals("order_reviews"))
            .withColumnRenamed("review_answer_timestamp", "moment")
            .select("order_id", "moment", "review_id", "review_score")
        )
        events = (
            purchases.unionByName(reviews, allowMissingColumns=True)
            .where("order_id IS NOT NULL AND moment IS NOT NULL")
            .withColumn("period", _time_bucket("moment"))
        )
        yield "matches", foreach_deduplicated_batch(events, self._match_batch)

    def _match_batch(self, new_events: DataFrame, batch_id: int) -> None:
        periods = [
            row.period for row in new_events.select("period").distinct().collect()
        ]
        periods_to_read = sorted(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        prior_events = self._events.read(before_batch=batch_id, among=periods_to_read)
        pairs = _join_purchases_to_reviews(
            new_events, prior_events.unionByName(new_events)
        ).union(_join_purchases_to_reviews(prior_events, new_events))
        self._matches.write(pairs, batch_id)
        self._events.write(new_events.hint("rebalance", "period"), batch_id)


def _select_purchases(events: DataFrame) -> DataFrame:
    purchases = events.where(col("review_score").isNull())
    return purchases.selectExpr("order_id", "moment AS order_purchase_timestamp")


def _join_purchases_to_reviews(
    purchase_events: DataFrame, review_events: DataFrame
) -> DataFrame:
    """Join purchases to their reviews in the same or next period, within the review window."""
    purchase_period = _time_bucket("order_purchase_timestamp")
    purchases = _select_purchases(purchase_events).withColumn(
        "period", explode(array(purchase_period, purchase_period + 1))
    )
    reviews = review_events.where(col("review_score").isNotNull()).withColumnRenamed(
        "moment", "review_answer_timestamp"
    )
    delay_micros = unix_micros("review_answer_timestamp") - unix_micros(
        "order_purchase_timestamp"
    )
    return (
        salted_join(purchases, reviews, "order_id", "period")
        .where(delay_micros.between(0, REVIEW_WINDOW_HOURS * SECONDS_PER_HOUR * 10**6))
        .select(
            *purchases.columns[:2],
            "review_id",
            "review_score",
            "review_answer_timestamp",
        )
    )


def _time_bucket(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / (REVIEW_WINDOW_HOURS * SECONDS_PER_HOUR))


@job
def stream_daily_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders as a stream and return the live daily counts per state."""
    return replay_tables(spark, DailyOrders, open_tables(spark, data_dir))


@job
def stream_order_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and reviews as two streams and return each purchase with its reviews."""
    return replay_tables(spark, ReviewMatcher, open_tables(spark, data_dir))
