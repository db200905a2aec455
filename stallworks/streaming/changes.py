"""Streaming jobs on the change feed: order state, data quality metrics and overdue alerts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    date_add,
    expr,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stallworks.functions.dates import utc_date, utc_hour, utc_midnight, utc_month_sql
from stallworks.jobs import job
from stallworks.models.changes import (
    CURRENT_ORDERS_LAYOUT,
    CURRENT_ORDERS_SCHEMA,
    VERSION_COLUMNS,
)
from stallworks.models.tables import open_tables
from stallworks.operators.joins import lookup_join, filter_to_referenced_keys
from stallworks.operators.merge import latest_per_key
from stallworks.quality.suite import ORDER_STATUSES
from stallworks.scratch import materialize
from stallworks.sources.parquet import Layout, PartitionedTable
from stallworks.sources.schemas import INPUT_SCHEMAS
from stallworks.streaming.base import StreamJob
from stallworks.streaming.replay import replay_tables
from stallworks.streaming.sinks import (
    BatchLog,
    RunningTotals,
    foreach_batch,
    foreach_deduplicated_batch,
    upsert,
)

CLOSING_STATUSES = ("delivered", "canceled", "unavailable")


class OrderState(StreamJob):
    """Upserts each order's latest state into the `current_orders` table.

    The state store retains each order's latest change, including deletes, so an older change
    that arrives out of order has no effect.
    """

    watches = ("order_changes",)

    def result(self) -> DataFrame:
        return self._orders.rows()

    @property
    def _orders(self) -> PartitionedTable:
        path = self._path("current_orders")
        return PartitionedTable(
            self.spark, path, CURRENT_ORDERS_SCHEMA, CURRENT_ORDERS_LAYOUT
        )

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        latest_df = latest_per_key(
            self._arrivals("order_changes"), "order_id", VERSION_COLUMNS
        )
        yield "current_orders", foreach_batch(
            latest_df, self._update_orders
        ).outputMode("update")

    def _update_orders(self, latest_df: DataFrame, _: int) -> None:
        upsert(self._orders, "order_id", latest_df)


class QualityMonitor(StreamJob):
    """Validates each change once, tracks failures in `hourly_counts` and quarantines bad rows."""

    watches = ("order_changes",)
    joins_tables = True

    _FAULTS = ("null_keys", "bad_statuses", "unknown_customers")

    def result(self) -> DataFrame:
        return self._counts.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined changes, with their failed checks listed in `faults`."""
        return self._quarantine.read()

    @property
    def _counts(self) -> RunningTotals:
        count_cols = (
            f"{name} bigint" for name in ("change_count", *self._FAULTS, "failed_count")
        )
        schema = ", ".join(["hour_start timestamp", *count_cols])
        return RunningTotals(
            self.spark, self._path("hourly_counts"), schema, ["hour_start"]
        )

    @property
    def _quarantine(self) -> BatchLog:
        schema = f"{INPUT_SCHEMAS['order_changes'].toDDL()}, faults array<string>"
        return BatchLog(self.spark, self._path("quarantine"), schema)

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        changes = self._arrivals("order_changes").where("NOT is_deleted")
        yield "hourly_counts", foreach_deduplicated_batch(changes, self._test_batch)

    def _test_batch(self, changes: DataFrame, batch_id: int) -> None:
        checked_df = materialize(self._with_faults(changes))
        has_failures = size("faults") > 0
        self._quarantine.write(checked_df.where(has_failures), batch_id)
        counts_df = checked_df.groupBy(utc_hour("changed_at").alias("hour_start")).agg(
            count("*").alias("change_count"),
            *(
                count_if(array_contains("faults", check)).alias(check)
                for check in self._FAULTS
            ),
            count_if(has_failures).alias("failed_count"),
        )
        self._counts.add(counts_df, batch_id)

    def _with_faults(self, changes: DataFrame) -> DataFrame:
        customer_id = col("customer_id")
        status = col("order_status")
        customers_df = filter_to_referenced_keys(
            self.tables["stg_customers"], changes, "customer_id"
        )
        lookup_df = customers_df.select(
            customer_id, lit(True).alias("known")
        ).distinct()
        failure_conditions = (
            col("order_id").isNull() | customer_id.isNull(),
            status.isNull() | ~status.isin(*ORDER_STATUSES),
            customer_id.isNotNull() & col("known").isNull(),
        )
        failed_checks = array_compact(
            array(*map(when, failure_conditions, self._FAULTS))
        )
        joined_df = lookup_join(changes, lookup_df, "customer_id")
        return joined_df.select(*changes.columns, failed_checks.alias("faults"))


class OverdueOrders(StreamJob):
    """Alerts on orders still open after their estimated delivery date, measured in event time.

    The state store holds each order's first delivery estimate and earliest close time. Orders not
    closed on time are stored in the `deadlines` table: in the null partition while pending, then
    in their deadline month's partition once alerted. A late-arriving change that shows an order
    closed on time deletes it from the table.
    """

    watches = ("order_changes",)

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self._deadlines.rows().where("alerted").drop("alerted")

    @property
    def _deadlines(self) -> PartitionedTable:
        schema = (
            "order_id string, deadline timestamp, closed_at timestamp, alerted boolean"
        )
        layout = Layout(
            "alert_month", f"if(alerted, {utc_month_sql('deadline')}, NULL)"
        )
        path = self._path("deadlines")
        return PartitionedTable(self.spark, path, StructType.fromDDL(schema), layout)

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        status = col("order_status")
        is_deleted = col("is_deleted")
        deadline = utc_midnight(date_add(utc_date("order_estimated_delivery_date"), 1))
        sets_deadline = ~is_deleted & (status == "created") & deadline.isNotNull()
        closes_order = is_deleted | status.isin(*CLOSING_STATUSES)
        first_estimate = F.min(
            when(sets_deadline, struct(*VERSION_COLUMNS, deadline.alias("deadline")))
        )
        orders_df = (
            self._arrivals("order_changes")
            .where(col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(
                first_estimate["deadline"].alias("deadline"),
                F.min(when(closes_order, col("changed_at"))).alias("closed_at"),
                F.max(utc_date("changed_at")).alias("feed_day"),
            )
        )
        yield "deadlines", foreach_batch(orders_df, self._update_deadlines).outputMode(
            "update"
        )

    def _update_deadlines(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deadlines fall at midnight, so event time only needs to be tracked by date.
        event_time_log = BatchLog(self.spark, self._path("feed_time"), "feed_day date")
        previous_date = (
            event_time_log.read(before_batch=batch_id).agg(F.max("feed_day")).first()[0]
        )
        batch_date_df = batch_df.agg(F.max("feed_day").alias("feed_day"))
        latest_date = max(
            filter(None, (previous_date, batch_date_df.first()[0])), default=None
        )
        is_past_due = utc_date("deadline") <= lit(latest_date)

        deadlines_table = self._deadlines
        affected_df = batch_df.drop("feed_day")
        if latest_date != previous_date:
            event_time_log.write(batch_date_df, batch_id)
            pending_df = deadlines_table.scan().where(
                deadlines_table.layout.among([None])
            )
            newly_overdue_df = pending_df.where(is_past_due).join(
                batch_df, "order_id", "left_anti"
            )
            affected_df = affected_df.union(
                newly_overdue_df.select(*affected_df.columns)
            )
        should_delete = expr("deadline IS NULL OR (closed_at < deadline) IS TRUE")
        updates_df = affected_df.withColumns(
            {"alerted": is_past_due, "is_deleted": should_delete}
        )
        upsert(deadlines_table, "order_id", materialize(updates_df))


@job
def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed as a stream and return each order's current state."""
    return replay_tables(spark, OrderState, open_tables(spark, data_dir))


@job
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed through the data quality checks and return hourly failure counts."""
    return replay_tables(spark, QualityMonitor, open_tables(spark, data_dir))


@job
def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed as a stream and return orders that missed their delivery deadline."""
    return replay_tables(spark, OverdueOrders, open_tables(spark, data_dir))
