"""Streaming jobs for order items: CSV ingestion, fact enrichment and live revenue totals."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from stallworks.jobs import job
from stallworks.models.dictionary import FACT_SCHEMAS
from stallworks.models.facts import CATEGORY, item_facts, purchase_month
from stallworks.models.staging import STAGING_MODELS
from stallworks.models.tables import open_tables
from stallworks.operators.joins import filter_to_referenced_keys
from stallworks.scratch import materialize
from stallworks.session import run_concurrently
from stallworks.sources.csv_files import (
    is_direct_child,
    listing_options,
    read_csv_files,
    raise_on_hidden_files,
)
from stallworks.sources.parquet import read_input
from stallworks.sources.raw_zone import unpack_for_reading
from stallworks.sources.schemas import SOURCE_SCHEMAS
from stallworks.sources.store import Store
from stallworks.streaming.base import StreamJob
from stallworks.streaming.replay import DELIVERIES, replay_files, replay_tables
from stallworks.streaming.sinks import BatchLog, RunningTotals, foreach_batch


class ItemCsvIngest(StreamJob):
    """Appends the typed rows of each item CSV file to the table `order_items`, exactly once.

    The stream contains only the paths of new files. Each micro-batch is then loaded with the batch
    CSV reader, so a large file is split across many tasks.
    """

    watches = ("order_items",)

    _FILES = "path string, modificationTime timestamp, length bigint, content binary"

    def result(self) -> DataFrame:
        return self._items.read()

    @property
    def _items(self) -> BatchLog:
        (table,) = self.watches
        return BatchLog(self.spark, self._path(table), SOURCE_SCHEMAS[table].toDDL())

    @property
    def _folder(self) -> str:
        return f"{self.inbox}/order_items"

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        raise_on_hidden_files(self.spark, self._folder)
        files = self._watch(
            self._folder, self._FILES, "binaryFile", **listing_options()
        )
        paths = files.select("path").where(
            is_direct_child(self.spark, self._folder, files.path)
        )
        yield "order_items", paths.writeStream.foreachBatch(self._ingest)

    def _ingest(self, files: DataFrame, batch_id: int) -> None:
        raise_on_hidden_files(self.spark, self._folder)
        paths = [file.path for file in files.collect()]
        if paths:
            self._items.write(
                read_csv_files(self.spark, paths, "order_items"), batch_id
            )


class ItemRevenue(StreamJob):
    """Appends incoming items to `fct_order_items` and updates the running totals in `revenue`."""

    watches = ("order_items",)
    joins_tables = True

    def result(self) -> DataFrame:
        return self._revenue.read()

    def facts(self) -> DataFrame:
        """Return the fact rows for all items processed so far."""
        return self._facts.read()

    @property
    def _facts(self) -> BatchLog:
        schema = FACT_SCHEMAS["fct_order_items"].toDDL()
        return BatchLog(self.spark, self._path("fct_order_items"), schema)

    @property
    def _revenue(self) -> RunningTotals:
        keys = ("purchase_month", CATEGORY)
        schema = (
            f"purchase_month date, {CATEGORY} string, item_count bigint, revenue double"
        )
        return RunningTotals(self.spark, self._path("revenue"), schema, keys)

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        items = STAGING_MODELS["stg_order_items"].apply(self._arrivals("order_items"))
        yield "revenue", foreach_batch(items, self._add_items)

    def _add_items(self, items: DataFrame, batch_id: int) -> None:
        join_keys = {
            "stg_products": "product_id",
            "stg_sellers": "seller_id",
            "stg_orders": "order_id",
        }

        def load_referenced_rows(table: str) -> DataFrame:
            return materialize(
                filter_to_referenced_keys(self.tables[table], items, join_keys[table])
            )

        facts = item_facts(
            items, *run_concurrently(self.spark, load_referenced_rows, join_keys)
        )
        self._facts.write(facts, batch_id)
        revenue = (
            self._facts.read(among=[batch_id])
            .groupBy(purchase_month(), CATEGORY)
            .agg(
                count("*").alias("item_count"),
                F.sum("total_item_value").alias("revenue"),
            )
        )
        self._revenue.add(revenue, batch_id)


@job
def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a delivery's item files through the CSV stream and return the typed items."""
    raw_dir = unpack_for_reading(read_input(spark, data_dir, "raw_csv"), "order_items")
    files = Store(spark, raw_dir).entries(f"{raw_dir}/order_items")
    deliveries = [files[i::DELIVERIES] for i in range(DELIVERIES)]
    return replay_files(spark, ItemCsvIngest, {"order_items": deliveries})


@job
def stream_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the items as a stream and return the live revenue by month and category."""
    return replay_tables(spark, ItemRevenue, open_tables(spark, data_dir))
