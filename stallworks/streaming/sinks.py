"""Streaming sinks. Writes are idempotent because Spark may retry the latest micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from stallworks.operators.merge import replace_rows
from stallworks.scratch import materialize, scratch_scope
from stallworks.sources.parquet import (
    PartitionedTable,
    empty_dataframe,
    read_or_empty,
    save_table,
)
from stallworks.sources.store import Store


def upsert(table: PartitionedTable, key: str, updates: DataFrame) -> None:
    """Upsert `updates` into `table`, deleting the rows flagged `is_deleted`.

    `updates` must be materialized, have at most one row per `key`, and contain the table's columns
    plus `is_deleted`.
    """
    replace_rows(table, updates.select(key), updates.where("NOT is_deleted"))


def overwrite_totals_sink(totals: DataFrame, path: str) -> DataStreamWriter:
    """Overwrite `path` with a streaming aggregate after each batch. The aggregate must be small."""
    writer = totals.writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch_df, _: save_table(batch_df, path))


def foreach_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `process_batch` with each batch and its ID, then clean up the batch's scratch tables.

    The batch is materialized first, so `process_batch` can read it repeatedly without rerunning
    the stream's stateful operators. It is read back in the job's own session, where adaptive query
    execution splits skewed join keys.
    """
    spark = df.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark), batch_id)

    return df.writeStream.foreachBatch(materialize_and_process)


def foreach_deduplicated_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like `foreach_batch`, but emit each distinct row only once, when it first arrives.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and last batch timestamps are equal.
    """
    flagged_df = (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return foreach_batch(
        flagged_df.where("_is_new").drop("_is_new"), process_batch
    ).outputMode("update")


class BatchLog:
    """A table partitioned by batch ID. A retried batch overwrites its own partition.

    With `partition_by`, the table is partitioned by that column first, then by batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch under its batch ID."""
        if self._partition_by is None:
            save_table(df, f"{self._path}/batch_id={batch_id}")
        else:
            writer = df.withColumn("batch_id", lit(batch_id)).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(self._partition_by, "batch_id").parquet(self._path)

    def read(
        self, before_batch: int | None = None, among: Iterable | None = None
    ) -> DataFrame:
        """Return all rows, or only those from batches earlier than `before_batch`.

        `among` gives the top-level partition values to read; other partitions are not even listed.
        """
        partition_prefix = f"{self._path}/{self._partition_by or 'batch_id'}"
        paths = (
            [self._path]
            if among is None
            else [f"{partition_prefix}={value}" for value in among]
        )
        paths = list(filter(Store(self._spark, self._path).exists, paths))
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, batch_id bigint")
        df = reader.option("basePath", self._path).parquet(*paths)
        filtered_df = (
            df if before_batch is None else df.where(col("batch_id") < before_batch)
        )
        return filtered_df.drop("batch_id")


class RunningTotals:
    """A small table of running sums grouped by `keys`, updated by each batch.

    Writes alternate between two hidden snapshots, so a retried batch can still read the previous
    batch's totals.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys

    def add(self, batch_totals: DataFrame, batch_id: int) -> None:
        prior_totals = read_or_empty(
            self._spark, self._copy(batch_id - 1), self._schema
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in prior_totals.columns
            if name not in self._keys
        )
        updated_totals = (
            prior_totals.unionByName(batch_totals).groupBy(*self._keys).agg(*sum_exprs)
        )
        save_table(save_table(updated_totals, self._copy(batch_id)), self._path)

    def read(self) -> DataFrame:
        return read_or_empty(self._spark, self._path, self._schema)

    def _copy(self, batch_id: int) -> str:
        parent_dir, _, table_name = self._path.rpartition("/")
        return f"{parent_dir}/_{table_name}/copy-{batch_id % 2}"
