"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_SETTINGS = {
    # Split skewed join partitions aggressively, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The default encoding, INT96, has no statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults for the shuffle partition count on a cluster where it is not configured.
TASKS_PER_CORE = 8
MIN_CLUSTER_TASKS = 200
# Batch shuffles start with more partitions, since a cluster may scale up and AQE can only coalesce.
MIN_ADAPTIVE_TASKS = 4000

MAX_CONCURRENT_ACTIONS = 16


def build_session(
    app_name: str = "stallworks",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Omit `master` to use the value from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the Python call site of every column expression slows plan building.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A job over all source tables generates more classes than Spark caches by default.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master is not None:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default job settings to a session without overriding explicitly set values."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores
        if is_single_node(spark)
        else max(MIN_CLUSTER_TASKS, TASKS_PER_CORE * cores)
    )
    settings = {
        **JOB_SETTINGS,
        # Spark's default is one task for each partition folder that it lists.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2 * cores,
        "spark.sql.shuffle.partitions": num_partitions,
        # Scans of the same files must produce identical splits, even if the executor count changes.
        "spark.sql.files.minPartitionNum": cores,
    }
    if not is_single_node(spark) and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = max(
            num_partitions, MIN_ADAPTIVE_TASKS
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item concurrently, so small tables use cores that large ones leave idle.

    Waits for all actions before raising the first failure, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
