"""Size estimates for partitioning and skew handling. They affect performance, never results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

ROWS_PER_TASK_SETTING = "spark.stallworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Approximate Parquet size of a row with one or two ID columns.
STORED_BYTES_PER_ROW = 32

# For inputs that fit in this many tasks, hot key detection costs more than it saves.
SKEW_CHECK_MIN_TASKS = 3

SAMPLED_ROWS_PER_TASK = 100

# Partitions sized from an estimate are uneven, so target this fraction of the per-task row limit.
TARGET_FILL_RATIO = 0.5


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit above which a key, group or file is split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, estimated_rows: float) -> int:
    """Return enough partitions for the rows and all cores, capped at the initial shuffle count."""
    required = math.ceil(estimated_rows / (TARGET_FILL_RATIO * rows_per_task(spark)))
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(required, cores), int(initial_partitions or get_shuffle_partitions(spark))
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of `df` from plan statistics, without running a job.

    Spark treats tables of unknown size as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def estimate_input_rows(df: DataFrame) -> int:
    """Return a rough row count for the source tables of `df`."""
    return estimate_input_bytes(df) // STORED_BYTES_PER_ROW


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` is small enough to ignore key skew."""
    return estimate_input_rows(df) <= SKEW_CHECK_MIN_TASKS * rows_per_task(
        df.sparkSession
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within Spark's auto-broadcast join threshold."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` estimated to exceed the per-task row limit, with their `estimated_rows`.

    Only a sample of the key columns is shuffled, so this costs little more than a scan.
    """
    row_limit = rows_per_task(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / row_limit)
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("estimated_rows"))
        .where(col("estimated_rows") > row_limit)
    )
