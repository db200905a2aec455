"""Fixed-size sketches for approximate counting without shuffling the keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    inline,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 registers give a standard error of 0.8% in 16 KB.
HLL_REGISTER_BITS = 14

MERGE_FAN_IN = 256


def sketch_merge_key() -> Column:
    """Return a pre-aggregation key, so no single task has to merge every partition's sketch."""
    return floor(spark_partition_id() / MERGE_FAN_IN)


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_REGISTER_BITS)


def heavy_hitters(
    df: DataFrame, group_key: str, value: str, min_support: float, max_error: float
) -> DataFrame:
    """Return values found in at least `min_support` of a group's rows, with a count `estimate`.

    The error is at most `max_error` times the group's row count. There are no false negatives, but
    values up to `2 * max_error` below `min_support` may be included. Nulls count toward the group's
    total but are never returned.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(3.5 / max_error)
    k = math.ceil(1 / (min_support - 2 * max_error))
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    return (
        df.groupBy(group_key, sketch_merge_key())
        .agg(
            expr(f"approx_top_k_accumulate({value}, {num_counters})").alias("sketch"),
            count("*").alias("row_count"),
        )
        .groupBy(group_key)
        .agg(expr(top_k_expr).alias("top"), F.sum("row_count").alias("row_count"))
        .select(group_key, "row_count", inline("top").alias(value, "estimate"))
        .where(col(value).isNotNull())
        .where(col("estimate") >= (min_support - max_error) * col("row_count"))
        .drop("row_count")
    )
