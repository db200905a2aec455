"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from stallworks.operators.sizes import estimate_input_bytes
from stallworks.scratch import materialize

# Maximum Parquet size and row count for broadcasting one side of a join.
BROADCAST_BYTES = 8 << 20
BROADCAST_ROWS = 500_000

# Inputs in this size range benefit from all cores, but often consist of a single row group.
REPARTITION_MIN_BYTES = 256 << 10
REPARTITION_MAX_BYTES = 24 << 20


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def spread(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already have enough partitions.

    Row order after a shuffle is nondeterministic; pass `sort_cols` to sort within partitions.
    """
    if not REPARTITION_MIN_BYTES <= estimate_input_bytes(df) <= REPARTITION_MAX_BYTES:
        return df
    repartitioned = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return (
        repartitioned.sortWithinPartitions(*sort_cols) if sort_cols else repartitioned
    )


def nest_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct and add `helper_cols`, avoiding name collisions."""
    return df.select(struct("*"), *helper_cols.values()).toDF("row", *helper_cols)


def unnest_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide `df` to a narrow `summary`, broadcasting a small summary to avoid a shuffle.

    The summary is materialized and measured first. Above the broadcast thresholds both sides are
    shuffled, in a form that lets adaptive query execution split skewed partitions.
    """
    summary = materialize(summary)
    if (
        estimate_input_bytes(summary) <= BROADCAST_BYTES
        and summary.count() <= BROADCAST_ROWS
    ):
        summary = broadcast(summary)
    return df.join(summary, on if isinstance(on, str) else list(on), how)
