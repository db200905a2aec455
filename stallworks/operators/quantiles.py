"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from stallworks.operators.ordered import GroupSum, OrderedGroups, RunningSum


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `value_count`, `value_mean` and each named quantile per group, ignoring nulls.

    Quantile p is linearly interpolated at position p * (n - 1) of the n sorted values. Spark's
    `percentile` holds all distinct values of a group in one task's memory. To avoid that, this
    builds a histogram and uses cumulative counts to find the values at the target positions.
    """
    frequency = col("count")
    histogram = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = (
        OrderedGroups.of(histogram, keys, [value_col])
        .annotate(values_so_far=RunningSum(frequency), value_count=GroupSum(frequency))
        .rows()
    )

    def get_value_at(position: Column) -> Column:
        end = col("values_so_far")
        return F.max(
            when((end - frequency <= position) & (position < end), col(value_col))
        )

    def interpolate_quantile(p: float) -> Column:
        position = (col("value_count") - 1) * float(p)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        weight = position - floor(position)
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked.groupBy(*keys, "value_count").agg(
        (F.sum(col(value_col) * frequency) / col("value_count")).alias("value_mean"),
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
    )
