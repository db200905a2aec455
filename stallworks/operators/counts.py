"""Row counts and column profiles across tables, and filtering by key uniqueness."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from stallworks.operators.joins import lookup_join
from stallworks.operators.sizes import is_small
from stallworks.operators.sketches import distinct_sketch, sketch_merge_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def row_counts(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Return one row per table with its `row_count`, including empty tables."""
    return union_all(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `row_count` and `null_count` per table and column, scanning each table once."""
    return union_all(_aggregate_per_column(name, df) for name, df in tables.items())


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `null_counts` plus each column's approximate distinct count, `approx_distinct`."""

    def build_sketches(name: str, df: DataFrame) -> DataFrame:
        # Only a global aggregation returns a result for an empty table.
        group_by = [] if is_small(df) or df.isEmpty() else [sketch_merge_key()]
        return _aggregate_per_column(name, df, group_by, sketch=distinct_sketch)

    return (
        union_all(build_sketches(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def filter_unique_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    non_null_df = df.where(col(key).isNotNull())
    return lookup_join(
        non_null_df,
        non_null_df.groupBy(key).count().where("count > 1"),
        key,
        "left_anti",
    )


def _aggregate_per_column(
    table: str,
    df: DataFrame,
    group_by: Sequence[Column] = (),
    **metrics: Callable[[Column], Column],
) -> DataFrame:
    def build_column_stats(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
            *(metric(col(column)).alias(name) for name, metric in metrics.items()),
        )

    stats_df = df.groupBy(*group_by).agg(
        array(*map(build_column_stats, df.columns)).alias("columns")
    )
    return stats_df.select(lit(table).alias("table_name"), inline("columns"))
