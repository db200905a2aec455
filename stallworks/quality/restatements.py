"""Compare two builds of a table to find which keys and columns changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from stallworks.jobs import job
from stallworks.models.changes import update_order_facts
from stallworks.models.tables import open_tables, store_fact_table
from stallworks.operators.joins import lookup_join
from stallworks.operators.ordered import OrderedGroups, Lag, RunningSum
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import PartitionedTable, save_table


def diff_builds(
    old_df: DataFrame, new_df: DataFrame, key: str, tolerance: float = 1e-9
) -> DataFrame:
    """Return one row per non-null `key` whose rows differ in values or occurrence counts.

    The result has `difference` ('added', 'removed' or 'changed'), `old_rows`, `new_rows` and, for
    changed keys, the `changed_columns` whose distinct values differ. Doubles within the relative
    `tolerance` are treated as equal, because floating-point sums depend on summation order.
    """
    value_cols = [column for column in old_df.columns if column != key]
    count_aggs = F.sum("_old").alias("_old"), F.sum("_new").alias("_new")
    combined_df = old_df.selectExpr("*", "1 AS _old", "0 AS _new").unionByName(
        new_df.selectExpr("*", "0 AS _old", "1 AS _new")
    )
    counts_df = materialize(combined_df.groupBy(key, *value_cols).agg(*count_aggs))
    counts_df = lookup_join(
        counts_df,
        counts_df.where("_old != _new").select(key).distinct(),
        key,
        "left_semi",
    )
    for column, dtype in old_df.dtypes:
        if dtype == "double":
            counts_df = _bucket_by_tolerance(counts_df, key, column, tolerance)
    counts_df = materialize(counts_df.groupBy(key, *value_cols).agg(*count_aggs))

    cell_value = struct(
        *(when(col("_column") == name, col(name)) for name in value_cols)
    )
    changed_columns_df = (
        counts_df.withColumn("_column", explode(lit(value_cols)))
        .groupBy(key, "_column", cell_value.alias("_cell"))
        .agg(*count_aggs)
        .where("_old = 0 OR _new = 0")
        .groupBy(key)
        .agg(sort_array(collect_set("_column")).alias("_columns"))
    )
    return (
        counts_df.groupBy(key)
        .agg(*count_aggs, bool_or(col("_old") != col("_new")).alias("_differs"))
        .where("_differs")
        .join(changed_columns_df, key, "left")
        .selectExpr(
            key,
            "if(_old = 0, 'added', if(_new = 0, 'removed', 'changed')) AS difference",
            "_old AS old_rows",
            "_new AS new_rows",
            "coalesce(if(_old > 0 AND _new > 0, _columns, NULL), array()) AS changed_columns",
        )
    )


def _bucket_by_tolerance(
    df: DataFrame, key: str, column: str, tolerance: float
) -> DataFrame:
    """Replace the doubles in `column` with bucket IDs assigned per key in ascending order.

    A new bucket starts when the relative gap from the previous value exceeds `tolerance`.
    """
    value, prev_value = col(column), col("_lower")
    relative_gap = try_divide(
        value - prev_value, greatest(F.abs(value), F.abs(prev_value))
    )
    is_close = value.eqNullSafe(prev_value) | coalesce(
        relative_gap <= tolerance, lit(False)
    )
    return (
        OrderedGroups.of(df, [key], [column])
        .annotate(_lower=Lag(value))
        .annotate(_number=RunningSum((~is_close).cast("int")))
        .rows()
        .withColumn(column, col("_number"))
        .drop("_lower", "_number")
    )


@job
def fact_build_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the order facts before and after applying the change feed, and report the differences."""
    tables = open_tables(spark, data_dir)
    base_dir = resolve_output_folder(spark, output_dir)
    old_table = store_fact_table(tables, "fct_orders", f"{base_dir}/old")
    new_table = PartitionedTable.write(
        old_table.rows(), f"{base_dir}/new/fct_orders", old_table.layout
    )
    update_order_facts(new_table, tables["order_changes"], tables)
    diff_df = diff_builds(old_table.rows(), new_table.rows(), "order_id")
    return save_table(diff_df, f"{base_dir}/fact_differences")
