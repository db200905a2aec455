"""Deduplicate source tables by primary key so that join fan-out cannot inflate orders or revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    isnull,
    monotonically_increasing_id,
    pmod,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from stallworks.jobs import job
from stallworks.models.facts import CATEGORY
from stallworks.operators.counts import row_counts
from stallworks.operators.joins import join_dimensions, salted_lookup_join
from stallworks.plans.warehouse import Warehouse
from stallworks.quality.checks import raise_on_failures
from stallworks.quality.suite import MODEL_CHECKS
from stallworks.scratch import materialize
from stallworks.session import run_concurrently
from stallworks.sources.parquet import input_path, read_input, save_table

PRIMARY_KEYS = {
    "shop_orders": "order_id",
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
    "category_translation": "product_category_name",
}
UNCHANGED_TABLES = ("order_items", "order_payments", "order_reviews")


def split_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows deduplicated by `key` and, separately, the removed duplicates.

    Keeps all null-key rows and, for each key, the row with the fewest nulls. Ties are broken by
    sorting on each column in ascending order, nulls last. `df` is scanned more than once, so it
    should be read directly from a table.
    """
    columns = df.columns
    has_key = col(key).isNotNull()
    key_counts_df = df.where(has_key).groupBy(key).agg(count("*").alias("_rows"))
    # Hashes are much smaller to broadcast than keys. Colliding keys are still ranked separately.
    key_hash = when(has_key, xxhash64(key)).alias("_hash")
    duplicate_hashes_df = (
        key_counts_df.where("_rows > 1")
        .groupBy(key_hash)
        .agg(F.max("_rows").alias("_rows"))
    )
    indexed_df = df.select(
        *columns, key_hash, monotonically_increasing_id().alias("_number")
    )
    joined_df = salted_lookup_join(
        indexed_df, materialize(duplicate_hashes_df), "_hash"
    )

    passthrough_df = joined_df.where("_rows IS NULL").select(columns)
    flagged_df = materialize(
        _flag_rows_to_keep(joined_df.where("_rows IS NOT NULL"), key, columns)
    )
    deduplicated_df = passthrough_df.union(
        flagged_df.where("_survives").select(columns)
    )
    return deduplicated_df, flagged_df.where("NOT _survives").select(columns)


def _flag_rows_to_keep(
    candidates_df: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Return `columns` plus a `_survives` flag marking the row to keep for each key.

    The input must have a unique row ID (`_number`) and the row count of each key (`_rows`).
    To spread a hot key across many tasks, its n rows are first ranked within sqrt(n) salt buckets,
    and only the top rows of the buckets are then ranked against each other.
    """
    sort_cols = [
        sum(isnull(column).cast("int") for column in columns),
        *(asc_nulls_last(column) for column in columns),
        "_number",
    ]

    def is_top_ranked(bucket: Column) -> Column:
        return (
            row_number().over(Window.partitionBy(key, bucket).orderBy(*sort_cols)) == 1
        )

    salt = pmod(F.hash("_number"), floor(sqrt("_rows")))
    is_top_in_bucket = col("_leads")
    # Rank each key's top rows together in the null bucket; other rows stay in their salt buckets.
    should_keep = is_top_in_bucket & is_top_ranked(when(~is_top_in_bucket, salt))
    ranked_df = candidates_df.withColumn("_leads", is_top_ranked(salt))
    return ranked_df.select(*columns, should_keep.alias("_survives"))


@job
def source_key_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine source key duplicates and rebuild the facts so that each item is counted once."""
    warehouse = Warehouse.for_job(spark, output_dir)
    warehouse_dir = warehouse.location

    def deduplicate_table(table: str) -> tuple[DataFrame, DataFrame]:
        deduplicated_df, duplicates_df = split_duplicates(
            read_input(spark, data_dir, table), PRIMARY_KEYS[table]
        )
        deduplicated_df = save_table(
            deduplicated_df, f"{warehouse_dir}/repaired/{table}"
        )
        return deduplicated_df, save_table(
            duplicates_df, f"{warehouse_dir}/key_quarantine/{table}"
        )

    retained_counts_df, removed_counts_df = (
        row_counts(dict(zip(PRIMARY_KEYS, dfs))).withColumnRenamed(
            "row_count", count_col
        )
        for count_col, dfs in zip(
            ("kept", "removed"),
            zip(*run_concurrently(spark, deduplicate_table, PRIMARY_KEYS)),
        )
    )
    save_table(
        retained_counts_df.join(removed_counts_df, "table_name"),
        f"{warehouse_dir}/repair_report",
    )

    warehouse.link_sources(
        {table: f"{warehouse_dir}/repaired/{table}" for table in PRIMARY_KEYS}
    )
    warehouse.link_sources(
        {table: input_path(data_dir, table) for table in UNCHANGED_TABLES}
    )
    warehouse.build_models()
    raise_on_failures(
        warehouse.run_tests([c for c in MODEL_CHECKS if c.test_name == "unique"])
    )
    customer_states_df = warehouse["fct_orders"].select("order_id", "customer_state")
    return join_dimensions(
        warehouse["fct_order_items"], order_id=customer_states_df
    ).select(
        *(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "total_item_value",
            CATEGORY,
        ),
        *(
            "seller_city",
            "seller_state",
            "order_purchase_date",
            "order_status",
            "customer_state",
        ),
    )
