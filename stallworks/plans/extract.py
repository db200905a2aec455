"""A referentially consistent source sample for developing models without the full warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, xxhash64

from stallworks.jobs import job
from stallworks.models.tables import TableProvider, open_tables
from stallworks.operators.counts import union_all
from stallworks.operators.joins import filter_to_referenced_keys
from stallworks.scratch import resolve_output_folder
from stallworks.session import run_concurrently
from stallworks.sources.parquet import input_path, save_table

# Maps each table with an `order_id` to the name of its row count column.
ROW_COUNT_COLUMNS = {
    "shop_orders": "order_rows",
    "order_items": "item_rows",
    "order_payments": "payment_rows",
    "order_reviews": "review_rows",
}


def is_sampled(fraction: float) -> Column:
    """Return a deterministic sampling predicate based only on the hash of `order_id`."""
    normalized_hash = xxhash64("order_id") / 2.0**64 + 0.5
    return col("order_id").isNotNull() & (normalized_hash < fraction)


def write_extract(
    tables: TableProvider, folder: str, fraction: float = 0.1
) -> dict[str, DataFrame]:
    """Write a sample of orders and all related rows to `folder`, in the job input layout."""
    in_sample = is_sampled(fraction)
    orders = save_table(
        tables["shop_orders"].where(in_sample), input_path(folder, "shop_orders")
    )
    extract = {"shop_orders": orders}

    def write_tables(dfs_by_table: Mapping[str, DataFrame]) -> None:
        saved_dfs = run_concurrently(
            orders.sparkSession,
            lambda table: save_table(dfs_by_table[table], input_path(folder, table)),
            dfs_by_table,
        )
        extract.update(zip(dfs_by_table, saved_dfs))

    # Apply the sampling predicate to each table first, so only sampled rows reach the join.
    write_tables(
        {
            table: filter_to_referenced_keys(
                tables[table].where(in_sample), orders, "order_id"
            )
            for table in ROW_COUNT_COLUMNS
            if table != "shop_orders"
        }
    )
    write_tables(
        {
            "customers": filter_to_referenced_keys(
                tables["customers"], orders, "customer_id"
            ),
            "sellers": filter_to_referenced_keys(
                tables["sellers"], extract["order_items"], "seller_id"
            ),
            "products": filter_to_referenced_keys(
                tables["products"], extract["order_items"], "product_id"
            ),
            "category_translation": tables["category_translation"],
        }
    )
    return extract


def count_rows_per_order(tables: TableProvider) -> DataFrame:
    """Count the rows per order in each table listed in `ROW_COUNT_COLUMNS`."""
    unioned = union_all(
        tables[table].select("order_id", lit(table).alias("source"))
        for table in ROW_COUNT_COLUMNS
    )
    return unioned.groupBy("order_id").agg(
        *(
            count_if(unioned.source == table).alias(name)
            for table, name in ROW_COUNT_COLUMNS.items()
        )
    )


@job
def order_sample_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of orders with related rows, and count rows per order."""
    folder = f"{resolve_output_folder(spark, output_dir)}/extract"
    return count_rows_per_order(write_extract(open_tables(spark, data_dir), folder))
