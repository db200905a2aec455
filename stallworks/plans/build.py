"""Jobs that run individual warehouse steps on Parquet inputs and summarize their output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, count_if, lit, when

from stallworks.functions.dates import calendar_days
from stallworks.jobs import job
from stallworks.models.staging import STAGING_MODELS
from stallworks.models.tables import MARTS_FOLDER, MODELS
from stallworks.operators.counts import row_counts
from stallworks.plans.warehouse import BY_PURCHASE_DAY, STAGING, Warehouse
from stallworks.scratch import resolve_output_folder
from stallworks.session import run_concurrently
from stallworks.sources.parquet import PartitionedTable, input_path, read_input
from stallworks.sources.schemas import SOURCE_TABLES


def count_source_rows(warehouse: Warehouse) -> DataFrame:
    """Count rows per source table, with orders broken down by daily partition."""
    day = col(BY_PURCHASE_DAY.column).alias("partition_day")
    order_counts = (
        warehouse.spark.table(warehouse.identifier("shop_orders"))
        .groupBy(lit("shop_orders").alias("table_name"), day)
        .agg(count("*").alias("row_count"))
    )
    other_tables = {
        table: warehouse[table] for table in SOURCE_TABLES if table != "shop_orders"
    }
    return order_counts.unionByName(row_counts(other_tables), allowMissingColumns=True)


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return the layer, materialization and row count of each built model."""
    is_staging = col("model").isin(*STAGING_MODELS)
    return row_counts({model: warehouse[model] for model in MODELS}, "model").select(
        "model",
        when(is_staging, STAGING).otherwise(MARTS_FOLDER).alias("layer"),
        when(is_staging, "view").otherwise("table").alias("materialization"),
        "row_count",
    )


def summarize_quality_gate(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Return each model's row count and test results, with the run's overall pass/fail status."""
    test_summary = report.groupBy("model").agg(
        count("*").alias("test_count"),
        count_if(~col("passed")).alias("failed_tests"),
        F.sum("failures").alias("failures"),
    )
    return (
        count_model_rows(warehouse)
        .select("model", "row_count")
        .join(test_summary, "model", "left")
        .fillna(0)
        .withColumn("run_passed", report.agg(bool_and("passed")).scalar())
    )


def daily_orders(
    orders: PartitionedTable, first_day: dt.date, last_day: dt.date, status: str
) -> DataFrame:
    """Return daily order counts and average delivery days, pruning partitions by date range."""
    day = col(orders.layout.column)
    delivery_days = calendar_days(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return (
        orders.scan()
        .where(day.between(first_day, last_day) & (col("order_status") == status))
        .groupBy(day.alias("purchase_date"))
        .agg(
            count("*").alias("order_count"),
            avg(delivery_days).alias("avg_delivery_days"),
        )
    )


@job
def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the source tables into the warehouse and count rows per table and daily partition."""
    warehouse = Warehouse.for_job(spark, output_dir)
    paths = [input_path(data_dir, table) for table in SOURCE_TABLES]
    tables = run_concurrently(spark, lambda path: spark.read.parquet(path), paths)
    warehouse.load_sources(dict(zip(SOURCE_TABLES, tables)))
    return count_source_rows(warehouse)


@job
def orders_partition_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = dt.date(2017, 10, 1),
    last_day: dt.date = dt.date(2017, 12, 31),
    status: str = "delivered",
) -> DataFrame:
    """Write orders by day and status, then report on a date range using partition pruning."""
    path = f"{resolve_output_folder(spark, output_dir)}/orders_by_day"
    orders = read_input(spark, data_dir, "shop_orders")
    partitioned_orders = PartitionedTable.write(orders, path, BY_PURCHASE_DAY)
    return daily_orders(partitioned_orders, first_day, last_day, status)


@job
def build_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the staging views and materialized fact tables, and count their rows."""
    return count_model_rows(_build_warehouse(spark, data_dir, output_dir))


@job
def build_and_test_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and test all models and report the quality gate, which the `build` command enforces."""
    warehouse = _build_warehouse(spark, data_dir, output_dir)
    return summarize_quality_gate(warehouse, warehouse.run_tests())


def _build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse.for_job(spark, output_dir)
    sources = {table for model in STAGING_MODELS.values() for table in model.reads}
    warehouse.link_sources({table: input_path(data_dir, table) for table in sources})
    warehouse.build_models()
    return warehouse
