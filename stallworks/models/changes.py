"""Incrementally update orders and their fact tables from the change data capture (CDC) feed.

Each change contains the full after-image of an order. The latest change by event time wins,
regardless of out-of-order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from stallworks.functions.dates import utc_month_sql
from stallworks.jobs import job
from stallworks.models.facts import item_facts, order_facts
from stallworks.models.staging import STAGING_MODELS
from stallworks.models.tables import TableProvider, open_tables, store_fact_table
from stallworks.operators.joins import filter_to_referenced_keys
from stallworks.operators.merge import merge_changes
from stallworks.operators.ordered import Lead, GroupSum, OrderedGroups, Lag, RowNumber
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import Layout, PartitionedTable, read_input, save_table
from stallworks.sources.schemas import INPUT_SCHEMAS, ORDER_COLUMNS

VERSION_COLUMNS = ("changed_at", "change_id")

CURRENT_ORDERS_LAYOUT = Layout(
    "purchase_month", utc_month_sql("order_purchase_timestamp")
)
CURRENT_ORDERS_SCHEMA = StructType(
    [
        INPUT_SCHEMAS["order_changes"][name]
        for name in (*ORDER_COLUMNS, "change_id", "changed_at")
    ]
)


def store_current_orders(orders: DataFrame, path: str) -> PartitionedTable:
    """Initialize the current orders table from a snapshot, with null version columns."""
    snapshot = orders.withColumns({column: lit(None) for column in VERSION_COLUMNS}).to(
        CURRENT_ORDERS_SCHEMA
    )
    return PartitionedTable.write(snapshot, path, CURRENT_ORDERS_LAYOUT)


def merge_order_changes(current_orders: PartitionedTable, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes to the current orders table."""
    merge_changes(
        current_orders,
        changes,
        "order_id",
        VERSION_COLUMNS,
        lambda df: df.where("NOT is_deleted"),
    )


def order_facts_of(
    keys: DataFrame, orders: DataFrame, tables: TableProvider
) -> DataFrame:
    """Build order facts for the `order_id`s in `keys` from their staged `orders`."""
    return order_facts(
        orders,
        filter_to_referenced_keys(tables["stg_customers"], orders, "customer_id"),
        filter_to_referenced_keys(tables["stg_order_payments"], keys, "order_id"),
        filter_to_referenced_keys(tables["stg_order_reviews"], keys, "order_id"),
    )


def item_facts_of(
    keys: DataFrame, orders: DataFrame, tables: TableProvider
) -> DataFrame:
    """Build item facts for the `order_id`s in `keys` from their staged `orders`.

    As in a full refresh, items of a deleted order are retained with a null date and status.
    """
    items = materialize(
        filter_to_referenced_keys(tables["stg_order_items"], keys, "order_id")
    )
    products = filter_to_referenced_keys(tables["stg_products"], items, "product_id")
    sellers = filter_to_referenced_keys(tables["stg_sellers"], items, "seller_id")
    return item_facts(items, products, sellers, orders)


INCREMENTAL_FACT_BUILDERS = {
    "fct_orders": order_facts_of,
    "fct_order_items": item_facts_of,
}


def update_order_facts(
    facts: PartitionedTable, changes: DataFrame, tables: TableProvider
) -> None:
    """Recompute rows for changed orders in an order fact table stored outside a warehouse."""
    _update_facts("fct_orders", facts, changes, tables)


def update_item_facts(
    facts: PartitionedTable, changes: DataFrame, tables: TableProvider
) -> None:
    """Recompute rows for changed orders in an item fact table stored outside a warehouse."""
    _update_facts("fct_order_items", facts, changes, tables)


def _update_facts(
    table_name: str, facts: PartitionedTable, changes: DataFrame, tables: TableProvider
) -> None:
    def build_updated_facts(latest_changes: DataFrame) -> DataFrame:
        orders = STAGING_MODELS["stg_orders"].apply(
            latest_changes.where("NOT is_deleted")
        )
        return materialize(
            INCREMENTAL_FACT_BUILDERS[table_name](latest_changes, orders, tables)
        )

    merge_changes(facts, changes, "order_id", VERSION_COLUMNS, build_updated_facts)


def status_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order status.

    Consecutive changes to an order with the same status or deleted state collapse into one row.
    """
    status = when(~col("is_deleted"), col("order_status")).alias("order_status")
    distinct_changes = (
        changes.where(col("order_id").isNotNull())
        .select("order_id", *VERSION_COLUMNS, "is_deleted", status)
        .distinct()
    )
    state = struct("is_deleted", "order_status")
    versions = (
        OrderedGroups.of(distinct_changes, ["order_id"], VERSION_COLUMNS)
        .annotate(
            change_no=RowNumber(), changes=GroupSum(lit(1)), state_before=Lag(state)
        )
        .where(~state.eqNullSafe(col("state_before")))
        .annotate(version_no=RowNumber(), next=Lead(struct("changed_at", "change_no")))
        .rows()
    )
    end_change_no = coalesce(col("next.change_no"), col("changes") + 1)
    return versions.select(
        "order_id",
        col("version_no").cast("int"),
        "order_status",
        "is_deleted",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        (end_change_no - col("change_no")).alias("change_count"),
    )


@job
def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders snapshot, merge the change feed into it and return the result."""
    path = f"{resolve_output_folder(spark, output_dir)}/current_orders"
    orders = store_current_orders(read_input(spark, data_dir, "shop_orders"), path)
    merge_order_changes(orders, read_input(spark, data_dir, "order_changes"))
    return orders.rows().drop("changed_at")


@job
def fct_orders_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order facts, update them incrementally from the change feed and return them."""
    tables = open_tables(spark, data_dir)
    facts = store_fact_table(
        tables, "fct_orders", resolve_output_folder(spark, output_dir)
    )
    update_order_facts(facts, tables["order_changes"], tables)
    return facts.rows()


@job
def fct_order_items_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the item facts and apply the change feed to keep them in sync with the order facts."""
    tables = open_tables(spark, data_dir)
    facts = store_fact_table(
        tables, "fct_order_items", resolve_output_folder(spark, output_dir)
    )
    update_item_facts(facts, tables["order_changes"], tables)
    return facts.rows()


@job
def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 order status history, which a full refresh would lose."""
    periods = status_periods(read_input(spark, data_dir, "order_changes"))
    return save_table(
        periods, f"{resolve_output_folder(spark, output_dir)}/order_status_history"
    )
