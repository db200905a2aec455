"""Tests for merging the change data capture (CDC) feed into persisted tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stallworks.models.changes import (
    merge_order_changes,
    store_current_orders,
    update_item_facts,
    update_order_facts,
)
from stallworks.models.tables import open_tables, store_fact_table
from stallworks.sources.parquet import PartitionedTable
from stallworks.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    change,
    list_files_recursive,
    run_reference_sql,
    write_inputs,
)

JANUARY, FEBRUARY, MARCH = (utc_timestamp(f"2018-0{month}-15") for month in (1, 2, 3))


@pytest.fixture
def orders(spark, tmp_path) -> PartitionedTable:
    purchases = [
        ("jan", JANUARY),
        ("jan", JANUARY),
        ("feb", FEBRUARY),
        (None, MARCH),
        ("when", None),
    ]
    rows = [
        (order_id, "c", "created", purchased_at) for order_id, purchased_at in purchases
    ]
    tables = open_tables(spark, write_inputs(tmp_path / "inputs", shop_orders=rows))
    return store_current_orders(tables["shop_orders"], str(tmp_path / "orders"))


def merge(table: PartitionedTable, *changes: dict) -> None:
    merge_order_changes(
        table, table.spark.createDataFrame(changes, INPUT_SCHEMAS["order_changes"])
    )


def get_order_statuses(table: PartitionedTable, order_id: str) -> list[str]:
    return [
        row.order_status
        for row in table.rows().where(col("order_id") == order_id).collect()
    ]


def test_merge_moves_order_without_rewriting_unaffected_partitions(orders):
    february_partition = Path(orders.path) / "purchase_month=2018-02-01"
    files_before = list_files_recursive(february_partition)
    month_change = change(
        1, "2018-08-01", "jan", "shipped", order_purchase_timestamp=MARCH
    )
    merge(orders, month_change, change(2, "2018-08-01", "when", is_deleted=True))

    assert list_files_recursive(february_partition) == files_before
    assert_same_rows(
        orders.rows().select("order_id", "order_purchase_timestamp", "change_id"),
        [("jan", MARCH, 1), ("feb", FEBRUARY, None), (None, MARCH, None)],
    )


def test_replaying_changes_rewrites_no_files(orders):
    changes = change(1, "2018-08-01", "new", "created"), change(
        2, "2018-08-01", "feb", "shipped"
    )
    merge(orders, *changes)
    files_before = list_files_recursive(orders.path)
    merge(orders, *changes)
    assert list_files_recursive(orders.path) == files_before


def test_only_newer_change_restores_deleted_order(orders):
    merge(orders, change(5, "2018-08-05", "feb", is_deleted=True))
    merge(
        orders,
        change(9, "2018-08-04", "feb", "older"),
        change(4, "2018-08-05", "feb", "tied"),
    )
    assert get_order_statuses(orders, "feb") == []
    merge(orders, change(6, "2018-08-05", "feb", "restored"))
    assert get_order_statuses(orders, "feb") == ["restored"]


@pytest.mark.parametrize(
    ("name", "update"),
    [("fct_orders", update_order_facts), ("fct_order_items", update_item_facts)],
)
def test_incremental_fact_updates_match_full_refresh(
    spark, awkward_dir, tmp_path, name, update
):
    tables = open_tables(spark, awkward_dir)
    fact_table = store_fact_table(tables, name, str(tmp_path))
    for overlapping_batch_filter in ("change_id >= 120", "change_id < 180"):
        update(
            fact_table, tables["order_changes"].where(overlapping_batch_filter), tables
        )
    assert_same_rows(
        fact_table.rows(), run_reference_sql(awkward_dir, f"{name}_incremental")
    )
