"""Tests for key deduplication, build diffs and file compaction."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from stallworks.cli import main
from stallworks.quality import repair
from stallworks.quality.repair import PRIMARY_KEYS, source_key_repair, split_duplicates
from stallworks.quality.restatements import diff_builds
from stallworks.scratch import materialize
from stallworks.sources.compaction import compact_table, get_partition_file_stats
from stallworks.sources.parquet import PartitionedTable, read_input
from stallworks.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    list_files_recursive,
    get_executed_plan,
    collect_sorted_rows,
    write_inputs,
)


def expected_deduplication_split(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    def sort_key(row: tuple) -> tuple:
        cells = [
            (cell is None, cell != cell, cell if cell == cell else 0) for cell in row
        ]
        return row.count(None), cells

    seen_keys = set()
    deduplicated = []
    duplicates = []
    for row in sorted(rows, key=sort_key):
        (
            duplicates if row[0] is not None and row[0] in seen_keys else deduplicated
        ).append(row)
        seen_keys.add(row[0])
    return deduplicated, duplicates


def test_key_repair_deduplicates_tables_and_prevents_item_fanout(
    either_session, awkward_dir, tmp_path
):
    actual_df = source_key_repair(either_session, awkward_dir, str(tmp_path))
    source_db = connect_duckdb(awkward_dir, "stg_order_items")
    tables = {
        name: collect_sorted_rows(source_db.table(name).to_arrow_table())
        for name in INPUT_SCHEMAS
    }

    def read_output(name: str):
        return either_session.read.parquet(f"{tmp_path}/warehouse/{name}")

    expected_report = []
    for table in PRIMARY_KEYS:
        tables[table], duplicates = expected_deduplication_split(tables[table])
        assert_same_rows(read_output(f"repaired/{table}"), tables[table])
        assert_same_rows(read_output(f"key_quarantine/{table}"), duplicates)
        expected_report.append((table, len(tables[table]), len(duplicates)))
    assert_same_rows(read_output("repair_report"), expected_report)

    expected_db = connect_duckdb(
        write_inputs(tmp_path / "expected", **tables), "fct_orders", "fct_order_items"
    )
    join_clause = (
        "fct_order_items LEFT JOIN (SELECT order_id, customer_state FROM fct_orders)"
    )
    expected = expected_db.sql(
        f"SELECT {', '.join(actual_df.columns)} FROM {join_clause} USING (order_id)"
    )
    assert_same_rows(actual_df, expected.to_arrow_table())
    assert actual_df.count() == len(source_db.table("stg_order_items"))


def test_split_duplicates_compares_and_materializes_only_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    sellers = [(f"s{i}", "01000", "santos", "SP") for i in range(500)]
    sellers_df = read_input(
        spark, write_inputs(tmp_path, sellers=sellers + sellers[:3]), "sellers"
    )
    materialized = []
    monkeypatch.setattr(
        repair, "materialize", lambda df: materialized.append(df) or materialize(df)
    )

    deduplicated_df, duplicates_df = split_duplicates(sellers_df, "seller_id")
    assert [df.count() for df in materialized] == [3, 6]
    assert "seller_city" not in get_executed_plan(materialized[0])
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert get_executed_plan(duplicates_df).count("FileScan") == 1
    assert_same_rows(deduplicated_df, sellers)
    assert_same_rows(duplicates_df, sellers[:3])


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_split_duplicates_handles_hot_null_and_empty_keys(
    either_session, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda key: length(key) % 2)
    texts = (None, "", "B", "a", "é")
    numbers = (None, math.nan, math.inf, 1.0)
    rows = [("hot", text, number) for text in texts for number in numbers] * 20
    rows += [
        (None, None, None),
        (None, "a", 1.0),
        ("", "a", 1.0),
        ("twice", None, None),
    ] * 2
    rows += [
        ("nan", "a", math.nan),
        ("nan", "a", None),
        ("tie", None, 1.0),
        ("tie", "z", None),
    ]
    rows += [("HOT", None, None), ("hot ", "a", 1.0)]
    input_df = either_session.createDataFrame(rows, "id string, t string, d double")
    for actual_df, expected in zip(
        split_duplicates(input_df, "id"), expected_deduplication_split(rows)
    ):
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("rows", [[], [("a", 1), (None, 2), (None, 2)]])
def test_split_duplicates_keeps_all_rows_without_duplicate_keys(either_session, rows):
    deduplicated_df, duplicates_df = split_duplicates(
        either_session.createDataFrame(rows, "id string, n int"), "id"
    )
    assert_same_rows(deduplicated_df, rows)
    assert duplicates_df.isEmpty()


def test_split_duplicates_keeps_first_signed_zero(either_session):
    rows = [("a", -0.0), ("a", 0.0), ("b", 0.0), ("b", -0.0)]
    split_dfs = split_duplicates(
        either_session.createDataFrame(rows, "id string, d double"), "id"
    )
    assert [str(collect_sorted_rows(df)) for df in split_dfs] == [
        str(rows[::2]),
        str(rows[1::2]),
    ]


def test_diff_builds_detects_value_and_count_changes_but_ignores_rounding(
    either_session,
):
    unchanged = [("nan", None, math.nan), ("null", None, None), ("inf", "a", math.inf)]
    old = [
        ("rounded", "a", 0.1 + 0.2),
        ("twice", "a", 1.0),
        ("gone", "", 1.0),
        ("big", "a", 1e308),
    ]
    new = [("rounded", "a", 0.3), *[("twice", "a", 1.0)] * 2, ("new", "a", 1.0)]
    old += [
        ("swapped", "a", 1.0),
        ("swapped", "b", 2.0),
        ("both", None, 0.0),
        ("text", "a", 0.3),
    ]
    new += [("swapped", "a", 2.0), ("swapped", "b", 1.0), ("both", "", None)]
    new += [("text", "A", 0.1 + 0.2), ("big", "a", math.inf)]
    schema = "id string, t string, d double"
    builds = (
        either_session.createDataFrame(unchanged + rows, schema) for rows in (old, new)
    )
    assert_same_rows(
        diff_builds(*builds, "id"),
        [
            ("twice", "changed", 1, 2, []),
            ("gone", "removed", 1, 0, []),
            ("new", "added", 0, 1, []),
            ("swapped", "changed", 2, 2, []),
            ("both", "changed", 1, 1, ["d", "t"]),
            ("text", "changed", 1, 1, ["t"]),
            ("big", "changed", 1, 1, ["d"]),
        ],
    )


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, tmp_path
):
    month_expr = "CASE WHEN id = 0 THEN date'2018-01-01' WHEN id % 4 > 0 THEN date'2018-02-01' END"
    df = spark.range(0, 4000, 1, 12).selectExpr(
        "id % 3 AS value", f"{month_expr} AS month"
    )
    path = str(tmp_path / "table")
    df.write.partitionBy("month").parquet(path)
    january_files = list_files_recursive(Path(path, "month=2018-01-01"))
    table = PartitionedTable.found_at(spark, path)

    target_bytes = (
        get_partition_file_stats(table).where("month IS NULL").first().bytes // 3 + 1
    )
    assert set(compact_table(table, target_bytes)) == {dt.date(2018, 2, 1), None}
    assert 1 < get_partition_file_stats(table).where("month IS NULL").first().files <= 3
    assert main(["compact", f"--table={path}"]) == 0
    assert {row.files for row in get_partition_file_stats(table).collect()} == {1}
    assert list_files_recursive(Path(path, "month=2018-01-01")) == january_files
    assert_same_rows(table.scan(), df)
    assert compact_table(table) == []
