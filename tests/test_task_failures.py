"""Tests that retrying partially completed tasks does not drop or duplicate rows."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame

from stallworks.operators.joins import join_dimensions
from stallworks.operators.ordered import OrderedGroups, RowNumber
from stallworks.sources.parquet import save_table
from stallworks.sources.raw_zone import land_delivery
from tests.support import assert_same_rows, list_files_recursive

ROW_COUNT = 200


def build_flaky_range(spark) -> DataFrame:
    """Return `range(ROW_COUNT)` as `id`. Each task's first attempt emits its rows, then fails."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    return spark.range(0, ROW_COUNT, 1, 2).mapInArrow(fail_first_attempt, "id bigint")


def test_save_table_writes_each_row_exactly_once(spark, tmp_path):
    saved_df = save_table(build_flaky_range(spark), str(tmp_path / "numbers"))
    assert_same_rows(saved_df, [(n,) for n in range(ROW_COUNT)])


def test_skewed_group_has_consecutive_row_numbers(crowded):
    df = build_flaky_range(crowded).selectExpr("'hot' AS key", "id")
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["id"]).annotate(number=RowNumber()).rows()
    )
    assert_same_rows(numbered_df, [("hot", n, n + 1) for n in range(ROW_COUNT)])


def test_salted_join_matches_each_row_once(crowded):
    df = build_flaky_range(crowded).selectExpr("string(id % 2) AS key", "id")
    joined_df = join_dimensions(df, key=crowded.sql("SELECT '1' AS key, 'odd' AS note"))
    assert_same_rows(
        joined_df, [(str(n % 2), n, "odd" if n % 2 else None) for n in range(ROW_COUNT)]
    )


def test_land_delivery_writes_complete_file(crowded, tmp_path):
    records_df = build_flaky_range(crowded).selectExpr(
        "'raw/sellers/a.csv' AS file_path",
        "id AS record_no",
        "string(id) AS record_text",
    )
    land_delivery(records_df, str(tmp_path))
    assert list_files_recursive(tmp_path) == {"sellers/a.csv"}
    assert (tmp_path / "sellers" / "a.csv").read_text().split() == list(
        map(str, range(ROW_COUNT))
    )
