"""Tests for job side outputs and for the full refresh against reference SQL."""

from __future__ import annotations

import pytest

from stallworks.plans.refresh import warehouse_full_refresh, warehouse_refresh_restart
from stallworks.quality.audits import staging_drop_audit
from stallworks.quality.deliveries import column_drift, csv_reject_quarantine
from stallworks.sources.schemas import SOURCE_SCHEMAS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_reference_sql,
    write_typed_export,
)


@pytest.fixture(scope="module")
def export_dir(sample_dir, tmp_path_factory) -> str:
    return write_typed_export(sample_dir, tmp_path_factory.mktemp("export"))


def test_full_refresh_matches_reference_sql(spark, sample_dir, export_dir):
    def get_metric_rows(
        metric: str, value_col: str, format_label=lambda group: group
    ) -> list[tuple]:
        reference = run_reference_sql(export_dir, metric)
        pairs = zip(
            reference[0].to_pylist(), reference[value_col].cast("double").to_pylist()
        )
        return [(metric, format_label(group), value) for group, value in pairs]

    quality_results = collect_sorted_rows(
        run_reference_sql(export_dir, "quality_test_suite")
    )
    expected = [
        *get_metric_rows("revenue_by_category", "revenue"),
        *get_metric_rows(
            "revenue_by_month", "revenue", lambda month: month and f"{month:%Y-%m}"
        ),
        *get_metric_rows("orders_by_state", "order_count"),
        *get_metric_rows("delivery_days_by_state", "avg_delivery_days"),
        *(
            ("test_failures", ".".join(row[:3]), float(row[3]))
            for row in quality_results
        ),
    ]
    assert_same_rows(warehouse_full_refresh(spark, sample_dir), expected)


def test_refresh_restart_produces_same_fact_table(
    spark, sample_dir, export_dir, tmp_path
):
    fact_df = warehouse_refresh_restart(spark, sample_dir, str(tmp_path))
    assert_same_rows(fact_df, run_reference_sql(export_dir, "fct_orders"))
    assert len(list((tmp_path / "lake").iterdir())) == 1


def test_dropped_rows_are_quarantined_with_all_columns_and_drop_reason(
    spark, awkward_dir, tmp_path
):
    audit_rows = collect_sorted_rows(
        staging_drop_audit(spark, awkward_dir, str(tmp_path))
    )
    for table in {row[0] for row in audit_rows}:
        quarantine_df = spark.read.parquet(str(tmp_path / "staging_quarantine" / table))
        assert quarantine_df.columns == [*SOURCE_SCHEMAS[table].names, "drop_reason"]
        expected = [
            row[1:3] for row in audit_rows if row[0] == table and row[1] != "kept"
        ]
        assert_same_rows(quarantine_df.groupBy("drop_reason").count(), expected)


def test_valid_and_rejected_counts_sum_to_records_read(spark, awkward_dir, tmp_path):
    csv_reject_quarantine(spark, awkward_dir, str(tmp_path))
    query = """
        SELECT table_name, count(*), count(reason), count(*) - count(reason)
        FROM table_records LEFT JOIN csv_reject_quarantine USING (table_name, file_path, record_no)
        WHERE is_data GROUP BY table_name
    """
    expected = (
        connect_duckdb(awkward_dir, "table_records", "csv_reject_quarantine")
        .sql(query)
        .fetchall()
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "csv_reject_summary")), expected)


def test_column_drift_flags_null_rate_spikes_and_empty_tables(spark):
    def make_df(num_rows: int, null_every: int):
        return spark.range(num_rows).selectExpr(f"nullif(id % {null_every}, 0) AS cell")

    before = dict.fromkeys(["steady", "broken", "lost", "tiny"], make_df(1000, 50))
    after = {
        "steady": make_df(2000, 40),
        "broken": make_df(1000, 3),
        "lost": make_df(0, 1),
    }
    drift_df = column_drift(before, after | {"tiny": make_df(10, 10)})
    assert_same_rows(
        drift_df.where("has_drifted").select("table_name"), [("broken",), ("lost",)]
    )
