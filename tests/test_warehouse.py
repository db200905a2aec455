"""Tests for the warehouse, the refresh pipeline and the CLI."""

from __future__ import annotations

import datetime as dt
import shutil
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from stallworks.cli import main
from stallworks.jobs import all_jobs
from stallworks.models.tables import MODELS, fact_rows, open_tables
from stallworks.plans import warehouse as warehouse_module
from stallworks.plans.build import daily_orders
from stallworks.plans.refresh import Refresh
from stallworks.plans.warehouse import BY_PURCHASE_DAY, Warehouse
from stallworks.quality.suite import MODEL_CHECKS
from stallworks.reports.dashboard import revenue_by_category
from stallworks.sources.csv_files import FLAT_FILE_NAMES
from stallworks.sources.lake import Lake
from stallworks.sources.parquet import PartitionedTable
from stallworks.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    change,
    list_files_recursive,
    get_executed_plan,
    write_inputs,
    write_rows,
)

# Synthetic export that passes all data quality checks.
VALID_EXPORT = {
    "shop_orders": [
        "o1,c1,delivered,2018-01-31 23:59:59,,,2018-02-01 00:00:01,",
        "o2,c2,shipped,2018-02-10 08:00:00,,,,",
    ],
    "order_items": ["o1,1,p1,s1,,100,10", "o2,1,p2,s1,,20,2.5"],
    "order_payments": ["o1,1,voucher,1,60", "o1,2,voucher,1,50"],
    "order_reviews": ["r1,o1,5,,,,", "r2,o1,4,,,,"],
    "customers": ["c1,b1,00001,são luz,aa", "c2,b2,00002,rio-claro,BB"],
    "sellers": ["s1,00001,são luz,aa"],
    "products": ["p1,casa,,,,,,,", "p2,,,,,,,,"],
    "geolocation": [],
    "category_translation": ["casa,home"],
}


def write_export(export_dir: Path, **extra_records: list[str]) -> str:
    for table, records in VALID_EXPORT.items():
        (export_dir / table).mkdir(parents=True, exist_ok=True)
        lines = ["header", *records, *extra_records.get(table, [])]
        (export_dir / table / "export.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
    return str(export_dir)


def run_command(command: str, *args: str, **options: object) -> int:
    return main(
        [command, *args, *(f"--{name}={value}" for name, value in options.items())]
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse built from `VALID_EXPORT` by the `refresh` command."""
    base_dir = tmp_path_factory.mktemp("refresh")
    raw = write_export(base_dir / "raw")
    location = base_dir / "ware house's"
    exit_code = run_command(
        "refresh", raw=raw, lake=base_dir / "lake", warehouse=location, name="sound"
    )
    assert exit_code == 0
    return Warehouse(spark, str(location), "sound")


def test_refresh_builds_fact_tables_and_reports_all_checks(built):
    columns = (
        "order_id",
        "delivery_days",
        "customer_city",
        "payment_count",
        "avg_review_score",
    )
    assert_same_rows(
        built["fct_orders"].select(*columns),
        [("o1", 1, "São Luz", 2, 4.5), ("o2", None, "Rio-Claro", None, None)],
    )
    assert built.test_report().where("passed").count() == len(MODEL_CHECKS) == 34


def test_staging_models_are_views_and_facts_are_tables_with_column_comments(
    spark, built
):
    for model in MODELS:
        table = spark.catalog.getTable(built.identifier(model))
        is_view = model.startswith("stg_")
        assert table.tableType == ("VIEW" if is_view else "EXTERNAL")
        assert table.database == ("sound_staging" if is_view else "sound_marts")
    columns = spark.catalog.listColumns(built.identifier("fct_orders"))
    assert all(column.description or column.isPartition for column in columns)


def test_attach_registers_existing_files_under_new_name(spark, built):
    attached = Warehouse(spark, built.location, "attached").attach()
    for table in ("shop_orders", "stg_products", "fct_order_items"):
        assert_same_rows(attached[table], built[table])


def test_rejects_name_registered_to_another_location(spark, built, tmp_path):
    with pytest.raises(ValueError, match="choose another name"):
        Warehouse(spark, str(tmp_path), built.name)


def test_warehouse_reports_read_materialized_fact_tables(spark, built):
    revenue_df = revenue_by_category(spark, built.location)
    assert "Join" not in get_executed_plan(revenue_df)
    assert_same_rows(
        revenue_df, [("home", 1, 110.0, 100.0), ("unknown", 1, 22.5, 20.0)]
    )


def test_dashboard_sql_jobs_and_run_commands(spark, built, tmp_path, capsys):
    options = {"warehouse": built.location, "name": built.name}
    assert run_command("dashboard", **options) == 0
    assert (
        run_command(
            "sql", "SELECT seller_city FROM sound_staging.stg_sellers", **options
        )
        == 0
    )
    assert run_command("jobs") == 0
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("2018-02", "22.5", "São Luz", *all_jobs()))

    assert (
        run_command("run", "orders_by_state", data=built.location, output=tmp_path) == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "results" / "orders_by_state"))
    assert_same_rows(result_df, [("AA", 1), ("BB", 1)])


def test_merge_keeps_orders_and_facts_consistent(spark, built, tmp_path):
    location = shutil.copytree(
        built.location.removeprefix("file:"), tmp_path / "warehouse"
    )
    updated_fields = {
        "customer_id": "c2",
        "order_purchase_timestamp": utc_timestamp("2018-03-03"),
    }
    changes = [
        change(1, "2018-08-01", "o1", is_deleted=True),
        change(2, "2018-08-01", "o2", "delivered", **updated_fields),
    ]
    write_rows(tmp_path / "feed.parquet", "order_changes", changes)
    run_command(
        "merge", warehouse=location, name="merged", changes=tmp_path / "feed.parquet"
    )

    merged = Warehouse(spark, str(location), "merged")
    columns = ("order_id", "order_status", "order_purchase_date")
    expected = ("o2", "delivered", dt.date(2018, 3, 3))
    assert_same_rows(merged["stg_orders"].select(*columns), [expected])
    assert_same_rows(merged["fct_orders"].select(*columns), [expected])
    assert_same_rows(
        merged["fct_order_items"].select(*columns), [expected, ("o1", None, None)]
    )


@pytest.fixture
def copied(spark, built, tmp_path) -> Warehouse:
    location = shutil.copytree(
        built.location.removeprefix("file:"), tmp_path / "warehouse"
    )
    return Warehouse(spark, str(location), f"copy_{uuid.uuid4().hex}").attach()


def test_facts_stay_consistent_after_merge_retry_and_rebuild(copied, monkeypatch):
    def merge(*changes: dict) -> None:
        copied.merge_changes(
            copied.spark.createDataFrame(changes, INPUT_SCHEMAS["order_changes"])
        )

    def assert_facts_consistent() -> None:
        assert_same_rows(
            copied["fct_orders"].select("order_id", "order_status"), [("o1", "new")]
        )
        for fact in ("fct_orders", "fct_order_items"):
            assert_same_rows(copied[fact], fact_rows(copied, fact))

    update = change(3, "2018-08-03", "o1", "new", customer_id="c1")
    deletion = change(4, "2018-08-03", "o2", is_deleted=True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse_module, "replace_rows", lambda *_: 1 / 0)
        merge(update, deletion)
    merge(update, deletion)
    assert_facts_consistent()
    copied.build_models()
    merge(*(change(n, "2018-08-01", f"o{n}", "old", customer_id="c1") for n in (1, 2)))
    assert_facts_consistent()


def test_incomplete_export_is_rejected_without_side_effects(copied, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "orders_dataset.csv").write_text("header\no9\n")
    raw, lake = tmp_path / "raw", tmp_path / "lake"
    options = {"warehouse": copied.location, "name": copied.name}
    assert run_command("refresh", raw=raw, lake=lake, **options) == 2
    assert run_command("publish", raw=raw, lake=lake) == 2
    assert run_command("convert", raw=raw, processed=lake) == 2
    assert "has no file for order_items, order_payments" in capsys.readouterr().err
    assert not lake.exists() and copied["shop_orders"].count() == 2
    assert run_command("publish", "--allow-missing", raw=raw, lake=lake) == 0


def test_superseded_releases_are_listed_but_not_deleted(spark, tmp_path, capsys):
    releases = [
        Lake(spark, str(tmp_path)).publish({"a": spark.range(1)}) for _ in range(3)
    ]
    assert run_command("superseded", lake=tmp_path, keep=2) == 0
    assert capsys.readouterr().out.split() == releases[:1]
    assert all(Path(release).exists() for release in releases)


def test_load_failure_mid_write_preserves_existing_rows(spark, built, copied):
    def build_source_df(table: str, fail_at_id: int):
        key_col = when(col("id") == fail_at_id, raise_error("disk full")).otherwise(
            "new"
        )
        key_field, *other_fields = built[table].schema.fields
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in other_fields
        )
        return spark.range(0, 40, 1, 2).select(
            key_col.alias(key_field.name), *null_cols
        )

    with pytest.raises(Exception, match="disk full"):
        valid_df = build_source_df("shop_orders", -1)
        failing_df = build_source_df("sellers", 39)
        copied.load_sources({"shop_orders": valid_df, "sellers": failing_df})
    reattached = Warehouse(spark, copied.location, f"{copied.name}_again").attach()
    for table in ("shop_orders", "sellers"):
        for reader in (copied, reattached, open_tables(spark, copied.location)):
            assert_same_rows(reader[table], built[table])
        spark.sql(
            f"ALTER TABLE {copied.identifier(table)} SET TBLPROPERTIES (same = 1)"
        )
        copied.load_sources({table: build_source_df(table, -1)})
        assert copied[table].count() == reattached.attach()[table].count() == 40
        assert (
            spark.sql(f"SHOW TBLPROPERTIES {copied.identifier(table)}").first().key
            == "same"
        )


def test_strict_audit_accepts_flat_export_and_fails_on_invalid_header(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for table, records in VALID_EXPORT.items():
        lines = [",".join(INPUT_SCHEMAS[table].names), *records]
        (tmp_path / "raw" / f"shop_{FLAT_FILE_NAMES[table]}").write_text(
            "\n".join(lines)
        )
    (tmp_path / "raw" / "vendors.txt").write_text("id\ns1")
    options = {"raw": tmp_path / "raw", "output": tmp_path}
    assert run_command("audit", "--strict", **options) == 0
    assert run_command("audit", "--strict", file="sellers=vendors.*", **options) == 1
    headers_df = spark.read.parquet(str(tmp_path / "csv_headers"))
    assert_same_rows(
        headers_df.where("verdict != 'ok'").select("table_name"), [("sellers",)]
    )


def test_sql_command_does_not_truncate_results(spark, built, tmp_path, capsys):
    options = {"warehouse": built.location, "name": built.name}
    run_command("sql", "FROM range(500)", **options)
    assert capsys.readouterr().out.split() == ["id", *map(str, range(500))]
    run_command("sql", "FROM range(500)", output=tmp_path / "result", **options)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 500
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run_command("sql", "FROM range(1)", output=tmp_path, **options)


@pytest.mark.parametrize(
    "name", [model for model in MODELS if model.startswith("stg_")]
)
def test_staging_job_registers_view_under_model_name(spark, tiny_dir, name):
    session = spark.newSession()
    df = all_jobs()[name](session, tiny_dir)
    assert_same_rows(session.table(name), df)


def test_audit_command_validates_files_on_disk(spark, built, tmp_path, capsys):
    # A deliberately malformed review whose comment spans two lines.
    malformed_record = 'r3,o1,4.0,,"two\nlines",,'
    raw = write_export(tmp_path / "raw", order_reviews=[malformed_record])
    (tmp_path / "raw" / "sellers" / "export.csv").write_text("seller_id\n")
    lake = f"{built.location}/../lake"
    assert run_command("audit", raw=raw, output=tmp_path, lake=lake) == 0

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "csv_quarantine")).drop("table_name"),
        [
            (
                "raw/order_reviews/export.csv",
                3,
                "bad_cell",
                "review_score",
                malformed_record,
            )
        ],
    )
    stdout = capsys.readouterr().out
    assert "raw/sellers/export.csv" in stdout and "seller_city" in stdout


def test_job_parameters_are_parsed_to_their_types(spark, tmp_path):
    orders = [
        ("o", "c", "shipped", utc_timestamp(day))
        for day in ("2017-12-31", "2018-01-01", "2018-01-02")
    ]
    options = {
        "data": write_inputs(tmp_path / "inputs", shop_orders=orders),
        "output": tmp_path,
    }
    parameters = ("--set=last_day=2018-01-01", "--set=status=shipped")
    run_command("run", "orders_partition_scan", *parameters, **options)
    assert (
        spark.read.parquet(str(tmp_path / "results" / "orders_partition_scan")).count()
        == 2
    )
    with pytest.raises(SystemExit, match="no parameter 'day'"):
        run_command("run", "orders_partition_scan", "--set=day=1", **options)


def test_stage_commands_overwrite_data_and_fail_on_failed_checks(
    spark, tmp_path, capsys
):
    lake = tmp_path / "lake"
    options = {"warehouse": tmp_path / "warehouse", "name": "stepwise"}
    warehouse = Warehouse(spark, str(options["warehouse"]), options["name"])

    def run_stages(**extra_records: list[str]) -> int:
        run_command(
            "publish", raw=write_export(tmp_path / "raw", **extra_records), lake=lake
        )
        run_command("load", lake=lake, **options)
        return run_command("build", **options)

    assert run_stages(shop_orders=["o3,nobody,lost,2017-05-05 10:00:00,,,,"]) == 1
    assert "stg_orders.order_status.accepted_values: 1" in capsys.readouterr().err
    failed_df = warehouse.test_report().where("NOT passed").select("model", "test_name")
    assert_same_rows(
        failed_df, [("stg_orders", "accepted_values"), ("fct_orders", "relationships")]
    )
    assert warehouse["fct_orders"].count() == 3

    assert run_stages() == 0
    assert warehouse["shop_orders"].count() == warehouse["fct_orders"].count() == 2


def test_interrupted_refresh_resumes_from_failed_stage(spark, built, tmp_path):
    raw = write_export(tmp_path / "raw")
    lake = Lake(spark, str(tmp_path / "lake"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "resumed")
    attempts = []

    def fail_at_sellers(table: str) -> None:
        if table == "sellers":
            attempts.append(table)
            raise OSError("the store is gone")

    failing_refresh = Refresh(
        raw, lake, warehouse, "january", before_table=fail_at_sellers
    )
    with pytest.raises(OSError, match="the store is gone"):
        failing_refresh.run(retries=1)
    assert len(attempts) == 2
    assert failing_refresh.finished_stages() == {"lake"}
    assert not (tmp_path / "warehouse" / "marts").exists()

    release = lake.current_release()
    Refresh(raw, lake, warehouse, "january").run()
    assert lake.current_release() == release
    assert_same_rows(warehouse["fct_order_items"], built["fct_order_items"])


def test_failed_build_does_not_write_test_report(spark, tmp_path):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_command("build", warehouse=tmp_path, name="unloaded")
    assert not (tmp_path / "test_report").exists()


def test_daily_order_partitions_are_sorted_by_status_and_pruned_on_read(
    spark, tmp_path
):
    statuses = ["shipped", "delivered", "canceled", "delivered"]
    timestamps = [
        utc_timestamp("2018-01-01 23:59:59"),
        utc_timestamp("2018-01-02"),
        None,
    ]
    rows = [("o", "c", status, ts) for status in statuses for ts in timestamps]
    orders_df = open_tables(spark, write_inputs(tmp_path / "inputs", shop_orders=rows))[
        "shop_orders"
    ]
    table_dir = tmp_path / "orders"
    table = PartitionedTable.write(orders_df, str(table_dir), BY_PURCHASE_DAY)

    assert len(list_files_recursive(table_dir)) == len(timestamps)
    for file in table_dir.rglob("*.parquet"):
        assert pq.ParquetFile(file).read()["order_status"].to_pylist() == sorted(
            statuses
        )
    # Corrupt the other day's partition so the query fails unless it is pruned.
    (pruned_file,) = table_dir.glob("purchase_day=2018-01-02/*.parquet")
    pruned_file.write_bytes(b"ruined")
    day = dt.date(2018, 1, 1)
    assert_same_rows(daily_orders(table, day, day, "delivered"), [(day, 2, None)])


def test_land_convert_and_stream_commands(spark, tmp_path):
    records = [
        ("raw/order_items/a.csv", 0, "header"),
        ("raw/order_items/a.csv", 1, "o1,1"),
    ]
    write_rows(tmp_path / "delivery.parquet", "raw_csv", records)
    raw = tmp_path / "raw"
    assert run_command("land", delivery=tmp_path / "delivery.parquet", raw=raw) == 0
    assert (
        run_command(
            "convert", "--allow-missing", raw=raw, processed=tmp_path / "converted"
        )
        == 0
    )
    assert (
        run_command("stream", "item-csv", inbox=raw, output=tmp_path / "streamed") == 0
    )
    for output_dir in ("converted", "streamed"):
        items_df = spark.read.parquet(str(tmp_path / output_dir / "order_items"))
        assert_same_rows(items_df.select("order_id", "order_item_id"), [("o1", 1)])


def test_rejects_unknown_table_name(tmp_path):
    with pytest.raises(SystemExit):
        run_command("convert", raw=tmp_path, processed=tmp_path, file="seller=a.csv")
