"""Tests for streaming results across micro-batches and idempotency on batch replay."""

from __future__ import annotations

import datetime as dt
import functools
import re
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stallworks.models.tables import open_tables
from stallworks.streaming import changes, items
from stallworks.streaming.changes import OrderState, OverdueOrders, QualityMonitor
from stallworks.streaming.items import ItemCsvIngest, ItemRevenue
from stallworks.streaming.orders import DailyOrders, ReviewMatcher
from stallworks.streaming.sinks import BatchLog, RunningTotals
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    change,
    list_files_recursive,
    get_executed_plan,
    create_session_with_conf,
    write_inputs,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to the inbox, then runs and returns a new stream job."""
    customers = [("c1", "b1", None, None, "aa"), ("c2", "b2", None, None, "AA")]
    tables = open_tables(spark, write_inputs(tmp_path / "tables", customers=customers))

    def run(job_type, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_rows(
                tmp_path / "inbox" / table / f"{uuid.uuid4()}.parquet", table, rows
            )
        job = job_type(spark, str(tmp_path / "inbox"), str(tmp_path / "output"), tables)
        job.catch_up()
        return job

    return run


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Like `deliver`, but fail the stream between `owner.method` and the commit, then restart."""

    def run(job_type, owner, method: str, **rows_by_table):
        original = getattr(owner, method)

        def call_then_fail(*args):
            original(*args)
            raise OSError("the application is lost")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(owner, method, call_then_fail)
            deliver(job_type, **rows_by_table)
        return deliver(job_type)

    return run


def estimated_delivery_change(
    change_id: int, changed_at: str, order_id: str, day: str
) -> dict:
    return change(
        change_id,
        changed_at,
        order_id,
        "created",
        order_estimated_delivery_date=utc_timestamp(day),
    )


def test_stream_ingests_each_csv_file_exactly_once(spark, tmp_path):
    def land_file(name: str) -> None:
        (tmp_path / name).write_text(f"header\n{Path(name).stem},1\n")
        (tmp_path / name).rename(tmp_path / "inbox" / "order_items" / name)

    job = ItemCsvIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    (query,) = job.start("100 milliseconds")
    land_file("first.csv")
    query.processAllAvailable()
    query.stop()
    land_file("second.csv")
    land_file("stray.txt")
    job.catch_up()
    assert_same_rows(job.result().select("order_id"), [("first",), ("second",)])


def test_batch_replay_does_not_double_count_items_or_revenue(
    deliver, deliver_with_crash
):
    item = ("o1", 1, "p1", "s1", None, 10.0, 1.0)
    deliver(ItemRevenue, order_items=[item])
    job = deliver_with_crash(
        ItemRevenue, RunningTotals, "add", order_items=[item, item]
    )
    assert job.facts().count() == 3
    assert_same_rows(job.result(), [(None, None, 3, 33.0)])


def test_duplicate_and_late_orders_are_counted_once(deliver, deliver_with_crash):
    new_ts = utc_timestamp("2018-08-01 23:00")
    old_ts = utc_timestamp("2016-09-01")
    deliver(DailyOrders, shop_orders=[("o1", "c1", None, new_ts)] * 2)
    next_batch = [
        ("o1", "c2", None, new_ts),
        ("o2", "c2", None, new_ts),
        ("o3", "unknown", None, old_ts),
    ]
    job = deliver_with_crash(
        DailyOrders, DailyOrders, "_locate", shop_orders=next_batch
    )
    assert_same_rows(job.result(), [(new_ts.date(), "AA", 2), (old_ts.date(), None, 1)])


def test_reviews_match_orders_regardless_of_arrival_order(deliver):
    purchased_at = utc_timestamp("2018-01-01")
    window_end = purchased_at + dt.timedelta(hours=720)

    def make_review(review_id: str, order_id: str, answered_at: dt.datetime) -> tuple:
        return (review_id, order_id, 5, None, None, None, answered_at)

    job = deliver(
        ReviewMatcher,
        shop_orders=[("o1", "c1", None, purchased_at)],
        order_reviews=[make_review("early", "o2", purchased_at)],
    )
    assert_same_rows(job.result().select("order_id", "review_id"), [("o1", None)])

    late_review = make_review(
        "too late", "o1", window_end + dt.timedelta(microseconds=1)
    )
    job = deliver(
        ReviewMatcher,
        shop_orders=[
            ("o1", "c1", None, purchased_at),
            ("o2", "c1", None, purchased_at),
        ],
        order_reviews=[make_review("in time", "o1", window_end), late_review],
    )
    for df in (job.matches(), job.result()):
        assert_same_rows(
            df.select("order_id", "review_id"), [("o1", "in time"), ("o2", "early")]
        )


def test_stale_changes_do_not_overwrite_or_undelete_orders(deliver):
    newer = [
        change(3, "2018-08-03", "a", "shipped"),
        change(4, "2018-08-03", "b", is_deleted=True),
    ]
    older = [
        change(5, "2018-08-01", "a", "created"),
        change(6, "2018-08-01", "b", "created"),
    ]
    deliver(OrderState, order_changes=newer)
    job = deliver(OrderState, order_changes=older)
    assert_same_rows(
        job.result().select("order_id", "order_status"), [("a", "shipped")]
    )


def test_invalid_change_is_quarantined_and_counted_once(deliver, deliver_with_crash):
    valid = change(1, "2018-08-01 10:59", "a", "created", customer_id="c1")
    invalid = change(2, "2018-08-01 10:00", "b", "LOST", customer_id="unknown")
    null_key = change(3, "2018-08-01 10:30", None, "created")
    deliver(QualityMonitor, order_changes=[valid, invalid])
    job = deliver_with_crash(
        QualityMonitor, RunningTotals, "add", order_changes=[invalid, null_key]
    )
    assert_same_rows(
        job.quarantine().select("change_id", "faults"),
        [(2, ["bad_statuses", "unknown_customers"]), (3, ["null_keys"])],
    )
    assert_same_rows(job.result(), [(utc_timestamp("2018-08-01 10:00"), 3, 1, 1, 1, 2)])


def test_alerts_use_event_time_and_are_retracted_by_late_close_events(
    deliver, deliver_with_crash
):
    estimates = [
        estimated_delivery_change(n, "2018-08-01", f"o{n}", "2018-08-10")
        for n in (1, 2)
    ]
    before_deadline = change(3, "2018-08-10 23:59:59", "other", "shipped")
    assert (
        deliver(OverdueOrders, order_changes=[*estimates, before_deadline])
        .result()
        .isEmpty()
    )

    deadline = utc_timestamp("2018-08-11")
    at_deadline = change(4, "2018-08-11", "other", "shipped")
    job = deliver_with_crash(
        OverdueOrders, changes, "upsert", order_changes=[at_deadline]
    )
    assert_same_rows(job.result(), [("o1", deadline, None), ("o2", deadline, None)])

    close_events = [
        change(5, "2018-08-09", "o1", "delivered"),
        change(6, "2018-08-11", "o2", "canceled"),
    ]
    job = deliver(OverdueOrders, order_changes=close_events)
    assert_same_rows(job.result(), [("o2", deadline, deadline)])


@pytest.mark.parametrize(
    ("job_type", "table"),
    [(OrderState, "current_orders"), (OverdueOrders, "deadlines")],
)
def test_small_batch_is_merged_into_large_table_immediately(
    spark, tmp_path, deliver, deliver_with_crash, job_type, table
):
    def read_order_ids() -> set[str]:
        return {
            row.order_id
            for row in spark.read.parquet(f"{tmp_path}/output/{table}").collect()
        }

    order_ids = {f"o{n}" for n in range(20_000)}
    estimates = [
        estimated_delivery_change(n, "2018-08-01", order_id, "2018-08-10")
        for n, order_id in enumerate(order_ids)
    ]
    deliver(job_type, order_changes=estimates)
    crash_after_upsert = functools.partial(
        deliver_with_crash, owner=changes, method="upsert"
    )
    for i, run in enumerate((deliver, crash_after_upsert)):
        batch = [
            change(30_000 + i, "2018-08-02", f"o{i}", is_deleted=True),
            estimated_delivery_change(
                40_000 + i, "2018-08-02", f"new{i}", "2018-08-10"
            ),
        ]
        run(job_type, order_changes=batch)
        order_ids ^= {f"o{i}", f"new{i}"}
        assert read_order_ids() == order_ids


def test_skewed_order_joins_only_reviews_in_adjacent_periods(deliver, monkeypatch):
    plans, original_write = [], BatchLog.write

    def capture_plan(log, df, batch_id):
        plans.append(get_executed_plan(df))
        return original_write(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "write", capture_plan)
    timestamps = [
        utc_timestamp("2018-01-01") + dt.timedelta(days=31 * n) for n in range(20)
    ]
    reviews = [("r", "hot", 5, None, None, None, ts) for ts in timestamps]
    orders = [("hot", "c", None, ts) for ts in timestamps]
    job = deliver(ReviewMatcher, shop_orders=orders, order_reviews=reviews)
    assert job.matches().count() == 20
    assert re.search(r"Join \[order_id#\d+, period#\d+L\]", plans[0])


def test_item_batch_joins_materialized_extracts_instead_of_source_tables(
    deliver, monkeypatch
):
    input_files = []
    original_item_facts = items.item_facts

    def capture_input_files(*dfs):
        input_files.extend(file for df in dfs for file in df.inputFiles())
        return original_item_facts(*dfs)

    monkeypatch.setattr(items, "item_facts", capture_input_files)
    deliver(ItemRevenue, order_items=[("o1", 1, "p1", "s1", None, 10.0, 1.0)])
    assert input_files and not any("/tables/" in file for file in input_files)


def test_large_input_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "order_items").mkdir()
    records = "".join(f'"o\n{n}",1\n' for n in range(1000))
    (tmp_path / "order_items" / "long [1].csv").write_text(f"\n{records}")
    session = create_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "1001"}
    )
    job = ItemCsvIngest(session, str(tmp_path), str(tmp_path / "output"))
    job.catch_up()
    assert_same_rows(
        job.result().select("order_id"), [(f"o\n{n}",) for n in range(1000)]
    )
    assert (
        len(list_files_recursive(tmp_path / "output" / "order_items", "*.parquet")) > 5
    )
