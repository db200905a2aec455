"""Tests that physical plans use strategies that scale to large tables."""

from __future__ import annotations

import re

import pytest

from stallworks.jobs import all_jobs
from stallworks.models.tables import open_tables
from stallworks.operators.joins import filter_to_referenced_keys
from stallworks.quality.checks import not_null, run_checks
from stallworks.reports.sales import compute_cube_totals
from tests.support import get_executed_plan, create_session_with_conf

JOBS = all_jobs()


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    return create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"(?<!Reused)Exchange hashpartitioning\((\w+)", plan))


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_category",
        "category_monthly_growth",
        "daily_revenue_spikes",
        "state_category_demand",
        "open_order_backlog",
        "seller_revenue_concentration",
        "seller_rating_at_purchase",
        "nearest_seller_zip",
        "check_relationships",
        "review_terms",
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(unbroadcast, tiny_dir, name):
    plan = get_executed_plan(JOBS[name](unbroadcast, tiny_dir))
    assert not re.search("Cartesian|Broadcast|EvalPython|InPandas", plan)


def test_staging_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_executed_plan(JOBS["stg_order_reviews"](spark, tiny_dir))
    assert "GreaterThanOrEqual(review_score,1)" in plan
    assert "review_comment" not in plan and "Exchange" not in plan


def test_orders_by_state_does_not_read_payments_reviews_or_cities(spark, tiny_dir):
    plan = get_executed_plan(JOBS["orders_by_state"](spark, tiny_dir))
    assert not re.search("payment|review|customer_city", plan)


def test_row_rules_on_same_model_share_one_scan(spark, tiny_dir):
    checks = not_null("stg_order_items", "order_item_id", "product_id", "seller_id")
    assert (
        get_executed_plan(run_checks(open_tables(spark, tiny_dir), checks)).count(
            "FileScan"
        )
        == 1
    )


def test_cube_reuses_join_partitioning_to_count_orders(unbroadcast, tiny_dir):
    facts_df = open_tables(unbroadcast, tiny_dir)["fct_order_items"]
    cube_shuffle_keys = shuffle_keys(get_executed_plan(compute_cube_totals(facts_df)))
    assert cube_shuffle_keys == sorted(
        [*shuffle_keys(get_executed_plan(facts_df)), "total_level"]
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(JOBS["top_products_per_category"](spark, tiny_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_small_batch_does_not_shuffle_referenced_table(spark, large_dir, tiny_dir):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    )
    batch_df = open_tables(session, tiny_dir)["stg_orders"]
    customers_df = filter_to_referenced_keys(
        open_tables(session, large_dir)["stg_customers"], batch_df, "customer_id"
    )
    assert "SortMergeJoin" not in get_executed_plan(customers_df)
