"""Test that joins, windows and quantiles stay correct while distributing hot keys across tasks."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stallworks.operators.joins import (
    join_dimensions,
    lookup_join,
    filter_to_referenced_keys,
    salted_join,
    salted_lookup_join,
)
from stallworks.operators.ordered import (
    Lead,
    GroupSum,
    OrderedGroups,
    Lag,
    RowNumber,
    RunningMax,
    RunningSum,
)
from stallworks.operators.quantiles import exact_quantiles
from stallworks.operators.sizes import (
    ROWS_PER_TASK_SETTING,
    is_small,
    find_large_groups,
)
from stallworks.reports.sellers import (
    REVIEW_FANOUT_THRESHOLD,
    seller_rating_at_purchase,
)
from stallworks.scratch import materialize
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    get_executed_plan,
    create_session_with_conf,
    run_reference_sql,
    write_inputs,
)

KEYS = ["hot"] * 12 + [None] * 6 + [f"k{i}" for i in range(18)]


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def expected_measures(group: list[tuple]) -> list[tuple]:
    def aggregate_non_null(agg_func, values):
        non_null = [value for value in values if value is not None]
        return agg_func(non_null) if non_null else None

    values = [value for _, _, value in group]
    padded = [None, *values, None]
    return [
        (
            *row,
            row_number,
            aggregate_non_null(sum, values[:row_number]),
            aggregate_non_null(max, values[:row_number]),
            aggregate_non_null(sum, values),
            padded[row_number - 1],
            padded[row_number + 1],
        )
        for row_number, row in enumerate(group, 1)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "one_group"])
def test_ordered_groups_match_python_reference(either_session, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, -2, 1, 7]))
        for position in range(90)
    ]
    rows += [("only nulls", position, None) for position in range(90, 120)]
    df = either_session.createDataFrame(rows, "key string, position int, value int")
    annotated = OrderedGroups.of(materialize(df), keys, ["position"]).annotate(
        number=RowNumber(),
        so_far=RunningSum("value"),
        highest=RunningMax("value"),
        total=GroupSum("value"),
        before=Lag("value"),
        after=Lead("value"),
    )

    def group_key(row: tuple) -> str:
        return str(row[0]) if keys else ""

    groups = itertools.groupby(sorted(rows, key=group_key), group_key)
    expected = [row for _, group in groups for row in expected_measures(list(group))]
    assert_same_rows(annotated.rows(), expected)


def test_ordered_groups_split_large_group_across_tasks(crowded):
    df = crowded.range(3000).selectExpr("'hot' AS key", "id")
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["id"]).annotate(number=RowNumber()).rows()
    )
    assert largest_task_share(numbered_df.where("number = id + 1")) < 0.6


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "one_group"])
def test_range_partition_count_depends_on_row_count_not_shuffle_partitions(
    spark, monkeypatch, keys
):
    session = create_session_with_conf(
        spark,
        {
            ROWS_PER_TASK_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
        },
    )
    plans = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr("stallworks.operators.ordered.materialize", materialize_spy)
    df = session.range(20_000).selectExpr("'hot' AS key", "id * 7 % 20000 AS position")
    numbered_df = (
        OrderedGroups.of(df, keys, ["position"]).annotate(number=RowNumber()).rows()
    )
    (num_partitions,) = re.findall(r"rangepartitioning\(.*, (\d+)\)", "".join(plans))
    assert 10 <= int(num_partitions) <= max(50, session.sparkContext.defaultParallelism)
    assert numbered_df.where("number = position + 1").count() == 20_000


def test_exact_quantiles_match_numpy(either_session):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.choice([None, 0.0, 0.0, rng.random()]))
        for _ in range(150)
    ]
    df = materialize(either_session.createDataFrame(rows, "key string, value double"))
    probabilities = {"least": 0, "median": 0.5, "p90": 0.9, "most": 1}
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        )
        for key in set(KEYS)
        if (
            values := [
                value for row_key, value in rows if row_key == key and value is not None
            ]
        )
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", probabilities), expected)


def build_skewed_df(session, hot_key_expr: str, detail_col: str) -> DataFrame:
    """Build a multi-partition DataFrame in which two thirds of the rows share one key."""
    key_expr = f"if(id % 3 = 1, concat('k', id), {hot_key_expr}) AS key"
    return session.range(0, 900, 1, 30).selectExpr(key_expr, f"id % 2 AS {detail_col}")


def build_lookup_df(session) -> DataFrame:
    key_expr = "explode(array('hot', 'hot', 'k1', 'lost', NULL)) AS key"
    return session.range(1).selectExpr(key_expr, "'found' AS note")


@pytest.mark.parametrize("copied_key", ["'hot'", "'dangling'", "NULL"])
def test_left_joins_distribute_left_side_skew_and_match_plain_join(crowded, copied_key):
    fact_df = build_skewed_df(crowded, copied_key, "detail")
    dim_df = build_lookup_df(crowded)
    for right_df, joined_df in (
        (dim_df, join_dimensions(fact_df, key=dim_df)),
        (dim_df.distinct(), salted_lookup_join(fact_df, dim_df.distinct(), "key")),
    ):
        assert_same_rows(joined_df, fact_df.join(right_df, "key", "left"))
        assert largest_task_share(joined_df) < 0.4


def test_join_dimensions_distributes_right_side_skew_and_matches_plain_join(crowded):
    fact_df = build_lookup_df(crowded)
    dim_df = build_skewed_df(crowded, "'hot'", "detail")
    joined_df = join_dimensions(fact_df, key=dim_df)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.4


@pytest.mark.parametrize("copied_key", ["'hot'", "NULL"])
def test_join_dimensions_matches_plain_join_with_skew_on_both_sides(
    crowded, copied_key
):
    fact_df, dim_df = (
        build_skewed_df(crowded, copied_key, side).where("id < 90") for side in "ab"
    )
    assert_same_rows(
        join_dimensions(fact_df, key=dim_df), fact_df.join(dim_df, "key", "left")
    )


def test_salted_join_distributes_hot_key_on_either_or_both_sides(crowded):
    skewed_df = build_skewed_df(crowded, "'hot'", "detail")
    lookup_df = build_lookup_df(crowded)
    hot_df = crowded.range(0, 60, 1, 30).selectExpr("'hot' AS key", "id % 3 AS detail")
    for left_df, right_df, *extra_keys in (
        (skewed_df, lookup_df),
        (lookup_df, skewed_df),
        (skewed_df, hot_df, "detail"),
    ):
        joined_df = salted_join(left_df, right_df, "key", *extra_keys)
        assert_same_rows(joined_df, left_df.join(right_df, ["key", *extra_keys]))
        assert largest_task_share(joined_df) < 0.4


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    session = create_session_with_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        },
    )
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 50 = 0, id, 0) AS key", "id"
    )
    summary_df = df.groupBy("key").agg(F.max("id").alias("last"))
    assert "skew=true" in get_executed_plan(
        lookup_join(df, summary_df, "key").where("id + 1 > last")
    )


def test_filter_to_referenced_keys_preserves_duplicates_without_fanout(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    keys_df = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "key string")
    assert_same_rows(filter_to_referenced_keys(df, keys_df, "key"), [("a",), ("a",)])


def test_size_checks_use_configured_threshold(spark, crowded):
    df = spark.range(2_000_000).selectExpr("if(id % 2 = 0, -1, id) AS key")
    assert [row.key for row in find_large_groups(df, ["key"]).collect()] == [-1]
    materialized_df = materialize(spark.range(100))
    assert is_small(materialized_df)
    assert not is_small(materialize(materialized_df, crowded))


def test_seller_rating_handles_order_with_many_sellers_and_reviews(spark, tmp_path):
    def make_timestamp(minutes: int):
        return utc_timestamp(f"2018-01-01 {minutes // 60:02d}:{minutes % 60:02d}")

    sales = [("big", f"s{i}") for i in range(20)]
    sales += [(f"o{i}", f"s{i % 25}") for i in range(50)]
    reviewed_orders = ["big"] * 3 * REVIEW_FANOUT_THRESHOLD + [
        f"o{i}" for i in range(0, 50, 3)
    ]
    data_dir = write_inputs(
        tmp_path,
        order_items=[
            (order, 1, "p", seller, None, 1.0, 0.0) for order, seller in sales
        ],
        shop_orders=[
            (order, "c", None, make_timestamp(2 * n))
            for n, (order, _) in enumerate(sales)
        ],
        order_reviews=[
            ("r", order, 1 + n % 5, None, None, None, make_timestamp(n))
            for n, order in enumerate(reviewed_orders)
        ],
    )
    ratings_df = seller_rating_at_purchase(spark, data_dir)
    assert_same_rows(
        ratings_df, run_reference_sql(data_dir, "seller_rating_at_purchase")
    )


def test_semi_join_distributes_duplicate_rows_across_tasks(crowded):
    df = crowded.range(0, 3000, 1, 16).selectExpr(
        "if(id % 3 > 0, 'hot', string(id)) AS key"
    )
    keys_df = crowded.sql("VALUES ('hot'), ('hot'), ('3'), (NULL) AS wanted(key)")
    actual_df = filter_to_referenced_keys(df, keys_df, "key")
    assert_same_rows(actual_df, [("3",)] + [("hot",)] * 2000)
    partition_sizes = actual_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1000
