"""Tests for the ML models: holdout performance against baselines, data leakage and edge cases."""

from __future__ import annotations

import itertools
import random
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stallworks.jobs import all_jobs
from stallworks.learning.categories import product_category_model
from stallworks.learning.delivery import delivery_days_model, late_delivery_model
from stallworks.learning.forecast import category_revenue_forecast
from stallworks.learning.recommendations import (
    GLOBAL_ANCHOR,
    first_purchases,
    fit_rankings,
    product_recommendations,
    recommend,
)
from stallworks.learning.sentiment import review_sentiment_model
from stallworks.learning.topics import review_topics
from stallworks.models.tables import open_tables
from stallworks.plain_sql import list_statement_names
from stallworks.scratch import materialize
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    connect_duckdb,
    count_shuffled_rows,
    write_inputs,
)

CUTOFF = "TIMESTAMPTZ '2018-06-01 00:00:00+00'"
UNIQUE_ORDERS_SQL = """(
    FROM shop_orders WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)"""
DELIVERY_DAYS_SQL = "date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)"

# For each model: a query for its holdout rows and labels, and the upper bound on its predictions.
HOLDOUT_CASES = {
    delivery_days_model: (
        f"""SELECT order_id, CASE WHEN {DELIVERY_DAYS_SQL} >= 0 THEN {DELIVERY_DAYS_SQL} END FROM {UNIQUE_ORDERS_SQL}
        WHERE order_purchase_timestamp >= {CUTOFF}""",
        10_000,
    ),
    late_delivery_model: (
        f"""SELECT
            order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
        FROM {UNIQUE_ORDERS_SQL}
        WHERE order_purchase_timestamp >= {CUTOFF} AND order_estimated_delivery_date IS NOT NULL""",
        1,
    ),
    review_sentiment_model: (
        f"""SELECT review_id, order_id, review_score <= 2
        FROM (SELECT DISTINCT * FROM order_reviews)
        WHERE order_id IS NOT NULL AND review_comment_message IS NOT NULL
            AND review_score BETWEEN 1 AND 5 AND review_answer_timestamp >= {CUTOFF}""",
        1,
    ),
}


def predict(model, spark, data_dir: str, output_dir: Path) -> pd.DataFrame:
    """Run a `HOLDOUT_CASES` model and assert it scores exactly its holdout rows, within range."""
    query, upper_bound = HOLDOUT_CASES[model]
    predictions = model(spark, data_dir, str(output_dir)).toArrow()
    *holdout_columns, prediction_column = predictions.column_names
    assert_same_rows(
        predictions.select(holdout_columns),
        connect_duckdb(data_dir).sql(query).fetchall(),
    )
    assert predictions[prediction_column].to_pandas().between(0, upper_bound).all()
    return predictions.to_pandas()


def read_metrics(output_dir: Path) -> pd.Series:
    (metrics_path,) = output_dir.glob("*/metrics")
    return pd.read_parquet(metrics_path).iloc[0]


def ordered_pair_share(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = (
        scores[labels.eq(True)].to_numpy()[:, None]
        - scores[labels.eq(False)].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def copy_inputs_with_table(
    data_dir: str, target_dir: Path, table: str, query: str
) -> str:
    """Copy the inputs to `target_dir`, replacing `table` with the result of `query`."""
    shutil.copytree(data_dir, target_dir)
    connect_duckdb(data_dir).execute(
        f"COPY ({query}) TO '{target_dir}/{table}.parquet'"
    )
    return str(target_dir)


def test_delivery_days_model_beats_median_baseline(spark, large_dir, tmp_path):
    predictions = predict(delivery_days_model, spark, large_dir, tmp_path)
    train_sql = f"{UNIQUE_ORDERS_SQL} WHERE {DELIVERY_DAYS_SQL} >= 0 AND order_delivered_customer_date < {CUTOFF}"
    ((median,),) = (
        connect_duckdb(large_dir)
        .sql(f"SELECT median({DELIVERY_DAYS_SQL}) FROM {train_sql}")
        .fetchall()
    )
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    baseline_mae = (predictions.actual_days - median).abs().mean()
    assert mae <= 0.85 * baseline_mae
    assert list(read_metrics(tmp_path))[1:] == pytest.approx([mae, baseline_mae])


def test_late_delivery_model_meets_auc_threshold(spark, large_dir, tmp_path):
    predictions = predict(late_delivery_model, spark, large_dir, tmp_path)
    auc = ordered_pair_share(predictions.was_late, predictions.late_risk)
    assert auc >= 0.72
    assert read_metrics(tmp_path).ordered_pair_share == pytest.approx(auc)


@pytest.mark.parametrize("model", [delivery_days_model, late_delivery_model])
def test_delivery_models_do_not_leak_post_purchase_data(
    spark, awkward_dir, tmp_path, model
):
    post_purchase_pattern = "order_status|order_approved_at|order_delivered_.*"
    masked_query = f"""
        SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date,
            if(order_purchase_timestamp >= {CUTOFF}, NULL, COLUMNS('{post_purchase_pattern}'))
        FROM shop_orders
    """
    masked_dir = copy_inputs_with_table(
        awkward_dir, tmp_path / "blinded", "shop_orders", masked_query
    )
    original, masked = (
        predict(model, spark, data_dir, tmp_path)
        .iloc[:, [0, 2]]
        .itertuples(index=False)
        for data_dir in (awkward_dir, masked_dir)
    )
    assert dict(original) == pytest.approx(dict(masked), rel=1e-3, abs=1e-6)


def test_sentiment_model_meets_auc_threshold(spark, large_dir, tmp_path):
    predictions = predict(review_sentiment_model, spark, large_dir, tmp_path)
    auc = ordered_pair_share(predictions.is_low, predictions.low_probability)
    assert auc >= 0.8
    assert read_metrics(tmp_path).ordered_pair_share == pytest.approx(auc)


def test_sentiment_ignores_case_and_unicode_form(spark, awkward_dir, tmp_path):
    query = """
        SELECT * REPLACE (upper(nfc_normalize(review_comment_message)) AS review_comment_message),
        FROM (SELECT DISTINCT * FROM order_reviews)
    """
    uppercased_dir = copy_inputs_with_table(
        awkward_dir, tmp_path / "shouted", "order_reviews", query
    )
    original, uppercased = (
        predict(review_sentiment_model, spark, data_dir, tmp_path).itertuples(
            index=False
        )
        for data_dir in (awkward_dir, uppercased_dir)
    )
    assert_same_rows(original, uppercased)


@pytest.mark.parametrize(
    ("tables", "least_accuracy"), [("large_dir", 0.5), ("awkward_dir", 0)]
)
def test_category_model_holdout_accuracy(
    spark, request, tmp_path, tables, least_accuracy
):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT product_id, nullif(product_category_name, '') FROM products
        WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
    """
    products = set(connect_duckdb(data_dir).sql(query).fetchall())
    scoring_set = {
        (key, label)
        for key, label in products
        if label is None or key.endswith(("0", "1", "2"))
    }
    predictions = product_category_model(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows([row[:2] for row in predictions], scoring_set)
    assert {row.predicted_category for row in predictions} <= {
        label for _, label in products - scoring_set
    }
    accuracy = np.mean(
        [label == pred for _, label, pred in predictions if label is not None]
    )
    assert accuracy >= least_accuracy
    assert read_metrics(tmp_path).accuracy == pytest.approx(accuracy)


def test_forecast_beats_weekly_mean_baseline(spark, large_dir, tmp_path):
    query = """
        SELECT product_category_name_english AS category, sum(total_item_value) AS revenue,
            date_diff('week', DATE '2018-07-02', date_trunc('week', order_purchase_date)) AS week
        FROM fct_order_items WHERE category IS NOT NULL AND week < 8 GROUP BY ALL
    """
    sales = (
        connect_duckdb(large_dir, "fct_order_items")
        .sql(query)
        .to_arrow_table()
        .to_pandas()
    )
    weekly_revenue = sales.pivot(index="category", columns="week", values="revenue")
    history = weekly_revenue.loc[:, :-1].dropna(how="all")
    actual = weekly_revenue.loc[history.index, 0:].fillna(0)
    baseline_mae = (
        actual.sub(history.sum(axis=1) / -sales.week.min(), axis=0)
        .abs()
        .to_numpy()
        .mean()
    )

    forecast = category_revenue_forecast(spark, large_dir, str(tmp_path)).toPandas()
    forecast = forecast.sort_values(["product_category_name_english", "week_start"])
    assert np.allclose(forecast.actual_revenue, actual.to_numpy().ravel())
    mae = (forecast.actual_revenue - forecast.forecast_revenue).abs().mean()
    assert mae <= 0.8 * baseline_mae
    assert list(read_metrics(tmp_path))[1:] == pytest.approx([mae, baseline_mae])


def test_forecast_does_not_leak_holdout_weeks(spark, awkward_dir, tmp_path):
    query = """
        SELECT * REPLACE (
            if(order_purchase_timestamp > '2018-08-01', '2018-07-02', order_purchase_timestamp)
            AS order_purchase_timestamp
        ) FROM shop_orders
    """
    shifted_dir = copy_inputs_with_table(
        awkward_dir, tmp_path / "moved", "shop_orders", query
    )
    original_df, shifted_df = (
        category_revenue_forecast(spark, path) for path in (awkward_dir, shifted_dir)
    )
    assert (
        shifted_df.where("actual_revenue > 0").count()
        > original_df.where("actual_revenue > 0").count()
    )
    assert shifted_df.toPandas().forecast_revenue.between(0, 1e12).all()
    assert_same_rows(
        shifted_df.drop("actual_revenue"), original_df.drop("actual_revenue")
    )


def test_recommendations_exclude_purchases_and_beat_popularity_baseline(
    spark, large_dir, tmp_path
):
    query = f"""
        SELECT DISTINCT customer_unique_id AS buyer, product_id,
            order_purchase_timestamp < {CUTOFF} AS is_early
        FROM stg_order_items JOIN stg_orders USING (order_id) JOIN customers USING (customer_id)
        WHERE buyer IS NOT NULL AND product_id IS NOT NULL AND is_early IS NOT NULL
    """
    connection = connect_duckdb(large_dir, "stg_order_items", "stg_orders")
    purchases = connection.sql(query).to_arrow_table().to_pandas()
    train = purchases[purchases.is_early]
    holdout = purchases[~purchases.is_early]
    train_by_buyer, holdout_by_buyer = (
        split.groupby("buyer").product_id.agg(set) for split in (train, holdout)
    )
    popularity = train.product_id.value_counts()
    best_sellers = sorted(
        popularity.index, key=lambda product: (-popularity[product], product)
    )

    recommendations = product_recommendations(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    recommendations_by_buyer = recommendations.groupby("customer_unique_id").agg(set)
    assert len(recommendations) == 5 * len(train_by_buyer)
    assert set(recommendations.product_id) <= set(best_sellers)
    hits = baseline_hits = 0
    for buyer, ranks, products in recommendations_by_buyer.itertuples():
        seen, relevant = train_by_buyer[buyer], holdout_by_buyer.get(buyer, set())
        assert ranks == {1, 2, 3, 4, 5} and len(products - seen) == 5
        popular = [
            product for product in best_sellers[: len(seen) + 5] if product not in seen
        ]
        hits += bool(relevant & products)
        baseline_hits += bool(relevant & set(popular[:5]))
    assert hits > baseline_hits
    assert list(read_metrics(tmp_path)) == [hits, baseline_hits]


def test_recommendations_match_brute_force_ranking(either_session):
    rng = np.random.default_rng(1)
    history_sizes = [1, 2, 3, 6, 12, 30, 37, 40] * 4
    rows = [
        (f"b{buyer}", f"p{product}", bought_at)
        for buyer, size in enumerate(history_sizes)
        for bought_at, product in enumerate(rng.permutation(40)[:size])
    ]
    schema = "customer_unique_id string, product_id string, bought_at int"
    purchases_df = materialize(either_session.createDataFrame(rows, schema))
    rankings_df = materialize(fit_rankings(purchases_df))

    entries = sorted(
        rankings_df.collect(), key=lambda entry: (-entry.score, entry.product_id)
    )
    expected = []
    for buyer in {buyer for buyer, _, _ in rows}:
        seen = {product for row_buyer, product, _ in rows if row_buyer == buyer}
        anchors = {GLOBAL_ANCHOR, *(f"product:{product}" for product in seen)}
        candidates = [entry.product_id for entry in entries if entry.anchor in anchors]
        unseen = [
            product for product in dict.fromkeys(candidates) if product not in seen
        ]
        expected += [
            (buyer, *ranked_product) for ranked_product in enumerate(unseen[:5], 1)
        ]
    assert_same_rows(recommend(purchases_df, rankings_df), expected)


def test_recommend_avoids_shuffling_each_candidate_for_typical_buyers(spark):
    rng = np.random.default_rng(2)
    rows = [
        (f"b{buyer}", f"p{product}", bought_at)
        for buyer in range(300)
        for bought_at, product in enumerate(rng.permutation(60)[:4])
    ]
    schema = "customer_unique_id string, product_id string, bought_at int"
    purchases_df = materialize(spark.createDataFrame(rows, schema))
    recommendations_df = recommend(
        purchases_df, materialize(fit_rankings(purchases_df))
    )
    assert 0 < count_shuffled_rows(recommendations_df) < 4 * len(rows)
    assert len(recommendations_df.collect()) == 5 * 300


def test_first_purchases_deduplicates_by_buyer_and_product(either_session, tmp_path):
    early = utc_timestamp("2018-01-01")
    late = utc_timestamp("2018-02-01")
    items = [("o1", "p1")] * 20 + [("o2", "p1"), ("o2", "p2"), ("o2", None)]
    data_dir = write_inputs(
        tmp_path,
        order_items=[
            (order, 1, product, "s", None, 1.0, 0.0) for order, product in items
        ],
        shop_orders=[
            ("o1", "c", None, early),
            ("o1", "c", None, late),
            ("o2", "c", None, late),
        ],
        customers=[("c", "b"), ("c", "b"), ("c", None)],
    )
    purchases_df = first_purchases(open_tables(either_session, data_dir))
    assert_same_rows(purchases_df, [("b", "p1", early), ("b", "p2", late)])


def test_topics_cover_all_comments_and_separate_low_score_reviews(spark, large_dir):
    counts_query = r"""
        SELECT count(*), count(*) FILTER (review_score <= 2) FROM order_reviews
        WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
            AND regexp_matches(concat(review_comment_title, review_comment_message), '\p{L}')
    """
    topics = review_topics(spark, large_dir).toPandas()
    totals = (topics.review_count.sum(), topics.low_count.sum())
    assert [totals] == connect_duckdb(large_dir).sql(counts_query).fetchall()
    assert topics.top_terms.is_unique and topics.notna().all(axis=None)
    assert topics.low_share.max() > 4 * topics.low_share.min()


def test_detects_rare_term_topic_in_large_vocabulary(spark, tmp_path):
    # Synthetic corpus: 21,000 terms with document frequency 6, and complaint terms with 5.
    rng = random.Random(0)
    terms = [
        "".join(letters) for letters in itertools.product("abcdefghijklm", repeat=4)
    ][:21_000]
    comments = []
    for topic_terms in [terms[start::3] for start in range(3)] * 6:
        rng.shuffle(topic_terms)
        comments += [(5, " ".join(topic_terms[start::10])) for start in range(10)]
    comments += [(1, "zbroken zlate zrude zrefund " * 300)] * 5
    reviews = [("r", "o", score, None, text) for score, text in comments]
    topics_df = review_topics(spark, write_inputs(tmp_path, order_reviews=reviews))
    complaint_topic = topics_df.orderBy("low_share").tail(1)[0]
    assert complaint_topic.low_count == 5 and complaint_topic.top_terms.startswith(
        "zbroken zlate"
    )


@pytest.mark.parametrize("job", [review_topics, product_recommendations])
def test_job_handles_edge_case_rows(spark, awkward_dir, job):
    assert job(spark, awkward_dir).collect()


@pytest.mark.parametrize(
    "name", sorted(all_jobs().keys() - set(list_statement_names()))
)
def test_jobs_without_reference_sql_run_on_empty_tables(spark, empty_dir, name):
    rows = all_jobs()[name](spark, empty_dir).collect()
    assert len(rows) == {"source_column_profile": 52, "warehouse_full_refresh": 34}.get(
        name, 0
    )
