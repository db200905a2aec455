"""Error bound tests for sketches, sampling and clustering on large and edge-case datasets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from stallworks.learning.segments import buyer_segments
from stallworks.models.tables import open_tables
from stallworks.plans.extract import is_sampled, order_sample_extract
from stallworks.quality.audits import source_column_profile
from stallworks.reports.buyers import approx_distinct_buyers, roll_up_buyers
from stallworks.reports.geography import delivery_hubs
from stallworks.reports.logistics import approx_delivery_percentiles
from stallworks.reports.sales import approx_best_sellers
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_column_profile(either_session, data_dir):
    connection = connect_duckdb(data_dir)
    profile = source_column_profile(either_session, data_dir).collect()
    assert len(profile) == 52
    for table, column, row_count, null_count, estimate in profile:
        query = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((total_count, non_null_count, distinct_count),) = connection.sql(
            query
        ).fetchall()
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert_close_count(estimate, distinct_count)


def test_distinct_buyers_roll_up_from_persisted_sketches(spark, data_dir, tmp_path):
    query = """
        SELECT customer_state, purchase_month, count(DISTINCT customer_unique_id)
        FROM (
            SELECT *, CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month
            FROM stg_orders JOIN stg_customers USING (customer_id)
        )
        WHERE COLUMNS('customer_state|purchase_month|customer_unique_id') IS NOT NULL
        GROUP BY CUBE (customer_state, purchase_month)
    """
    exact_rows = (
        connect_duckdb(data_dir, "stg_orders", "stg_customers").sql(query).fetchall()
    )
    exact_counts = {
        (state, month): buyer_count for state, month, buyer_count in exact_rows
    }
    estimates = collect_sorted_rows(
        approx_distinct_buyers(spark, data_dir, str(tmp_path))
    )
    assert len(estimates) == len(exact_counts)
    for state, month, estimate in estimates:
        assert_close_count(estimate, exact_counts[state, month])
    sketches_df = spark.read.parquet(str(tmp_path / "buyer_sketches"))
    assert_same_rows(roll_up_buyers(sketches_df), estimates)


def test_delivery_percentile_rank_error_is_within_half_percent(spark, data_dir):
    query = """
        SELECT customer_state, list_sort(list(
            (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3.6e9
        ))
        FROM fct_orders WHERE order_delivered_customer_date >= order_purchase_timestamp GROUP BY 1
    """
    hours = dict(connect_duckdb(data_dir, "fct_orders").sql(query).fetchall())
    estimates = approx_delivery_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(hours)
    for state, count, *percentiles in estimates:
        assert count == len(hours[state])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert hours[state][min_rank - 1] <= estimate <= hours[state][max_rank - 1]


def test_best_sellers_include_heavy_hitters_and_exclude_infrequent_keys(
    spark, data_dir
):
    items = (
        connect_duckdb(data_dir, "stg_order_items")
        .sql("FROM stg_order_items")
        .to_arrow_table()
    )
    actual = approx_best_sellers(spark, data_dir).collect()
    for kind in ("seller", "product"):
        frequencies = items[f"{kind}_id"].to_pandas().value_counts() / len(items)
        estimates = {
            row.key_value: row.approx_items for row in actual if row.kind == kind
        }
        assert set(frequencies[frequencies >= 0.005].index) <= estimates.keys()
        for key, estimate in estimates.items():
            assert frequencies[key] >= 0.0025
            assert estimate / len(items) == pytest.approx(frequencies[key], abs=0.001)


def test_extract_samples_ten_percent_of_orders_with_all_related_rows(
    spark, data_dir, tmp_path
):
    counts = order_sample_extract(spark, data_dir, str(tmp_path)).toPandas()
    connection = connect_duckdb(data_dir)
    ((num_orders,),) = connection.sql(
        "SELECT count(DISTINCT order_id) FROM shop_orders"
    ).fetchall()
    assert abs(len(counts) - num_orders / 10) <= 1.5 * math.sqrt(num_orders)

    def get_extract_glob(table: str) -> str:
        return f"'{tmp_path}/extract/{table}.parquet/*.parquet'"

    for table, key, referencing_table, count_column in (
        ("shop_orders", "order_id", "shop_orders", "order_rows"),
        ("order_items", "order_id", "shop_orders", "item_rows"),
        ("order_payments", "order_id", "shop_orders", "payment_rows"),
        ("order_reviews", "order_id", "shop_orders", "review_rows"),
        ("customers", "customer_id", "shop_orders", None),
        ("sellers", "seller_id", "order_items", None),
        ("products", "product_id", "order_items", None),
    ):
        semi_join_sql = f"{table} WHERE {key} IN (SELECT {key} FROM {get_extract_glob(referencing_table)})"
        expected, actual = (
            dict(
                connection.sql(
                    f"SELECT {key}, count(*) FROM {source} GROUP BY 1"
                ).fetchall()
            )
            for source in (semi_join_sql, get_extract_glob(table))
        )
        assert actual == expected
        if count_column:
            assert list(counts[count_column]) == [
                expected.get(order_id, 0) for order_id in counts.order_id
            ]


def test_order_sampling_is_independent_of_other_rows(spark, sample_dir):
    orders_df = open_tables(spark, sample_dir)["shop_orders"].select("order_id")
    expected = [
        row for row in orders_df.where(is_sampled(0.1)).collect() if row.order_id < "8"
    ]
    subset_df = spark.createDataFrame(orders_df.where("order_id < '8'").collect()[::-1])
    assert_same_rows(subset_df.where(is_sampled(0.1)), expected)


def test_hubs_are_demand_weighted_cluster_centroids(spark, data_dir):
    hubs = delivery_hubs(spark, data_dir).toPandas()
    demand_query = """
        SELECT zip_code_prefix, lat, lng, count(DISTINCT customer_id)
        FROM zip_centroids JOIN customers ON zip_code_prefix = customer_zip_code_prefix
        WHERE customer_id IS NOT NULL GROUP BY ALL
    """
    expected = connect_duckdb(data_dir, "zip_centroids").sql(demand_query).fetchall()
    assert_same_rows(hubs.iloc[:, :4].itertuples(index=False), expected)

    points = hubs[["lat", "lng"]].to_numpy()
    weights = hubs.customer_count.to_numpy()
    centroids = hubs.groupby("hub_no")[["hub_lat", "hub_lng"]].first()
    assert list(centroids.index) == list(
        range(1, min(12, len(np.unique(points, axis=0))) + 1)
    )
    distances = squared_distances(points, centroids.to_numpy())
    assert list(distances.argmin(axis=1) + 1) == list(hubs.hub_no)
    for hub_no, centroid in centroids.iterrows():
        in_cluster = hubs.hub_no == hub_no
        assert (
            math.dist(centroid, np.average(points[in_cluster], 0, weights[in_cluster]))
            <= 0.05
        )
    distances_to_mean = squared_distances(points, np.average(points, 0, weights)[None])[
        :, 0
    ]
    assert weights @ distances.min(axis=1) <= 0.1 * (weights @ distances_to_mean)


def test_segments_are_compact_and_profiles_are_persisted(spark, data_dir, tmp_path):
    buyers = buyer_segments(spark, data_dir, str(tmp_path)).toPandas()
    rfm_query = (
        "SELECT customer_unique_id, recency_days, order_count, spend FROM buyer_rfm"
    )
    expected = connect_duckdb(data_dir, "buyer_rfm").sql(rfm_query).fetchall()
    assert_same_rows(buyers.iloc[:, :4].itertuples(index=False), expected)

    feature_columns = [
        buyers.recency_days,
        np.log(buyers.order_count),
        np.log1p(buyers.spend),
    ]
    features = pd.concat(feature_columns, axis=1)
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = squared_distances(scaled_features.to_numpy(), centroids.to_numpy())
    assigned_distances = distances[buyers.index, buyers.segment - 1]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert assigned_distances.sum() <= 0.45 * (scaled_features.to_numpy() ** 2).sum()

    profiles = (
        pd.read_parquet(tmp_path / "segment_profiles").set_index("segment").sort_index()
    )
    assert dict(profiles.pop("buyer_count")) == dict(buyers.segment.value_counts())
    assert np.allclose(profiles, centroids)
