from __future__ import annotations

import math

import numpy as np
import pytest

from stallworks.llm.ball_tree import NO_SCORE, ShardSearch
from stallworks.llm.queries import nearest_embeddings
from stallworks.llm.top_k_search import quantize, top_k_inner_products
from stallworks.plain_sql import build_sql
from tests.llm.corpus import connect_to_corpus, with_extra_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        others = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        scored = sorted(
            (-sum(map(math.prod, zip(query, v))), vec_id) for vec_id, v in others
        )
        expected += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(("spread", "width"), [(2, 3), (500, 16), (2**30, 4)])
def test_multi_round_shard_search_matches_brute_force(crowded, spread, width):
    vectors = np.random.default_rng(width).integers(-spread, spread, (3000, width))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    candidates = crowded.createDataFrame(rows, SCHEMA)
    result_df = top_k_inner_products(
        candidates.where("vec_id % 70 = 0"), candidates, 7, 300, 20
    )
    assert_same_rows(result_df, brute_force(rows[::70], rows, 7))


def test_shared_kth_score_bound_prunes_most_inner_products():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(32, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (np.repeat(centroids, 512, axis=0) + rng.normal(0, 5, (16384, 8))).astype(
        np.int64
    )
    ids = np.arange(len(vectors))
    query_slice = slice(None, None, 500)

    def run_search(lower_bounds: np.ndarray) -> ShardSearch:
        searcher = ShardSearch(ids[query_slice], vectors[query_slice], lower_bounds, 5)
        searcher.search(ids, vectors)
        return searcher

    unbounded = run_search(np.full(len(ids[query_slice]), NO_SCORE))
    bounded = run_search(unbounded.floors)
    assert np.array_equal(unbounded.ids, bounded.ids)
    assert bounded.products < unbounded.products < len(ids[query_slice]) * len(ids) / 2


def test_excludes_duplicate_vectors_that_lose_id_tiebreak():
    duplicates = np.ones((1000, 4), np.int64)
    searcher = ShardSearch(
        np.array([-1, -2]), duplicates[:2], np.array([4, 4]), 5, np.array([9, 101])
    )
    searcher.search(np.arange(100, 2100, 2), duplicates)
    assert [
        ids[mask].tolist() for ids, mask in zip(searcher.ids, searcher.scores == 4)
    ] == [[], [100]]


def test_quantize_returns_null_for_invalid_vectors(spark):
    inputs = [
        [0.5, -0.0004, 1e-9],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    vectors = spark.createDataFrame(
        list(enumerate(inputs)), "id long, vector array<float>"
    )
    quantized = dict(vectors.select("id", quantize(vectors.vector)).collect())
    assert quantized == dict(enumerate([[512, -1, 0], [], *[None] * 5]))


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (-3, []),
        (4, [0, 0]),
        (5, [-1, 5, 9] * 5000),
    ]
    rows = [*valid_rows, (None, [9, 9]), (6, None), (7, [9, None])]
    vectors = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "row", "shard", "score"
    )
    assert_same_rows(
        top_k_inner_products(vectors, vectors), brute_force(valid_rows, valid_rows, 10)
    )


def test_no_queries_or_eligible_candidates_returns_empty(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], SCHEMA)
    for queries, candidates in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(queries, candidates).isEmpty()


def test_query_matches_reference_sql(spark, large_dir):
    expected = (
        connect_to_corpus(large_dir).sql(build_sql("nearest_embeddings")).fetchall()
    )
    assert_same_rows(nearest_embeddings(spark, large_dir), expected)
