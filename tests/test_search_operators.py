"""Test basket, graph, set similarity, proximity and clustering operators against brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from stallworks.functions.geo import EARTH_RADIUS_KM
from stallworks.operators.baskets import Baskets
from stallworks.operators.clustering import fit_centres, refine_centres
from stallworks.operators.graph import basket_pagerank, connected_components
from stallworks.operators.overlap import ROWS_PER_TILE, find_similar_sets, tiled_join
from stallworks.operators.proximity import SiteIndex
from stallworks.scratch import materialize
from tests.support import assert_same_rows


def random_sets(
    seed: int, num_sets: int, sizes: list[int], num_elements: int
) -> dict[str, set[str]]:
    rng = random.Random(seed)
    elements = [f"e{i}" for i in range(num_elements)]
    return {
        f"s{i}": set(rng.sample(elements, rng.choice(sizes))) for i in range(num_sets)
    }


def make_memberships_df(spark, sets: dict[str, set[str]]):
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    dirty_rows = [*rows[:5], (None, "e1"), ("s1", None)]
    return materialize(
        spark.createDataFrame(rows + dirty_rows, "name string, element string")
    )


def expected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def contents() -> dict[str, set[str]]:
    """Return baskets of mixed sizes, including one very large and two identical large baskets."""
    shared_items = {f"t{i}" for i in range(9)}
    huge_basket = {f"e{i}" for i in range(0, 200, 3)}
    random_baskets = random_sets(1, 60, [1, 2, 3, 4, 4, 7, 9], 120)
    return random_baskets | {
        "huge": huge_basket,
        "twin": shared_items,
        "other twin": shared_items,
        "tie": {"t1", "t2", "e3"},
    }


@pytest.fixture(scope="module")
def baskets(spark, contents) -> Baskets:
    return Baskets(make_memberships_df(spark, contents), small_size=4)


@pytest.fixture(scope="module")
def meetings(contents) -> Counter:
    pairs = (itertools.combinations(sorted(items), 2) for items in contents.values())
    return Counter(itertools.chain.from_iterable(pairs))


def test_repeated_pairs(baskets, meetings):
    expected = [(*pair, count) for pair, count in meetings.items() if count > 1]
    assert_same_rows(baskets.repeated_pairs(), expected)


def test_repeat_links_preserve_components_with_fewer_edges(baskets, meetings):
    edges = [tuple(row) for row in baskets.repeat_links().collect()]
    pairs = [pair for pair, count in meetings.items() if count > 1]
    assert expected_components(edges) == expected_components(pairs)
    assert len(edges) < len(pairs)


def test_neighbour_counts(baskets, meetings):
    expected = Counter(item for pair in meetings for item in pair)
    assert_same_rows(baskets.neighbour_counts(), expected.items())


def test_pagerank_matches_dense_power_iteration(baskets, meetings):
    items = sorted({item for pair in meetings for item in pair})
    weights = np.array(
        [[meetings[a, b] + meetings[b, a] for b in items] for a in items]
    )
    scores = np.full(len(items), 1 / len(items))
    for _ in range(6):
        scores = 0.15 / len(items) + 0.85 * weights @ (scores / weights.sum(axis=0))
    assert_same_rows(basket_pagerank(baskets.members, iterations=6), zip(items, scores))


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((900, leaf) for leaf in range(400, 450)),
        (999, 999),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges + edges[:9], "a int, b int")
    )
    expected = [
        (node, label)
        for node, label in expected_components(edges).items()
        if node != label
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    sets = random_sets(2, 70, [1, 2, 3, 3, 4, 6, 9], 11)
    sets = {name: elements | {"everywhere"} for name, elements in sets.items()}
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in itertools.combinations(sorted(sets), 2)
        if min(len(sets[a]), len(sets[b])) >= 3
        and (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert expected
    assert_same_rows(
        find_similar_sets(make_memberships_df(spark, sets), threshold, min_size=3),
        expected,
    )


def test_tiled_join_emits_each_pair_once(spark):
    size = 3 * ROWS_PER_TILE
    left_df = spark.range(2).selectExpr("'k' AS key", f"{size} AS size", "id AS a")
    right_df = spark.range(size).selectExpr("'k' AS key", f"{size} AS size", "id AS b")
    joined_df = tiled_join(left_df, right_df, "key", "size").select("a", "b")
    assert_same_rows(joined_df, itertools.product(range(2), range(size)))


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = np.radians(a), np.radians(b)
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    haversine = math.sin((lat_b - lat_a) / 2) ** 2 + lng_term
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(haversine)))


def test_site_index_handles_dense_polar_antimeridian_and_distant_points(spark):
    rng = random.Random(4)

    def sample_coords() -> tuple[float, float]:
        lat, lng, spread = rng.choice(
            [(-21, -47, 0.02), (-21, -47, 1), (89.5, 0, 90), (5, 180, 1)]
        )
        lng += rng.uniform(-spread, spread)
        return lat + rng.uniform(-0.5, 0.5) * min(spread, 1), (lng + 180) % 360 - 180

    sites = {f"z{i:02d}": sample_coords() for i in range(80)}
    sites["a twin"] = sites["z00"]
    origins = {f"o{i}": sample_coords() for i in range(60)}
    origins |= {"on a site": sites["z00"], "far": (-70.0, 100.0)}
    site_tenants = [
        (site, f"t{rng.randrange(120)}") for site in sites for _ in range(2)
    ]
    index = SiteIndex(
        spark.createDataFrame(
            [(site, tenant, *sites[site]) for site, tenant in site_tenants * 2],
            "site string, tenant string, lat double, lng double",
        )
    )
    origins_df = spark.createDataFrame(
        [(name, *coords) for name, coords in origins.items()],
        "origin string, lat double, lng double",
    )

    expected_nearest, expected_counts = [], []
    for name, coords in origins.items():
        distances = {
            site: distance_km(coords, site_coords)
            for site, site_coords in sorted(sites.items())
        }
        nearest_site = min(distances, key=distances.get)
        expected_nearest.append((name, nearest_site, distances[nearest_site]))
        if nearby_tenants := {
            tenant for site, tenant in site_tenants if distances[site] <= 50
        }:
            expected_counts.append((name, len(nearby_tenants)))
    assert_same_rows(index.nearest(origins_df), expected_nearest)
    assert_same_rows(index.count_within(origins_df, 50), expected_counts)


def make_weighted_points_df(spark, points):
    return materialize(spark.createDataFrame(points, "x double, y double, weight int"))


def test_fit_centres_returns_weighted_means_of_well_separated_clusters(spark):
    points = [
        (x + dx, 0.0, weight)
        for x in (0.0, 50.0, 90.0)
        for dx, weight in ((0, 3), (4, 1))
    ]
    centres = fit_centres(
        make_weighted_points_df(spark, points), "xy", "weight", k=3, tolerance=0.01
    )
    assert centres == [(1, 0), (51, 0), (91, 0)]


def test_fit_centres_keeps_close_points_separate_when_fewer_than_k(spark):
    points_df = make_weighted_points_df(
        spark, [(0.0, 0.0, 1), (0.0, 0.0, 1), (0.001, 0.0, 1)]
    )
    assert fit_centres(points_df, "xy", "weight", k=5, tolerance=0.01) == [
        (0, 0),
        (0.001, 0),
    ]


def test_refine_centres_reseeds_empty_cluster(spark):
    points_df = make_weighted_points_df(spark, [(0.0, 0.0, 1), (10.0, 0.0, 1)])
    centres = refine_centres(
        points_df, "xy", "weight", [(1.0, 0.0), (500.0, 0.0)], 2, 0.01
    )
    assert centres == [(0, 0), (10, 0)]
