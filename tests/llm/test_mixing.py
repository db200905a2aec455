from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from stallworks.llm import frames, mixing
from stallworks.llm.mixing import cycled_weights, plan_mixture, repeat_documents
from stallworks.llm.queries import source_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connect_to_corpus,
    prose,
    with_extra_columns,
    words,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def water_filling_allocation(
    sizes: dict, weights: dict, share: float = 1.0, epochs: float = 3.0
) -> dict:
    """Allocate the budget by weight, capping sources one by one until none exceeds its limit."""
    budget = share * sum(sizes.values())
    capped = dict.fromkeys(sizes.keys() - weights.keys(), 0.0)
    while uncapped := sizes.keys() - capped.keys():
        level = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = [
            source
            for source in uncapped
            if weights[source] * level > epochs * sizes[source]
        ]
        if not over_limit:
            return capped | {source: weights[source] * level for source in uncapped}
        capped[over_limit[0]] = epochs * sizes[over_limit[0]]
    return capped


def assert_on_target(
    rows: list[tuple], weights: dict, share: float = 1.0, epochs: float = 3.0
):
    """Assert that each source's sampled size is within tolerance of its water-filling target.

    `rows` holds one (source, size, source size, target, sampled size) tuple per document.
    """
    by_source = defaultdict(list)
    for source, *metrics in rows:
        by_source[source].append(metrics)
    sizes = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in water_filling_allocation(
        sizes, weights, share, epochs
    ).items():
        doc_sizes, source_sizes, targets, sampled_sizes = zip(*by_source[source])
        assert set(source_sizes) == {sizes[source]}
        assert targets == pytest.approx([target] * len(doc_sizes))
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2 + 1e-6
        copy_counts = {
            sampled // size for sampled, size in zip(sampled_sizes, doc_sizes) if size
        }
        assert all(abs(count - target / sizes[source]) < 1 for count in copy_counts)


@pytest.mark.parametrize(
    ("share", "epochs"), [(1.0, 3.0), (0.2, 1.0), (2.0, 2.5), (9.0, 2.0)]
)
def test_sources_meet_water_filling_targets(crowded, monkeypatch, share, epochs):
    monkeypatch.setattr(mixing, "DRAW_BUCKET_BITS", 3)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    counts = {
        "hot": 600,
        "mid": 150,
        "small": 45,
        "tiny": 3,
        None: 80,
        "unweighted": 20,
    }
    weights = {"hot": 1, "mid": 2, "small": 2, "tiny": 5, None: 1, "absent": 9}
    rows = [
        (n, rng.randrange(200), s) for n, s in enumerate(Counter(counts).elements())
    ]
    docs = crowded.createDataFrame(rows, "doc_id long, tokens int, source string")
    mixture_df = plan_mixture(docs, weights, share, epochs, size=col("tokens"))
    result_df = mixture_df.selectExpr(
        "source", "size", "source_size", "target", "size * copies"
    )
    assert_on_target(result_df.collect(), weights, share, epochs)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = spark.createDataFrame([(n, "a b", "s") for n in range(100)], SCHEMA)

    def sample_doc_ids(df, seed: int) -> set[int]:
        mixture_df = plan_mixture(df, {"s": 1}, share=0.5, seed=seed)
        return {row.doc_id for row in repeat_documents(mixture_df).collect()}

    sampled_ids = sample_doc_ids(docs, 0)
    assert len(sampled_ids) == 50
    assert (
        sampled_ids == sample_doc_ids(docs.repartition(5), 0) != sample_doc_ids(docs, 1)
    )


def test_edge_case_rows(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, prose(1, 50_000), None),
        (21, None, "blank"),
        (22, "a b", "é"),
        (22, "a b", "é"),
    ]
    rows += [(None, "a b c", "Z")]
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "key", "draw", "row", "Target", "size"
    )
    weights = cycled_weights(docs, (1, 2, 3))
    assert_same_rows(
        weights, [("Z", 1.0), ("blank", 2.0), ("odd", 3.0), ("é", 1.0), (None, 2.0)]
    )

    mixture_df = plan_mixture(docs, weights)
    assert mixture_df.columns == [
        *docs.columns[:6],
        "size",
        "source_size",
        "target",
        "copies",
    ]
    expected_copies = {"odd": 3, None: 1, "blank": 0, "é": 3, "Z": 3}
    assert_same_rows(
        repeat_documents(mixture_df).select(*docs.columns[:6], "size", "epoch"),
        [
            (*row, "key", "draw", "row", len(words(row[1])), epoch)
            for row in rows
            for epoch in range(expected_copies[row[2]])
        ],
    )


def test_empty_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeat_documents(plan_mixture(docs, cycled_weights(docs, (1, 2)))).isEmpty()


def test_query_meets_every_target(spark, sample_dir):
    sources = dict(
        connect_to_corpus(sample_dir)
        .sql("SELECT doc_id, source FROM documents")
        .fetchall()
    )
    weights = {
        name: 1 + rank % 3 for rank, name in enumerate(sorted(set(sources.values())))
    }
    results = source_mixture(spark, sample_dir).collect()
    assert len(results) == len(sources)
    assert_on_target(
        [(sources[doc_id], *metrics) for doc_id, *metrics in results], weights
    )
