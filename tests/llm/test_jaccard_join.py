from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from stallworks.llm import frames, jaccard_join, jaccard_links
from stallworks.llm.jaccard_join import drop_near_duplicates, similar_documents
from stallworks.llm.queries import near_duplicate_groups
from stallworks.llm.shingles import (
    COMMON_DOC_FREQUENCY,
    RARE_DOC_FREQUENCY,
    prefix_signatures,
)
from stallworks.plain_sql import build_sql
from stallworks.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connect_to_corpus,
    documents,
    make_documents_df,
    lower_words,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = lower_words(text)
        starts = range(max(len(tokens) - width, 0) + 1)
        return {tuple(tokens[i : i + width]) for i in starts} - {()}

    sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), map(len, sets), component_ids, degrees)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        insertion = [tokens[i], f"x{rng.randrange(10**6)}"]
        tokens[i : i + 1] = rng.choice([[], ["new"], insertion])
    return " ".join(tokens)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_links_match_brute_force(crowded, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "CHUNK_BYTES", 40_000)
    monkeypatch.setattr(jaccard_join, "COUNTER_BYTES", 90_000)
    monkeypatch.setattr(jaccard_links, "BLOCK_TEXTS", 50)
    rng = random.Random(width)
    groups = [(prose(0, 130), 200), (prose(1, 66), 30)]
    groups += [(prose(n, 20 * n), 5) for n in range(2, 14)]
    texts = [
        apply_random_edits(text, rng.randrange(5), rng)
        for text, n in groups
        for _ in range(n)
    ]
    texts += [prose(20, 60) + prose(100 + n, 3 + n % 20) for n in range(60)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 14))) for _ in range(150)]
    rng.shuffle(texts)
    docs = documents(crowded, texts)
    expected = brute_force(list(enumerate(texts)), width, percent)
    assert_same_rows(similar_documents(docs, width, percent), expected)
    deduplicated_df = drop_near_duplicates(docs, width, percent).select("doc_id")
    assert_same_rows(deduplicated_df, {(row[2],) for row in expected})


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_links, "_verify_tile", None)
    rng, text = random.Random(0), prose(0, 400)
    docs = documents(spark, [apply_random_edits(text, 2, rng) for _ in range(10_000)])
    counts_df = (
        similar_documents(docs, 3, 90).groupBy("component_id", "n_links").count()
    )
    assert_same_rows(counts_df, [(0, 9999, 10_000)])


def make_templated_texts(
    count: int, min_suffix_words: int, max_suffix_words: int
) -> list[str]:
    """Generate texts that share a 200-word template, each followed by its own random suffix."""
    template = prose(0, 200, 10**6)
    rng = random.Random(count)
    return [
        template + prose(1 + n, rng.randint(min_suffix_words, max_suffix_words), 10**6)
        for n in range(count)
    ]


def test_templated_texts_below_threshold_are_compared_only_with_template(
    spark, monkeypatch
):
    original_verify_tile = jaccard_links._verify_tile

    def verify_against_template_only(tile, percent):
        assert tile["is_remote"].to_pylist().count(False) == 1
        return original_verify_tile(tile, percent)

    monkeypatch.setattr(jaccard_links, "_verify_tile", verify_against_template_only)
    docs = documents(
        spark, make_templated_texts(1, 0, 0) + make_templated_texts(5000, 15, 20)
    )
    counts_df = (
        similar_documents(docs, 3, 90).groupBy("component_id", "n_links").count()
    )
    assert_same_rows(counts_df, [(0, 5000, 1), (0, 1, 5000)])


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_templated_texts_are_linked_once(crowded, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_links, "BLOCK_TEXTS", 50)
    rng = random.Random(width)
    texts = make_templated_texts(120, 0, 2 * (105 - percent))
    for text, num_copies in zip(
        texts[:40], itertools.cycle([1, 1, 3, 1, RARE_DOC_FREQUENCY + 2])
    ):
        texts += [apply_random_edits(text, 1, rng) for _ in range(num_copies)]
    docs = documents(crowded, texts)
    expected = brute_force(list(enumerate(texts)), width, percent)
    assert_same_rows(similar_documents(docs, width, percent), expected)
    deduplicated_df = drop_near_duplicates(docs, width, percent).select("doc_id")
    assert_same_rows(deduplicated_df, {(row[2],) for row in expected})


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_threshold_share_signature_in_every_frequency_class(percent):
    rng = np.random.default_rng(percent)
    for _ in range(400):
        union_size = int(2 ** rng.uniform(0, 9))
        overlap = -(-union_size * percent // 100)
        shingles = rng.integers(2**63, size=union_size).astype(np.uint64)
        frequency_levels = [2, RARE_DOC_FREQUENCY + 1, COMMON_DOC_FREQUENCY + 1][
            rng.integers(3) :
        ]
        # Worst case for prefix filtering: the shingles outside the intersection are the rarest.
        frequencies = -np.sort(-rng.choice(frequency_levels, union_size))
        left_mask = rng.random(union_size) < rng.random()
        sets = [
            np.flatnonzero((np.arange(union_size) < overlap) | mask)
            for mask in (left_mask, ~left_mask)
        ]
        left, right = (
            prefix_signatures(shingles[s], frequencies[s], len(s), percent)
            for s in sets
        )
        assert any(
            min(len(sets[0]) - left[signature], len(sets[1]) - right[signature])
            >= overlap
            for signature in left.keys() & right.keys()
        )


def test_frequent_shingles_are_not_indexed_individually():
    shingles = np.random.default_rng(0).integers(2**62, size=200).astype(np.uint64)
    rare, frequent = (
        prefix_signatures(shingles, np.full(200, n), 200, 90) for n in (2, 100)
    )
    assert len(rare) == 21 and rare.keys() <= set(shingles.tolist())
    assert frequent.keys().isdisjoint(shingles.tolist())


def test_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, long_text),
        (51, long_text + " more"),
        (52, "ONE"),
    ]
    rows += [
        (60, "a b c d"),
        (60, "a b c d"),
        (60, "e f g"),
        (None, "e f g"),
        (None, "alone"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "fingerprint", "node", "component_id", "row"
    )
    assert_same_rows(similar_documents(docs, 3, 90), brute_force(rows, 3, 90))

    deduplicated_df = drop_near_duplicates(docs, 3, 90)
    assert deduplicated_df.columns == docs.columns
    expected = [
        *rows[: len(EDGE_CASE_TEXTS) + 3],
        (50, long_text),
        (60, "a b c d"),
        (60, "e f g"),
        rows[-1],
    ]
    assert_same_rows(deduplicated_df, [(*row, *docs.columns[2:]) for row in expected])


def test_shuffles_documents_once_when_groups_exceed_broadcast_limit(
    crowded, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    texts = [apply_random_edits(prose(0, 300), 1, rng) for _ in range(40)] + [
        prose(1, 50),
        "",
        "",
    ]
    deduplicated_df = drop_near_duplicates(materialize(documents(crowded, texts)))
    assert_same_rows(
        deduplicated_df, [(doc_id, texts[doc_id]) for doc_id in (0, 40, 41, 42)]
    )
    assert get_executed_plan(deduplicated_df).count("text:string") == 1


def test_empty_input(spark):
    assert similar_documents(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_to_corpus(sample_dir).sql(build_sql("near_duplicate_groups")).fetchall()
    )
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)
