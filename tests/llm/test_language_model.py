from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stallworks.llm.language_model import (
    DEDICATED_SLOTS,
    score_documents,
    train_language_model,
)
from stallworks.llm.maxent import SLOTS
from stallworks.llm.queries import language_model_scores
from stallworks.llm.stored_models import load_language_model, save_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_document_texts,
    make_documents_df,
    lower_words,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows


def expected_log_probabilities(
    training: list[str | None], rows: list[tuple]
) -> list[tuple]:
    """Return each row's ID, token count, known token count and smoothed unigram log probability."""
    counts = Counter(token for text in training for token in (*lower_words(text), None))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in (*lower_words(text), None)]
        base_score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                base_score,
            )
        )
    return expected


def echoing(seed: int) -> str:
    """Generate synthetic text where each word is determined by the word two positions earlier."""
    word_ids = random.Random(seed).choices(range(20), k=2)
    while len(word_ids) < 60:
        word_ids.append((3 * word_ids[-2] + 1) % 20)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    return [
        *map(echoing, range(400)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 20_000, 10**6),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        documents(spark, training), rounds=2, head_words=DEDICATED_SLOTS
    )


def test_word_order_affects_score_but_not_unigram_baseline(spark, model):
    text = echoing(1000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 60))
    original, shuffled = sorted(
        score_documents(documents(spark, [text, shuffled_text]), model).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score / 3
        and original.score > shuffled.score + 30
    )


def test_slot_probabilities_sum_to_one_for_each_context(model):
    slots = np.flatnonzero(model.vocabulary.slot_mass)
    for context in ([], [0, 1, 2], [SLOTS - 1, 5]):
        sequences = np.array([[*context, slot] for slot in slots])
        lengths = np.full(len(slots), sequences.shape[1])
        log_probs = model.softmax.log10_probabilities(
            sequences.ravel(), lengths
        ).reshape(sequences.shape)
        assert (10 ** log_probs[:, -1]).sum() == pytest.approx(1, rel=1e-4)


def test_initial_model_matches_smoothed_unigram_baseline(spark, training):
    model = train_language_model(
        documents(spark, training), rounds=1, learning_rate=0.0
    )
    vocabulary = model.vocabulary
    # The model reserves mass for unseen words in every shared slot; the baseline does so only once.
    mass_ratio = (
        vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)
    ) / vocabulary.slot_mass.sum()
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(2, 500, 10**6)])
    for row in score_documents(docs, model).collect():
        assert row.score == pytest.approx(
            row.base_score + row.n_tokens * math.log10(mass_ratio), 1e-5
        )


def test_counts_are_exact_for_edge_case_rows_and_tail_words(spark, training, model):
    assert model.vocabulary.distinct > model.vocabulary.head.num_rows
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(3, 80_000, 10**6)),
        *[(21, "w1")] * 2,
        (None, "x"),
    ]
    scored_df = score_documents(
        with_extra_columns(make_documents_df(spark, rows), "row", "word", "score"),
        model,
    )
    assert_same_rows(
        scored_df.drop("score"), expected_log_probabilities(training, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    save_language_model(spark, model, str(tmp_path))
    docs = documents(spark, [echoing(7), prose(2, 500, 10**6)])
    loaded_model = load_language_model(spark, str(tmp_path))
    assert_same_rows(score_documents(docs, loaded_model), score_documents(docs, model))


def test_empty_input(spark, model):
    assert score_documents(documents(spark, []), model).isEmpty()
    empty_model = train_language_model(documents(spark, []), rounds=1)
    scored_df = score_documents(documents(spark, ["a b"]), empty_model)
    assert_same_rows(
        scored_df.drop("score"), expected_log_probabilities([], [(0, "a b")])
    )
    assert scored_df.first().score == pytest.approx(
        -3 * math.log10(SLOTS - DEDICATED_SLOTS)
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = load_document_texts(sample_dir)
    training = [
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 10
    ]
    scores = language_model_scores(spark, sample_dir).toArrow()
    baseline_scores = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(
        baseline_scores, expected_log_probabilities(training, list(texts.items()))
    )
    held_out = scores.to_pandas().query("held_out")
    assert len(held_out) == len(texts) - len(training)
    assert (held_out.score - held_out.base_score).sum() > 0.2 * held_out.n_tokens.sum()
