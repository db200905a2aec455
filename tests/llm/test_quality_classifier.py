from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stallworks.llm import quality_classifier, words
from stallworks.llm.additive_model import fit_additive_model
from stallworks.llm.quality_classifier import (
    FEATURES,
    classify_quality,
    filter_by_quality,
    fit_quality_model,
    text_features,
)
from stallworks.llm.queries import quality_scores
from stallworks.llm.stored_models import load_quality_model, save_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connect_to_corpus,
    documents,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam(seed: int) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(seed, 80).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [make_spam(n) if n % 4 == 0 else prose(n, 40 + n) for n in range(200)]
    labels = [(n, int(n % 4 != 0)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
    ]
    return documents(spark, [*texts, None]), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((6000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(pairs: int) -> float:
        model = fit_additive_model(features[:5000], labels[:5000], pairs)
        return ((model.probabilities(features[5000:]) > 0.5) == labels[5000:]).mean()

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_additive_model_learns_nonlinear_shape_function():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 2))
    true_probs = np.where(abs(features[:, 0] - 0.5) < 0.25, 0.9, 0.2)
    model = fit_additive_model(
        features, (rng.random(len(true_probs)) < true_probs).astype(float)
    )
    assert abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_features_are_independent_of_other_texts_in_batch(monkeypatch):
    texts = [*EDGE_CASE_TEXTS[1:], "a a a a", "a a", "Go 1\nGo 1", prose(1, 300), ""]
    batch_features = text_features(pa.array(texts))
    monkeypatch.setattr(words, "SLICE_BYTES", 1)
    assert np.array_equal(batch_features, text_features(pa.array(texts)))
    features_by_name = dict(zip(FEATURES, batch_features[texts.index("a a a a")]))
    assert [features_by_name[name] for name in FEATURES[-4:]] == [
        0.25,
        0.75,
        0.75,
        0.25,
    ]


def test_prose_ratio_separates_multilingual_prose_from_low_quality_text():
    clean_texts = [
        prose(1, 300),
        "L'été, (dit-il) «ça» va.",
        "Это просто текст.",
        "هذا نص عادي",
    ]
    # Deliberately corrupted texts.
    corrupted_texts = [
        make_spam(2),
        prose(3, 80).upper(),
        "a | 1 | b | 2 |",
        "again " * 50,
    ]
    ratios = text_features(pa.array(clean_texts + corrupted_texts))[
        :, FEATURES.index("prose_words")
    ]
    assert (
        ratios[: len(clean_texts)].min() > 0.9
        and ratios[len(clean_texts) :].max() < 0.3
    )


def test_edge_case_rows(spark, labelled):
    model = fit_quality_model(*labelled)
    clean_rows = [
        (20, prose(300, 80_000)),
        *[(21, prose(301, 90))] * 2,
        (None, prose(9, 70)),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, [*clean_rows, (30, make_spam(302))]),
        "score",
        "predicted",
        "label",
    )
    assert_same_rows(
        filter_by_quality(docs, model),
        [(*row, *docs.columns[2:]) for row in clean_rows],
    )
    assert classify_quality(docs, model).columns == docs.columns

    null_row, empty_row, *_ = results = sorted(
        classify_quality(documents(spark, EDGE_CASE_TEXTS), model).collect()
    )
    assert null_row.score == empty_row.score
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3) for row in results
    )


def test_fit_respects_max_training_rows(labelled, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda features, *_: len(features)
    )
    assert fit_quality_model(*labelled) == 200
    assert 35 <= fit_quality_model(*labelled, max_training_rows=50) <= 50


def test_save_and_load_preserves_scores(spark, tmp_path):
    features = np.random.default_rng(2).random((2000, len(FEATURES)))
    model = fit_additive_model(
        features, ((features[:, 0] > 0.5) ^ (features[:, 4] > 0.3)).astype(float)
    )
    save_quality_model(spark, model, f"{tmp_path}/model")
    loaded_model = load_quality_model(spark, f"{tmp_path}/model")
    assert loaded_model.probabilities(features) == pytest.approx(
        model.probabilities(features)
    )


def test_empty_input(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert classify_quality(documents(spark, []), model).isEmpty()
    assert classify_quality(documents(spark, ["a"]), model).first().score == 0.5


def test_query_predicts_held_out_labels_accurately(spark, large_dir):
    labels = connect_to_corpus(large_dir).sql("SELECT doc_id, quality FROM labels").df()
    held_out = (
        quality_scores(spark, large_dir).toPandas().query("held_out").merge(labels)
    )
    is_correct = held_out.predicted == held_out.quality
    assert is_correct.groupby(held_out.quality).mean().min() > 0.97
