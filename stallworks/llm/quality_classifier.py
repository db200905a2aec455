"""A supervised classifier that detects low-quality documents from surface text features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, shiftrightunsigned, xxhash64

from stallworks.llm.additive_model import AdditiveModel, fit_additive_model
from stallworks.llm.frames import join_summary, text_or_empty
from stallworks.llm.words import (
    Words,
    combine_hashes,
    offsets,
    run_positions,
    run_sums,
    slice_batches,
)

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_{|}~",
    "line_breaks": "\n",
}

# Matches a prose word in any script: letters with an optional initial capital and punctuation.
_PLAIN_WORD = r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*[.,;:!?]?\pP?$"

# Character classes are normalized by byte count; features from `short_words` on, by word count.
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "mean_word_length",
    "distinct_lines",
    "short_words",
    "long_words",
    "letter_only_words",
    "upper_case_words",
    "prose_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = 50_000,
    pairs: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AdditiveModel:
    """Train a quality model on the `docs` labelled 0 or 1 in `labels`.

    Spark computes `FEATURES` for up to `max_training_rows` labelled texts, sampled by id hash.
    The model is then fitted on the driver. Features are derived from the text only.

    Null ids and other label values are dropped. Multiple labels for an id are averaged, and
    duplicate documents count once. With no labels, the model scores every text 0.5.
    """
    doc_id = col(id_column).alias("doc_id")
    label = col(label_column).cast("double")
    id_hash = xxhash64("doc_id")
    training_labels = (
        labels.where(col(id_column).isNotNull() & label.isin(0.0, 1.0))
        .groupBy(doc_id)
        .agg(avg(label).alias("label"))
    )
    # Downsample first so no task receives many more rows than needed.
    fraction = min(1.0, 1.1 * max_training_rows / max(training_labels.count(), 1))
    training_labels = training_labels.where(
        shiftrightunsigned(id_hash, 11) <= fraction * 2**53
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = text_features(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * len(FEATURES), values.ravel()
        )

    texts = docs.select(doc_id, text_or_empty(text_column).alias("text"))
    sample = (
        join_summary(texts, training_labels, "doc_id")
        .select(
            id_hash.alias("draw"), extract_features("text").alias("features"), "label"
        )
        .distinct()
        .orderBy("draw", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    values = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(
        np.asfortranarray(values), sample["label"].to_numpy(), pairs
    )


def classify_quality(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add a quality `score` in [0, 1] and `predicted` (1 if `score >= threshold`, else 0).

    Null texts are scored as empty strings, and long texts are not truncated. The score depends
    only on the text. Existing columns with the output names are overwritten. Empty input returns
    an empty DataFrame.
    """
    scored = docs.withColumn("score", _score(model, text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which `classify_quality` predicts 1, with their columns unchanged."""
    return docs.where(_score(model, text_column) >= threshold)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute the `FEATURES` matrix, one row per text. `texts` must not contain nulls."""
    matrices = [np.empty((0, len(FEATURES)))]
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        features = _character_features(batch["text"]) | _word_features(
            Words.of(batch["text"])
        )
        matrices.append(np.column_stack([features[name] for name in FEATURES]))
    return np.concatenate(matrices)


def _score(model: AdditiveModel, text_column: str) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return score(text_or_empty(text_column))


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    is_member = np.zeros((256, len(_CHARACTER_CLASSES)))
    for column, members in enumerate(_CHARACTER_CLASSES.values()):
        is_member[list(members.encode()), column] = 1

    def char_class_ratios(text: bytes) -> np.ndarray:
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        return counts @ is_member / max(len(text), 1)

    def distinct_line_ratio(text: bytes) -> float:
        lines = [line for line in text.split(b"\n") if line]
        return len(set(lines)) / len(lines) if lines else 1.0

    features = dict(
        zip(_CHARACTER_CLASSES, np.transpose([*map(char_class_ratios, encoded)]))
    )
    return features | {"distinct_lines": np.array([*map(distinct_line_ratio, encoded)])}


def _word_features(words: Words) -> dict[str, np.ndarray]:
    word_ids = words.index
    lengths = pc.utf8_length(words.distinct).to_numpy()
    position = run_positions(words.per_text)
    n_words = np.maximum(words.per_text, 1)

    def mean(vocab_values) -> np.ndarray:
        return run_sums(np.asarray(vocab_values)[word_ids], words.per_text) / n_words

    distinct_counts, mode_counts = _distinct_and_mode_counts(word_ids, words.per_text)
    trigrams = combine_hashes(word_ids, np.roll(word_ids, 1), np.roll(word_ids, 2))[
        position >= 2
    ]
    n_trigrams = np.maximum(words.per_text - 2, 0)
    repetition_ratio = (
        n_trigrams - _distinct_and_mode_counts(trigrams, n_trigrams)[0]
    ) / n_words
    equals_previous = (word_ids == np.roll(word_ids, 1)) & (position > 0)
    return {
        "log_words": np.log1p(words.per_text),
        "mean_word_length": mean(lengths),
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths >= 15),
        "letter_only_words": mean(pc.utf8_is_alpha(words.distinct)),
        "upper_case_words": mean(pc.utf8_is_upper(words.distinct)),
        # Most quality problems lower this ratio, so it also catches kinds not seen in training.
        "prose_words": mean(pc.match_substring_regex(words.distinct, _PLAIN_WORD))
        * (1 - repetition_ratio),
        "distinct_words": distinct_counts / n_words,
        "commonest_word": np.maximum(mode_counts - 1, 0) / n_words,
        "doubled_words": run_sums(equals_previous, words.per_text) / n_words,
        "repeated_triples": repetition_ratio,
    }


def _distinct_and_mode_counts(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and the frequency of its most common value."""
    sorted_values = np.concatenate(
        [np.sort(group) for group in np.split(values, offsets(lengths)[1:-1])]
    )
    is_first = (sorted_values != np.roll(sorted_values, 1)) | (
        run_positions(lengths) == 0
    )
    distinct_counts = run_sums(is_first, lengths)
    mode_counts = np.zeros(len(lengths), np.int64)
    frequencies = np.diff(np.flatnonzero(is_first), append=len(sorted_values))
    np.maximum.at(
        mode_counts, np.repeat(np.arange(len(lengths)), distinct_counts), frequencies
    )
    return distinct_counts, mode_counts
