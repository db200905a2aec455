"""A hashed maximum-entropy language model, trained on a corpus to score how typical texts are.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. The model predicts
each token's slot from the preceding slots. Frequent tokens have a dedicated slot. The rest are
hashed by suffix into shared slots and split the slot's probability by their smoothed counts; each
shared slot also reserves one share for unseen words. Probabilities therefore sum to 1, and the
vocabulary is never truncated: it remains a distributed table of exact counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    right,
    xxhash64,
    zeroifnull,
)

from stallworks.llm.frames import spread, text_or_empty
from stallworks.llm.maxent import FAN_OUT, SLOTS, FactoredSoftmax
from stallworks.llm.words import Words, offsets, run_sums, slice_batches
from stallworks.operators.sizes import estimate_input_bytes
from stallworks.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

SHARED_SLOTS = SLOTS // 4
DEDICATED_SLOTS = SLOTS - SHARED_SLOTS
MIN_COUNT_FOR_DEDICATED_SLOT = 10
ENDING_LETTERS = 3

# Each training task emits a full table of weight deltas; this much stored text amortizes the cost.
BYTES_PER_TRAINER = 16 << 20
MAX_TRAINERS = 8192
ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Vocabulary:
    """The `counts` of all training tokens. Only the most frequent (`head`) are broadcast."""

    counts: DataFrame
    head: pa.RecordBatch
    slot_mass: np.ndarray
    tokens: int
    distinct: int
    smoothing: float


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    softmax: FactoredSoftmax


def train_language_model(
    docs: DataFrame,
    rounds: int = 4,
    learning_rate: float = 0.35,
    table_bits: int = 16,
    head_words: int = 1 << 18,
    smoothing: float = 0.1,
    text_column: str = "text",
) -> LanguageModel:
    """Build the vocabulary of `docs` and train the model for one epoch.

    Texts are hash-partitioned into `rounds`. In each round, every task starts from the same weights
    and takes gradient steps over its partition; Spark then averages the deltas, weighting each row
    by the squared gradients that each task accumulated for it. Each of the four feature types has
    `2 ** table_bits` rows. At most `head_words` counts are broadcast, which avoids a join for those
    words and does not affect scores.

    Null text is treated as empty, and duplicate rows are all counted. With empty input, the model
    assigns the same probability to every shared slot.
    """
    if rounds < 1 or smoothing <= 0 or head_words < DEDICATED_SLOTS:
        raise ValueError(
            f"rounds and smoothing must be positive, and head_words >= {DEDICATED_SLOTS}"
        )
    texts = docs.select(text_or_empty(text_column).alias("text"))
    vocabulary = _count_vocabulary(spread(texts), head_words, smoothing)
    softmax = FactoredSoftmax.untrained(vocabulary.slot_mass, table_bits)
    n_partitions = min(
        1 + estimate_input_bytes(texts) // (rounds * BYTES_PER_TRAINER), MAX_TRAINERS
    )
    dedicated_words = vocabulary.head["word"][: _count_dedicated_slots(vocabulary.head)]
    for round_index in range(rounds):
        round_texts = texts.where(
            pmod(xxhash64("text"), rounds) == round_index
        ).coalesce(n_partitions)
        _train_round(round_texts, dedicated_words, softmax, learning_rate)
    return LanguageModel(vocabulary, softmax)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score the full text of each document.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), the model's log10 probability
    of the text as `score`, and a smoothed unigram baseline as `base_score`.

    Null or empty text contains only the end-of-text token. Long texts are not truncated. Every row
    is scored, including duplicates and rows with a null id. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    vocabulary = model.vocabulary
    smoothing = model.vocabulary.smoothing
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    with_row_ids = _score_slots(spread(texts), model).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = materialize(with_row_ids)
    rare_lift = F.sum(log10(1 + col("count") / smoothing))
    rare_word_stats = (
        partial_scores.select("row", explode("rare_words").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("row")
        .agg(count("*").alias("rare_known"), rare_lift.alias("rare_lift"))
    )
    # A token's lift is the log ratio of its smoothed count to that of an unseen word.
    lift = col("head_lift") + zeroifnull("rare_lift")
    unseen_log_prob = math.log10(
        smoothing / (vocabulary.tokens + smoothing * (vocabulary.distinct + 1))
    )
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("head_known") + zeroifnull("rare_known")).alias("n_known"),
        (col("n_tokens") * unseen_log_prob + lift).alias("base_score"),
        (col("unseen_score") + lift).alias("score"),
    )


def _count_vocabulary(
    texts: DataFrame, head_words: int, smoothing: float
) -> Vocabulary:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = _tokens(batch["text"])
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.index)}
            )

    partial_counts = texts.mapInArrow(count_tokens, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    head = most_frequent(counts, head_words)
    dedicated_counts = head["count"].to_numpy()[: _count_dedicated_slots(head)]

    slot = DEDICATED_SLOTS + crc32(right("word", lit(ENDING_LETTERS))) % SHARED_SLOTS
    shared_counts = (
        counts.where(col("count") < int(dedicated_counts[-1]))
        if len(dedicated_counts)
        else counts
    )
    n_tokens, n_words = np.zeros((2, SLOTS), np.int64)
    n_tokens[: len(dedicated_counts)], n_words[: len(dedicated_counts)] = (
        dedicated_counts,
        1,
    )
    for slot_id, total, distinct in (
        shared_counts.groupBy(slot).agg(F.sum("count"), count("*")).collect()
    ):
        n_tokens[slot_id], n_words[slot_id] = total, distinct
    mass = n_tokens + smoothing * (n_words + (np.arange(SLOTS) >= DEDICATED_SLOTS))
    return Vocabulary(
        counts, head, mass, int(n_tokens.sum()), int(n_words.sum()), smoothing
    )


def most_frequent(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Return up to `limit` words, most frequent first, dropping ties that straddle the limit."""
    histogram = counts.groupBy("count").agg(count("*").alias("words"))
    top_bins = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > limit
    ]
    head = counts.where(col("count") > int(excluded_counts.max(initial=0))).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.record_batch(
        {name: head[name].combine_chunks() for name in ("word", "count")}
    )


def _count_dedicated_slots(head: pa.RecordBatch) -> int:
    """Count the leading words that get a dedicated slot. Ties are included or excluded together."""
    counts = head["count"].to_numpy()
    return int(
        (
            counts
            > counts[DEDICATED_SLOTS:].max(initial=MIN_COUNT_FOR_DEDICATED_SLOT - 1)
        ).sum()
    )


def _tokens(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    index = np.insert(words.index, np.cumsum(words.per_text), len(words.distinct))
    distinct = pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)])
    return Words(distinct, index, words.per_text + 1)


def _slots(tokens: Words, dedicated_words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(
        tokens.distinct, -ENDING_LETTERS
    ).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()]
    )
    shared_slots = DEDICATED_SLOTS + hashes[suffixes.indices.to_numpy()] % SHARED_SLOTS
    dedicated_slots = (
        pc.index_in(tokens.distinct, dedicated_words).fill_null(-1).to_numpy()
    )
    return np.where(dedicated_slots >= 0, dedicated_slots, shared_slots)[tokens.index]


def _train_round(
    texts: DataFrame,
    dedicated_words: pa.Array,
    softmax: FactoredSoftmax,
    learning_rate: float,
) -> None:
    """Train a copy of `softmax` on each partition, then apply the averaged deltas in place."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (dedicated_words.to_pylist(), *softmax)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, prior, weights, initial_grad_sq = broadcast_model.value
        local_model = FactoredSoftmax(prior, weights, initial_grad_sq).copy()
        words = pa.array(words, "str")
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in slice_batches(batches):
            tokens = _tokens(batch["text"])
            local_model.learn(
                _slots(tokens, words), tokens.per_text, learning_rate, rng
            )
        for start in range(0, len(weights), ROWS_PER_BLOCK):
            block = slice(start, start + ROWS_PER_BLOCK)
            grad_sq = local_model.squares[block] - initial_grad_sq[block]
            if grad_sq.any():
                yield _serialize_block(
                    start, grad_sq, local_model.weights[block] - weights[block]
                )

    def average_deltas(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total, weighted_sum, n_tasks = 0.0, 0.0, 0
        for batch in batches:
            for grad_sq, delta in map(_deserialize_block, batch.to_pylist()):
                total = total + grad_sq
                weighted_sum = weighted_sum + grad_sq[:, None] * delta
                n_tasks = n_tasks + 1
        yield _serialize_block(
            key[0].as_py(),
            total / n_tasks,
            weighted_sum / np.maximum(total, 1e-30)[:, None],
        )

    schema = "start long, seen binary, change binary"
    averaged = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("start")
        .applyInArrow(average_deltas, schema)
    )
    for row in averaged.collect():
        grad_sq, delta = _deserialize_block(row)
        softmax.squares[row.start : row.start + len(grad_sq)] += grad_sq
        softmax.weights[row.start : row.start + len(grad_sq)] += delta
    broadcast_model.destroy()


def _serialize_block(
    start: int, grad_sq: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    grad_sq = grad_sq.astype("<f4").tobytes()
    delta = delta.astype("<f2").tobytes()
    return pa.record_batch({"start": [start], "seen": [grad_sq], "change": [delta]})


def _deserialize_block(row) -> tuple[np.ndarray, np.ndarray]:
    delta = np.frombuffer(row["change"], "<f2").reshape(-1, FAN_OUT)
    return np.frombuffer(row["seen"], "<f4").astype(np.float64), delta


def _score_slots(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text as if all its words were unseen, and compute the lift of its head words."""
    vocabulary = model.vocabulary
    smoothing = model.vocabulary.smoothing
    unseen_log_share = np.log10(smoothing / np.maximum(vocabulary.slot_mass, smoothing))
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.head, tuple(model.softmax))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, parameters = broadcast_model.value
        softmax = FactoredSoftmax(*parameters).copy()
        dedicated_words = head["word"][: _count_dedicated_slots(head)]
        lifts = np.append(np.log10(1 + head["count"].to_numpy() / smoothing), 0.0)
        for batch in slice_batches(batches):
            tokens = _tokens(batch["text"])
            slots = _slots(tokens, dedicated_words)
            lengths = tokens.per_text
            unseen_log_probs = (
                softmax.log10_probabilities(slots, lengths) + unseen_log_share[slots]
            )
            rank = (
                pc.index_in(tokens.distinct, head["word"])
                .fill_null(-1)
                .to_numpy()[tokens.index]
            )
            rare_words = tokens.distinct.take(tokens.index[rank < 0])
            n_rare = run_sums(rank < 0, lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "unseen_score": run_sums(unseen_log_probs, lengths),
                    "head_known": lengths - n_rare,
                    "head_lift": run_sums(lifts[rank], lengths),
                    "rare_words": pa.ListArray.from_arrays(offsets(n_rare), rare_words),
                }
            )

    return texts.mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, unseen_score double, head_known long, head_lift double, "
        "rare_words array<string>",
    )
