"""Word utilities for Spark columns and Arrow arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_extract_all

WORD = r"[^\x20\x09-\x0D]+"

# Tasks process about this many bytes of text at a time to bound the size of temporary arrays.
SLICE_BYTES = 4 << 20

# The increment and the multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(text: Column) -> Column:
    """Split `text` into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a batch of texts. `index` points into `distinct`."""

    distinct: pa.Array
    index: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split `texts` into words. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        flat_tokens = tokens.flatten()
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(flat_tokens).to_numpy() > 0
        encoded = flat_tokens.filter(is_word).dictionary_encode()
        word_counts = run_sums(is_word, pc.list_value_length(tokens).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            for start, end in equal_runs(byte_offsets // SLICE_BYTES):
                yield batch.slice(start, end - start)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum `values` over consecutive runs of the given `lengths`. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(offsets(lengths)[:-1], lengths)


def equal_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        list(zip([0, *boundaries], [*boundaries, len(values)])) if len(values) else []
    )


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into 64-bit hashes."""
    state = np.zeros(np.broadcast_shapes(*(array.shape for array in arrays)), np.uint64)
    for array in arrays:
        state += array.astype(np.uint64, copy=False) + _HASH_INCREMENT
        state ^= state >> np.uint64(30)
        state *= _MULTIPLIERS[0]
    state ^= state >> np.uint64(27)
    state *= _MULTIPLIERS[1]
    return state ^ (state >> np.uint64(31))
