"""Batch tokenization using a pretrained tokenizer file."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stallworks.llm.words import Words, offsets, run_sums

DEFAULT_TOKENIZER = "word_bpe_49k.json"

REMEMBERED_WORDS = 2_000_000
WORDS_PER_CALL = 256

# Sentinel appended to each word in a batched call, so the token ids can be split back by word.
_SEPARATOR = "\x01"
_PROBE_TEXT = " It's  12 o'clock,\n\n\tÉmile's  café   (again). "


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer discards whitespace and never merges across it, each distinct word is encoded
    once and cached, which is several times faster. Otherwise each text is encoded individually.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = self._encode_each(_PROBE_TEXT.split()).flatten()
        self._ignores_white_space = per_word_ids.to_pylist() == self._ids(_PROBE_TEXT)
        self._divider = self._ids(_SEPARATOR)
        self._words, self._word_ids = pa.array(
            [], pa.large_string()
        ), self._encode_each([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in one flat array, and the token count per text."""
        if not self._ignores_white_space:
            ids = self._encode_each(texts.to_pylist())
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        words = Words.of(texts)
        ids = self._recall(words.distinct.cast(pa.large_string())).take(words.index)
        return ids.flatten().to_numpy(), run_sums(
            ids.value_lengths().to_numpy(), words.per_text
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        if len(self._words) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            retained = slice(REMEMBERED_WORDS // 2)
            self._words, self._word_ids = (
                self._words[retained],
                self._word_ids[retained],
            )
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        new_words = words.filter(is_cache_miss)
        new_word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_word_list[i : i + WORDS_PER_CALL]
            for i in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_together, batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_together(self, words: list[str]) -> pa.LargeListArray:
        if len(self._divider) == 1:
            ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
            word_ends = np.flatnonzero(ids == self._divider[0])
            # Extra separators appear if a word's own tokens include the separator id.
            if len(word_ends) == len(words):
                return _id_lists(
                    np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
                )
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        ids = [self._ids(text) for text in texts]
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), np.uint32)
        return _id_lists(flat_ids, np.fromiter(map(len, ids), np.int64))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(offsets(lengths), ids)
