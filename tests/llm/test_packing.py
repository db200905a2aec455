from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stallworks.llm import tokenizing
from stallworks.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from stallworks.llm.queries import packed_pieces
from stallworks.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_document_texts,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sort_and_check_chunks(chunks, sequence_length: int) -> list:
    """Sort chunks by position and assert they are contiguous and within sequence boundaries."""
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    position = 0
    for chunk in sorted_chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length
    return sorted_chunks


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{file}")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        [prose(1, 900)],
        EDGE_CASE_TEXTS[1:],
        [""],
        [prose(2, 2000), ""],
        [prose(1, 900)],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_edge_case_rows_round_trip(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(1, 30_000)),
        *[(21, "twice")] * 2,
        (None, "x"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "offset", "length", "part", "ids"
    )
    reassembled = []
    for chunk in sort_and_check_chunks(
        pack_documents(docs, sequence_length=64).collect(), 64
    ):
        if chunk.start == 0:
            reassembled.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(reassembled[-1][2])
        reassembled[-1][2].extend(np.frombuffer(chunk.token_ids, ID_TYPE).tolist())
    expected = [(doc_id, len(ids_of(text)), *ids_of(text)) for doc_id, text in rows]
    assert Counter((doc_id, n, *ids) for doc_id, n, ids in reassembled) == Counter(
        expected
    )


def test_all_sequences_except_last_are_full(spark, ids_of):
    texts = [prose(seed, 10 * seed) for seed in range(12)]
    chunks_df = pack_documents(documents(spark, texts), sequence_length=100)
    assert "hashpartitioning" not in get_executed_plan(chunks_df)
    *full, last = (
        assemble_sequences(chunks_df, pad_to=100, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert {sequence.n_tokens for sequence in full} == {100}
    for sequence in (*full, last):
        expected_chunks = [
            ids_of(texts[b.doc_id])[b.start : b.start + b.length]
            for b in sequence.boundaries
        ]
        padding = [7] * (100 - sequence.n_tokens)
        assert (
            np.frombuffer(sequence.token_ids, ID_TYPE).tolist()
            == sum(expected_chunks, []) + padding
        )


def test_empty_input(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).isEmpty()


def test_query_packs_every_token_exactly_once(spark, sample_dir, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text) for doc_id, text in load_document_texts(sample_dir).items()
    }
    packed_counts = Counter()
    for chunk in sort_and_check_chunks(
        packed_pieces(spark, sample_dir).collect(), 2048
    ):
        token_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.ids_crc32) == (
            packed_counts[chunk.doc_id],
            zlib.crc32(token_ids),
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
