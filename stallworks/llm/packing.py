"""Pack documents into fixed-length training sequences by concatenating and chunking tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    length,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from stallworks.llm.frames import join_summary, spread, text_or_empty
from stallworks.llm.tokenizing import Encoder, read_tokenizer
from stallworks.llm.words import offsets, slice_batches
from stallworks.scratch import materialize

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Concatenate all documents' tokens and split them into sequences of `sequence_length`.

    Returns one row per document segment in a sequence: `doc_id`, `start` (token offset within the
    document), `length`, `doc_tokens`, `sequence_id`, `offset` (within the sequence) and
    `token_ids` (the segment's ids as `ID_TYPE` bytes). Only the last sequence can be shorter than
    `sequence_length`.

    The first pass tokenizes and computes offsets within each partition. The second adds the token
    count of all preceding partitions, so tokens are never shuffled or sorted.

    Each document ends with the EOS token `end_id`; a null or empty text yields only that token.
    Long texts span as many sequences as needed. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    # Materialize so both passes see the same partitions even if tasks are retried.
    tokens = materialize(
        _tokenize(spread(texts, "doc_id"), read_tokenizer(tokenizer_path), end_id)
    )

    doc_tokens = (length("ids") / ID_BYTES).cast("long")
    global_offset = col("part_offset") + col("offset_in_part")
    docs_with_offsets = join_summary(tokens, _partition_offsets(tokens), "part").select(
        "doc_id", "ids", doc_tokens.alias("doc_tokens"), global_offset.alias("first")
    )
    return _split_at_sequence_boundaries(docs_with_offsets, sequence_length)


def assemble_sequences(
    segments: DataFrame, pad_to: int | None = None, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `token_ids` and sorted `boundaries`.

    If `pad_to` is set, shorter sequences are padded with `pad_id`. `n_tokens` excludes padding.
    """
    segment = struct("offset", "doc_id", "start", "length", "token_ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    if pad_to is not None:
        padded_bytes = (greatest("n_tokens", lit(pad_to)) * ID_BYTES).cast("int")
        ids = rpad(ids, padded_bytes, lit(np.array(pad_id, ID_TYPE).tobytes()))
    boundaries = transform("pieces", lambda x: x.dropFields("token_ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("token_ids"),
        boundaries.alias("boundaries"),
    )


def _tokenize(texts: DataFrame, tokenizer_definition: str, end_id: int) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in slice_batches(batches):
            ids, lengths = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(ID_TYPE, copy=False), np.cumsum(lengths), end_id)
            starts = offsets(lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(lengths), partition_id, np.int32),
                    "offset_in_part": batch_offset + starts[:-1],
                    "n_ids": np.diff(starts),
                    "ids": [
                        token_ids.tobytes() for token_ids in np.split(ids, starts[1:-1])
                    ],
                }
            )
            batch_offset += len(ids)

    schema = "doc_id long, part int, offset_in_part long, n_ids long, ids binary"
    return texts.mapInArrow(tokenize, schema)


def _partition_offsets(tokens: DataFrame) -> DataFrame:
    """Compute each partition's token offset. The global window has only one row per partition."""
    totals = tokens.groupBy("part").agg(F.sum("n_ids").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("part")) - col("total")
    return totals.select("part", preceding_tokens.alias("part_offset"))


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, seq_len: int
) -> DataFrame:
    sequence_id_sql = f"explode(sequence(first div {seq_len}, (first + doc_tokens - 1) div {seq_len}))"
    return (
        docs_with_offsets.withColumn("sequence_id", expr(sequence_id_sql))
        .withColumn("start", expr(f"greatest(sequence_id * {seq_len} - first, 0)"))
        .withColumn("offset", expr(f"(first + start) % {seq_len}"))
        .withColumn("length", expr(f"least(doc_tokens - start, {seq_len} - offset)"))
        .select(
            *("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
            expr(f"substr(ids, start * {ID_BYTES} + 1, length * {ID_BYTES})").alias(
                "token_ids"
            ),
        )
    )
