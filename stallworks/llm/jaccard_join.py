"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and hash-partition them into chunks.
2. Compute each shingle's document frequency. Chunks and counting partitions (`counter`) exchange
   packed arrays instead of one row per shingle.
3. Prune texts with too many unique shingles to reach the similarity threshold. Index the rest by
   their prefix signatures: rare shingles individually, frequent ones in combinations.
4. Verify texts that share a signature against their full sets; see `jaccard_links`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from stallworks.llm.frames import nest_rows, join_summary, text_or_empty, unnest_rows
from stallworks.llm.jaccard_links import verified_links
from stallworks.llm.shingles import min_overlap, prefix_signatures, shingle_sets
from stallworks.llm.words import offsets, run_sums
from stallworks.operators.graph import connected_components
from stallworks.operators.joins import lookup_join
from stallworks.scratch import materialize, materialize_and_clean_up

# Target bytes of input text per shingling task and per counting task.
CHUNK_BYTES = 3 << 20
COUNTER_BYTES = 8 << 20

_KEY, _COUNT = np.dtype("<u4"), np.dtype("<u2")
_PACKED_SCHEMA = "chunk int, counter int, keys binary, counts binary"


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Returns, for each row, `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected
    component) and `n_links`, the number of other rows directly linked to it. There are no false
    negatives. Shingles are compared by 64-bit hashes and texts by 128-bit hashes.

    A text with fewer than `shingle_words` words forms a single shingle. Null texts and texts
    without words have no links. Long texts are not truncated. Duplicate rows are linked to each
    other. A row with a null id is linked normally, but non-null ids take precedence as the
    component id; rows that share an id are still compared by their own texts. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    rows = _with_fingerprints(docs, id_column, text_column)
    groups = _text_groups(rows, shingle_words, percent, count_links=True)
    return rows.join(groups, "fingerprint").select(
        "doc_id",
        "n_shingles",
        expr("if(n_shingles > 0, component_id, doc_id) AS component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per `similar_documents` component: the one with the minimum id, unchanged."""
    rows = _with_fingerprints(docs, id_column, text_column)
    linked = _text_groups(rows, shingle_words, percent, count_links=False).where(
        "n_links > 0"
    )
    is_first = expr("is_first AND doc_id <=> component_id")
    # Only rows that share both a retained id and its text need a shuffle to break the tie.
    duplicates = rows.groupBy("fingerprint", "doc_id").count().where("count > 1")
    duplicates = materialize(duplicates.join(linked, "fingerprint").where(is_first))
    dedup_flags = linked.select("fingerprint", "is_first", "component_id")
    dedup_flags = dedup_flags.join(
        duplicates.select("fingerprint", "count"), "fingerprint", "left"
    )
    flagged = join_summary(rows, dedup_flags, "fingerprint", "left")
    deduplicated = flagged.where(isnull("is_first") | (is_first & isnull("count")))
    if not duplicates.isEmpty():
        tied_rows = flagged.where(is_first & isnotnull("count"))
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["fingerprint"]))
    return unnest_rows(deduplicated)


def _with_fingerprints(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(text_column)
    fingerprint = unhex(substring(sha2(text, 256), 1, 32))
    return nest_rows(
        docs, fingerprint=fingerprint, doc_id=col(id_column).cast("long"), text=text
    )


def _text_groups(
    rows: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> DataFrame:
    """Return one row per distinct text; `is_first` marks the minimum id in each component."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")

    def build_groups() -> DataFrame:
        signatures = _compute_text_signatures(rows.drop("row"), shingle_words, percent)
        texts = materialize(
            signatures.withColumn("node", monotonically_increasing_id())
        )
        links = materialize(verified_links(texts, percent, count_links))
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        nodes = materialize(
            texts.select("node", "fingerprint", "first_id", "copies", "size")
            .join(link_counts, "node", "left")
            .join(connected_components(links.select("node", "other")), "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        sort_key = struct(isnull("first_id"), "first_id", "fingerprint")
        representatives = (
            nodes.where("partners > 0")
            .groupBy("component")
            .agg(F.min(sort_key).alias("first"))
        )
        return lookup_join(nodes, representatives, "component").selectExpr(
            "fingerprint",
            "size AS n_shingles",
            "coalesce(first.first_id, first_id) AS component_id",
            "if(size > 0, copies - 1 + coalesce(partners, 0), 0) AS n_links",
            "coalesce(first.fingerprint = fingerprint, true) AS is_first",
        )

    return materialize_and_clean_up(rows.sparkSession, build_groups)


def _compute_text_signatures(
    rows: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each distinct text with its `size`, plus its signatures if it could match another."""
    text_bytes = (
        rows.agg(F.sum(octet_length("text") + lit(64).cast("long"))).first()[0] or 1
    )
    n_chunks = math.ceil(text_bytes / CHUNK_BYTES)
    n_counters = math.ceil(text_bytes / COUNTER_BYTES)

    def count_chunk_shingles(chunk: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(chunk["text"].combine_chunks(), shingle_words)
        keys, counts = np.unique(
            _counting_keys(shingles, n_counters), return_counts=True
        )
        counter_ids, lengths = np.unique(keys >> 32, return_counts=True)
        return _pack(
            np.full(len(counter_ids), chunk["chunk"][0].as_py()),
            counter_ids,
            keys,
            counts,
            lengths,
        )

    def compute_chunk_signatures(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, sizes = shingle_sets(chunk["text"].combine_chunks(), shingle_words)
        keys, counts, lengths = _unpack(global_counts)
        shared_keys = (
            np.repeat(
                global_counts["counter"].to_numpy().astype(np.uint64) << 32, lengths
            )
            | keys
        )
        indices = pc.index_in(
            _counting_keys(shingles, n_counters), pa.array(shared_keys)
        ).fill_null(-1)
        frequency = np.append(counts, 1)[indices.to_numpy()]
        columns = {name: chunk[name] for name in ("fingerprint", "first_id", "copies")}
        return pa.table(
            columns | _compute_set_signatures(shingles, sizes, frequency, percent)
        )

    texts = _distinct_texts(rows, n_chunks)
    partial_counts = texts.groupBy("chunk").applyInArrow(
        count_chunk_shingles, _PACKED_SCHEMA
    )
    global_counts = partial_counts.groupBy("counter").applyInArrow(
        _count_shingles, _PACKED_SCHEMA
    )
    return (
        texts.groupBy("chunk")
        .cogroup(global_counts.groupBy("chunk"))
        .applyInArrow(
            compute_chunk_signatures,
            "fingerprint binary, first_id long, copies long, size long, typical double, "
            "shared array<long>, signatures map<long, long>",
        )
    )


def _distinct_texts(rows: DataFrame, n_chunks: int) -> DataFrame:
    """Deduplicate texts and assign each a `chunk`, pre-aggregating batches before the shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_order = pc.sort_indices(batch["doc_id"]).to_numpy()
            codes = (
                batch["fingerprint"].dictionary_encode().indices.to_numpy()[id_order]
            )
            _, first_indices, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            yield batch.take(id_order[first_indices]).append_column(
                "copies", pa.array(counts)
            )

    return (
        rows.mapInArrow(
            deduplicate, "fingerprint binary, doc_id long, text string, copies long"
        )
        .withColumn("chunk", pmod(xxhash64("fingerprint"), n_chunks).cast("int"))
        .repartition("chunk")
        .groupBy("chunk", "fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.sum("copies").alias("copies"),
            first("text").alias("text"),
        )
    )


def _counting_keys(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    """Build keys from each shingle's counting partition (high bits) and its low 32 hash bits.

    Shingles with colliding keys are counted together. This slightly overestimates their frequency,
    but consistently across all texts, so no link is missed.
    """
    return ((shingles >> 32) % n_counters << 32) | (shingles & 0xFFFFFFFF)


def _count_shingles(listed: pa.Table) -> pa.Table:
    """Return the document frequencies of each chunk's shingles, omitting those in only one text."""
    keys, counts, lengths = _unpack(listed)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    lengths = run_sums(is_shared, lengths)
    chunk_ids = listed["chunk"].to_numpy()
    counter_ids = listed["counter"].to_numpy()
    return _pack(
        chunk_ids, counter_ids, keys[is_shared], totals[is_shared], lengths
    ).filter(lengths > 0)


def _pack(
    chunk_ids: np.ndarray,
    counter_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    """Serialize keys and counts into one row per (chunk, counter) pair."""

    def to_binary_array(values: np.ndarray) -> pa.Array:
        byte_offsets = (offsets(lengths) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)

    return pa.table(
        {
            "chunk": chunk_ids.astype(np.int32),
            "counter": counter_ids.astype(np.int32),
            "keys": to_binary_array(keys.astype(_KEY)),
            "counts": to_binary_array(
                np.minimum(counts, np.iinfo(_COUNT).max).astype(_COUNT)
            ),
        }
    )


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(packed["keys"].to_pylist()), _KEY)
    counts = np.frombuffer(b"".join(packed["counts"].to_pylist()), _COUNT)
    return keys, counts, pc.binary_length(packed["keys"]).to_numpy() // _KEY.itemsize


def _compute_set_signatures(
    shingles: np.ndarray, sizes: np.ndarray, frequency: np.ndarray, percent: int
) -> dict[str, np.ndarray | pa.Array]:
    n_unshared = run_sums(frequency == 1, sizes)
    bounds = offsets(sizes)
    shared = [[]] * len(sizes)
    signatures = [{}] * len(sizes)
    for i in np.flatnonzero(
        (sizes > 0) & (n_unshared <= sizes - min_overlap(sizes, percent))
    ):
        indices = bounds[i] + np.flatnonzero(frequency[bounds[i] : bounds[i + 1]] > 1)
        shared[i], size = shingles[indices].view(np.int64), int(sizes[i])
        signatures[i] = prefix_signatures(
            shingles[indices], frequency[indices], size, percent
        )
    return {
        "size": sizes,
        "typical": run_sums(np.log(frequency, dtype=np.float32), sizes)
        / np.maximum(sizes, 1),
        "shared": pa.array(shared, pa.list_(pa.int64())),
        "signatures": pa.array(signatures, pa.map_(pa.int64(), pa.int64())),
    }
