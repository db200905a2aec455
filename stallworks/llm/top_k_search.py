"""Exact top-k maximum inner product search (MIPS)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from stallworks.llm.ball_tree import MAX_ID, NO_SCORE, ShardSearch
from stallworks.scratch import materialize

# Each round multiplies the cumulative number of shards searched by this factor.
ROUND_GROWTH_FACTOR = 8

_MATCHES_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize a float vector to the integers `floor(scale * x)` so inner products are exact.

    Returns null if the vector contains a null or non-finite value, or if its norm is too large for
    64-bit inner products.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(squared_norm_bound < 2.0**63, transform(scaled, lambda x: floor(x)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    rows_per_shard: int = 8192,
    queries_per_block: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Vectors must contain integers, as produced by `quantize`. Candidates are hash-partitioned into
    shards of about `rows_per_shard` rows, and each task searches one shard's ball tree for one
    block of queries. Shards are searched in rounds of increasing size. After each round, a query's
    current kth score becomes the threshold for later tasks, which prune balls that cannot reach it
    and drop matches below it. The kth match's id is passed along too, so duplicates of a vector
    are not returned by every shard.

    Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id,
    null vector or null element are dropped. Shorter vectors, including empty ones, are zero-padded.
    Neither candidates nor queries are deduplicated. If there are fewer than `k` candidates, all are
    returned. Other columns are ignored, and empty input returns an empty result.
    """
    if min(k, rows_per_shard, queries_per_block) < 1:
        raise ValueError("k, shard_rows and block_queries must be positive")
    candidates, num_shards = _partition_vectors(
        candidates, id_column, vector_column, rows_per_shard
    )
    queries, num_blocks = _partition_vectors(
        queries, id_column, vector_column, queries_per_block
    )
    candidates = candidates.select("id", "vector", col("part").alias("shard"))
    queries = queries.withColumnsRenamed({"row": "query", "part": "block"})

    top_k, shards_searched = None, 0
    while shards_searched < num_shards:
        shard_range = range(
            shards_searched,
            min(num_shards, max(1, shards_searched * ROUND_GROWTH_FACTOR)),
        )
        if top_k is None:
            round_queries = queries.withColumns(
                {"floor": lit(NO_SCORE), "floor_id": lit(MAX_ID)}
            )
        else:
            top_k = materialize(top_k)
            kth_matches = top_k.where(col("rank") == k)
            thresholds = kth_matches.selectExpr(
                "query", "score AS floor", "vec_id AS floor_id"
            )
            round_queries = queries.join(thresholds, "query", "left")
        matches = _search_round(round_queries, candidates, shard_range, num_blocks, k)
        top_k = _select_top_k(
            matches if top_k is None else matches.unionByName(top_k.drop("rank")), k
        )
        shards_searched = shard_range.stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, id_column: str, vector_column: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a `row` id and hash partition `part`, and the partition count."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
        monotonically_increasing_id().alias("row"),
    )
    valid_vectors = materialize(
        vectors.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    )
    num_partitions = max(1, math.ceil(valid_vectors.count() / rows_per_partition))
    return (
        valid_vectors.withColumn(
            "part", pmod(xxhash64("row"), num_partitions).cast("int")
        ),
        num_partitions,
    )


def _search_round(
    queries: DataFrame,
    candidates: DataFrame,
    shard_range: range,
    num_blocks: int,
    k: int,
) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        column_names = "query", "query_id", "vec_id", "score"
        if block.num_rows == 0 or shard.num_rows == 0:
            return pa.table({name: pa.array([], pa.int64()) for name in column_names})
        query_matrix, candidate_matrix = _to_padded_matrices(
            block["vector"], shard["vector"]
        )
        row_ids = block["query"].to_numpy()
        query_ids = block["id"].to_numpy()
        thresholds = block["floor"].fill_null(NO_SCORE).to_numpy()
        top_k = ShardSearch(
            query_ids,
            query_matrix,
            thresholds,
            k,
            block["floor_id"].fill_null(MAX_ID).to_numpy(),
        )
        top_k.search(shard["id"].to_numpy(), candidate_matrix)
        match_idx = np.nonzero(top_k.scores != NO_SCORE)
        columns = (
            row_ids[match_idx[0]],
            query_ids[match_idx[0]],
            top_k.ids[match_idx],
            top_k.scores[match_idx],
        )
        return pa.table(dict(zip(column_names, columns)))

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    replicated_queries = queries.withColumn("shard", explode_range(shard_range))
    round_candidates = candidates.where(
        col("shard").between(shard_range[0], shard_range[-1])
    )
    round_candidates = round_candidates.withColumn(
        "block", explode_range(range(num_blocks))
    )
    cogrouped = replicated_queries.groupBy("shard", "block").cogroup(
        round_candidates.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, _MATCHES_SCHEMA)


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max() for row_lengths in lengths)
    matrices = [
        np.zeros((len(row_lengths), width), np.int64) for row_lengths in lengths
    ]
    for matrix, row_lengths, column in zip(matrices, lengths, columns):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
