"""Verify texts that share a signature, without enumerating all pairs in large buckets.

Small signature buckets produce candidate pairs, which are verified by set intersection. Texts in a
large bucket join the cluster (`crowd`) of its leader, the text with the highest mean log shingle
frequency. Near-duplicates therefore end up in a few clusters, however many signatures they share.

Each cluster member is represented by its symmetric difference from the leader. Most differ so
little that they are guaranteed to match each other and need no comparison. Others, such as
filled-in forms, are distant (`is_remote`): so many rare shingles precede their large-bucket
signatures that two of them can only match if they also share a small bucket. Only the rest are
compared with all members, using a tiled matrix product that returns one row per text in each tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from stallworks.llm.frames import join_summary
from stallworks.llm.shingles import RARE_DOC_FREQUENCY, overlap_matrix
from stallworks.operators.joins import lookup_join
from stallworks.scratch import materialize

# Target size limits for a block (one side of a tile).
BLOCK_TEXTS = 768
BLOCK_SHINGLES = 400_000

# Other subgroup ids are node ids, which are never negative, so this sentinel cannot collide.
_REMOTE_SUBGROUP_ID = -1


def verified_links(texts: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Return edges from `node` to `other` in its component, with a document count in `partners`.

    `texts` holds each node's `copies`, `size`, `shared` shingles, mean log shingle frequency
    (`typical`) and `signatures`. Components are always exact. Without `count_links`, `partners`
    only indicates whether a node has any match, which skips more comparisons within clusters.
    """
    sets = texts.where("size(signatures) > 0").select(
        "node", "size", "copies", "shared"
    )
    signature = explode("signatures").alias("signature", "missed")
    # Positional filter: two texts can match only if their margins at their first shared signature
    # sum to at least 0.
    margin = (100 - percent) * col("size") - (100 + percent) * col("missed")
    postings = texts.select("node", "size", "typical", signature).withColumn(
        "room", margin
    )
    buckets = postings.groupBy("signature").agg(
        count("*").alias("texts"),
        F.max("room").alias("most_room"),
        max_by("node", struct("typical", "node")).alias("crowd"),
    )
    candidates = lookup_join(
        postings, buckets.where("texts > 1 AND most_room >= 0"), "signature", "inner"
    )
    candidates = materialize(candidates.where("room + most_room >= 0"))
    is_large_bucket = col("texts") > RARE_DOC_FREQUENCY
    clusters = materialize(_large_buckets_by_node(candidates.where(is_large_bucket)))
    links = _verify_pairs(
        _candidate_pairs(candidates.where(~is_large_bucket), clusters, percent),
        sets,
        percent,
    )
    if clusters.isEmpty():
        return links
    members = materialize(_large_bucket_members(clusters, sets, percent, count_links))
    return links.unionByName(_verify_large_buckets(members, percent))


def _is_similar(overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (col("size") + col("other_size") - overlap)


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "signature" else f"other_{name}" for name in df.columns)
    )


def _large_buckets_by_node(postings: DataFrame) -> DataFrame:
    """Return each node's clusters (`crowds`), largest first, and whether it is distant in all.

    A pair is verified in the first cluster that contains both nodes, unless both are distant.
    """
    members = postings.groupBy("node", "crowd").agg(F.max("room").alias("room"))
    sorted_clusters = sort_array(collect_list(struct(-col("count"), "crowd")))["crowd"]
    with_sizes = lookup_join(members, members.groupBy("crowd").count(), "crowd")
    is_distant = F.max("room") < 0
    return with_sizes.groupBy("node").agg(
        sorted_clusters.alias("crowds"), is_distant.alias("is_remote")
    )


def _candidate_pairs(
    postings: DataFrame, clusters: DataFrame, percent: int
) -> DataFrame:
    """Return small-bucket pairs that could still match, excluding those verified in a cluster."""
    max_overlap = expr("least(size - missed, other_size - other_missed)")
    return (
        postings.join(_with_other_prefix(postings), "signature")
        .where((col("node") < col("other_node")) & _is_similar(max_overlap, percent))
        .select("node", "other_node")
        .distinct()
        .join(_with_other_prefix(clusters), "other_node", "left")
        .join(clusters, "node", "left")
        .where(
            "arrays_overlap(crowds, other_crowds) IS NOT TRUE OR is_remote AND other_is_remote"
        )
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    overlap = size(array_intersect("shared", "other_shared")).cast("long")
    return (
        pairs.join(sets, "node")
        .join(_with_other_prefix(sets), "other_node")
        .where(_is_similar(overlap, percent))
        .selectExpr(
            "stack(2, node, other_node, other_copies, other_node, other_node, copies)"
            " AS (node, other, partners)"
        )
    )


def _large_bucket_members(
    clusters: DataFrame, sets: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Return one row per node and cluster, with its symmetric difference from the leader.

    The overlap of two members is the leader's shingles, minus those either one lacks, plus the
    extra shingles they share. The Jaccard test therefore decomposes into one `slack` per member
    and a term for their common differences (`differs`). Members of the same subgroup (`clan`) need
    no comparison: they share an earlier cluster, are close enough to this cluster's leader, or are
    all distant.
    """
    members = clusters.select("*", posexplode("crowds").alias("place", "other_node"))
    leaders = join_summary(
        _with_other_prefix(sets), members.select("other_node").distinct(), "other_node"
    )
    missing_shingles = array_except("other_shared", "shared")
    leader_size = size("other_shared")
    overlap = (leader_size - size(missing_shingles)).cast("long")
    slack = (100 + percent) * (2 * overlap - leader_size) - 2 * percent * col("size")
    is_near_leader = (
        (slack >= 0) & ~col("is_remote")
        if count_links
        else _is_similar(overlap, percent)
    )
    subgroup = when((col("place") > 0) | is_near_leader, col("crowds")[0])
    return join_summary(
        join_summary(sets, members, "node"), leaders, "other_node"
    ).select(
        col("other_node").alias("crowd"),
        "node",
        "copies",
        "is_remote",
        F.slice("crowds", 1, "place").alias("earlier_crowds"),
        concat(missing_shingles, array_except("shared", "other_shared")).alias(
            "differs"
        ),
        slack.alias("slack"),
        subgroup.when(col("is_remote"), _REMOTE_SUBGROUP_ID).alias("clan"),
    )


def _verify_large_buckets(members: DataFrame, percent: int) -> DataFrame:
    """Compare each cluster's members in tiles, skipping pairs within its largest subgroup."""
    load = greatest(lit(1 / BLOCK_TEXTS), size("differs") / BLOCK_SHINGLES)
    subgroups = members.groupBy("crowd", "clan").agg(
        F.sum(load).alias("load"),
        F.sum("copies").alias("copies"),
        F.min("node").alias("node"),
    )
    largest = F.max(when(isnotnull("clan"), struct("load", "clan", "copies", "node")))
    cluster_stats = subgroups.groupBy("crowd").agg(
        largest.alias("settled"), F.sum("load").alias("load")
    )
    with_block_counts = join_summary(members, cluster_stats, "crowd").selectExpr(
        "*",
        "(clan = settled.clan) IS TRUE AS is_settled",
        "ceil(load - coalesce(settled.load, 0)) AS open_blocks",
        "ceil(coalesce(settled.load, 0)) AS settled_blocks",
    )
    implied_links = with_block_counts.where("is_settled AND clan = crowd").selectExpr(
        "node", "settled.node AS other", "settled.copies - copies AS partners"
    )
    tiles = (
        with_block_counts.where("open_blocks > 0")
        .selectExpr(
            *members.columns,
            "if(is_settled, open_blocks, 0)"
            " + pmod(xxhash64(node), if(is_settled, settled_blocks, open_blocks)) AS block",
            "explode(sequence(0, open_blocks + if(is_settled, 0, settled_blocks) - 1)) AS facing",
        )
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .groupBy("crowd", "low", "high")
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, percent)

    return implied_links.union(
        tiles.applyInArrow(verify, "node long, other long, partners long")
    )


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    nodes, slack, copies = (
        tile[name].to_numpy() for name in ("node", "slack", "copies")
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block_id) for block_id in (low, high)
    )

    def count_overlap(column: str) -> np.ndarray:
        lists = tile[column].combine_chunks()
        return overlap_matrix(lists.take(left), lists.take(right))

    linked = (
        slack[left, None]
        + slack[right]
        + 2 * (100 + percent) * count_overlap("differs")
        >= 0
    )
    is_distant = tile["is_remote"].to_numpy()
    linked &= (count_overlap("earlier_crowds") == 0) & ~(
        is_distant[left, None] & is_distant[right]
    )
    rows, columns = np.nonzero(np.triu(linked, 1) if low == high else linked)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    links = {
        "node": nodes,
        "other": _min_reachable_nodes(nodes, src, dst),
        "partners": link_counts,
    }
    return pa.table(links).filter(link_counts > 0)


def _min_reachable_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id reachable from each node of a tile via `src` to `dst` edges."""
    sorted_nodes, rank = np.unique(nodes, return_inverse=True)
    src = rank[src]
    dst = rank[dst]
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(parent, parent[src], parent[dst])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return sorted_nodes[parent[rank]]
