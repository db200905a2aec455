"""Iterative graph algorithms built on joins and aggregations, checkpointed to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from stallworks.operators.joins import lookup_join
from stallworks.scratch import RollingCheckpoint, materialize

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its component's minimum node (`component`), omitting that minimum.

    `edges` has two columns. The large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turn every component into a star in a number of
    iterations that is logarithmic in its size, and never increase the edge count.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    checkpoint = RollingCheckpoint(oriented_edges.where("high != low"))
    checkpoint.advance(lambda edges: edges.withColumn("moved", lit(True)))
    while not checkpoint.rows.where("moved").isEmpty():
        checkpoint.advance(lambda edges: _small_star(_large_star(edges)))
    return checkpoint.rows.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _min_neighbours(edges), "high")
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def basket_pagerank(
    members: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank `score` per `item`, weighting edges by the number of shared baskets.

    `members` has `basket`, `item` and the basket's `size`. Edges are never enumerated: an item
    contributes to each of its baskets and receives their totals minus its own contributions. Each
    iteration is therefore linear in the number of members rather than the number of pairs.
    """
    members = members.where("size > 1")
    # Numeric surrogate keys are several times cheaper to shuffle and sort than the original IDs.
    surrogate_key = monotonically_increasing_id()
    baskets = materialize(
        members.select("basket").distinct().withColumn("pool", surrogate_key)
    )
    items = materialize(
        members.groupBy("item")
        .agg(count("*").alias("baskets"), (1 / F.sum(col("size") - 1)).alias("pays"))
        .withColumn("node", surrogate_key)
    )
    # Each item also gets a synthetic, negatively weighted `pool` that cancels its own contributions.
    bipartite_edges = materialize(
        members.join(items, "item")
        .join(baskets, "basket")
        .selectExpr("node", "pool", "pays", "1L AS gets")
        .union(items.selectExpr("node", "-1 - node", "pays", "-baskets"))
    )
    uniform_score = 1 / max(items.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("total") * col("gets")
    )
    scores = items.select("node", lit(uniform_score).alias("score"))
    checkpoint = RollingCheckpoint(scores)
    for iteration in range(1, iterations + 1):
        pool_totals = (
            lookup_join(bipartite_edges, scores, "node", "inner")
            .groupBy("pool")
            .agg(F.sum(col("score") * col("pays")).alias("total"))
        )
        contributions = lookup_join(bipartite_edges, pool_totals, "pool", "inner")
        scores = contributions.groupBy("node").agg(new_score.alias("score"))
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = checkpoint.advance(lambda _: scores)
    return scores.join(items, "node").select("item", "score")
