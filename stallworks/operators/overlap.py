"""Set overlap and similarity joins on membership rows, without collecting any set in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from stallworks.operators.joins import lookup_join
from stallworks.operators.ordered import GroupSum, OrderedGroups, RowNumber
from stallworks.operators.sizes import get_shuffle_partitions
from stallworks.scratch import materialize

ROWS_PER_TILE = 1024
MAX_TILES = 256

# Floating-point tolerance, so a product such as 3 * (2 / 3) cannot exceed its exact integer value.
_EPSILON = 1e-9


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Inner join candidates, salting the join key to spread hot keys across tasks.

    Both sides must have the per-key row count in `count_col`, which sets the number of tiles (salt
    buckets). Right rows are hashed to one tile; left rows are replicated to all tiles of their key.
    """
    num_tiles = least(ceil(col(count_col) / ROWS_PER_TILE), lit(MAX_TILES)).cast("int")
    replicated = left.withColumn("_tile", explode(sequence(lit(0), num_tiles - 1)))
    salted = right.withColumn("_tile", pmod(F.hash(*right.columns), num_tiles)).drop(
        count_col
    )
    # The cost is driven by output size, so AQE must not coalesce partitions with small inputs.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    on = [join_key, "_tile"]
    return (
        replicated.repartition(num_partitions, *on)
        .join(salted.repartition(num_partitions, *on), on)
        .drop("_tile")
    )


def count_shared_elements(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add each pair's intersection size as `shared`, dropping pairs with no overlap.

    `pairs` has the columns `a`, `b`, `size_a` and `size_b`; `members` has `owner` and `element`.
    Only the smaller set of each pair is expanded, so a very large set adds no extra cost.
    """
    a_is_smaller = col("size_a") <= col("size_b")
    smaller = when(a_is_smaller, col("a")).otherwise(col("b"))
    larger = when(a_is_smaller, col("b")).otherwise(col("a"))
    members = members.select("owner", "element")
    return (
        pairs.withColumn("owner", smaller)
        .join(members, "owner")
        .withColumn("owner", larger)
        .join(members, ["owner", "element"], "left_semi")
        .groupBy(*pairs.columns)
        .agg(count("*").alias("shared"))
    )


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all set pairs `a` < `b` whose exact Jaccard `similarity` is at least `threshold`.

    `memberships` has two columns: set ID and element. Uses prefix filtering: with elements sorted
    by ascending frequency, two sets can qualify only if their prefixes overlap (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Frequent elements outside the
    prefixes generate no candidates and are counted only during candidate verification.
    """
    members = memberships.toDF("owner", "element").dropna().distinct()
    frequencies = members.groupBy("element").agg(count("*").alias("owners"))
    ranked = materialize(
        OrderedGroups.of(
            lookup_join(members, frequencies, "element"),
            ["owner"],
            ["owners", "element"],
        )
        .annotate(position=RowNumber(), size=GroupSum(lit(1)))
        .rows()
        .where(col("size") >= min_size)
    )

    def select_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        """Select elements ranked early enough to start an overlap of `min_overlap_ratio`."""
        remaining = (col("size") - col("position") + 1).alias("remaining")
        return ranked.where(
            (remaining >= min_overlap_ratio * col("size") - _EPSILON)
            & (col("owners") > 1)
        ).select("element", "owners", struct("size", "owner", remaining).alias(side))

    def get_pair_field(field: str, from_lower_id: bool) -> Column:
        small_has_lower_id = small["owner"] < large["owner"]
        return when(small_has_lower_id == from_lower_id, small[field]).otherwise(
            large[field]
        )

    small, large = col("small"), col("large")
    overlap_factor = threshold / (1 + threshold)
    min_overlap = overlap_factor * (small["size"] + large["size"]) - _EPSILON
    prefixes = select_prefix("small", 2 * overlap_factor), select_prefix(
        "large", threshold
    )
    candidates = (
        tiled_join(*prefixes, "element", "owners")
        .where(
            (small < large)
            & (least(small["remaining"], large["remaining"]) >= min_overlap)
        )
        .select(
            get_pair_field("owner", True).alias("a"),
            get_pair_field("owner", False).alias("b"),
            get_pair_field("size", True).alias("size_a"),
            get_pair_field("size", False).alias("size_b"),
        )
        .distinct()
    )
    return (
        count_shared_elements(candidates, ranked)
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS similarity"
        )
        .where(col("similarity") >= threshold)
    )
