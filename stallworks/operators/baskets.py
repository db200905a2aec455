"""Exact item co-occurrence for baskets of any size.

Enumerating pairs is quadratic in basket size, so it is done only for small baskets, where it
yields a few pairs per item. Large baskets are used only to verify candidate pairs that were
generated by other means.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from stallworks.operators.joins import lookup_join
from stallworks.operators.overlap import count_shared_elements, tiled_join
from stallworks.scratch import materialize

SMALL_BASKET_ITEMS = 32


class Baskets:
    """Item sets built from two columns, basket and item. Nulls and duplicates are ignored.

    `members` holds one row per `basket` and `item`, with the basket's `size`.
    """

    def __init__(
        self, memberships: DataFrame, small_size: int = SMALL_BASKET_ITEMS
    ) -> None:
        basket_items = memberships.toDF("basket", "item").dropna().distinct()
        basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
        self.members = materialize(
            lookup_join(basket_items, basket_sizes, "basket", "inner")
        )
        self._small = self.members.where(col("size").between(2, small_size))
        self._large = self.members.where(col("size") > small_size)

    def repeated_pairs(self) -> DataFrame:
        """Return all item pairs `a` < `b` that co-occur at least twice, with a `baskets` count."""
        return self._repeated_pairs(self._profiles)

    def repeat_links(self) -> DataFrame:
        """Return a subset of `repeated_pairs` (`a`, `b`) with the same connected components.

        Items with an identical set of large baskets link to their representative (`leader`) rather
        than to each other, so two huge identical baskets produce a star instead of a clique.
        """
        is_leader = col("item") == col("leader")
        star_edges = self._profiles.where(~is_leader & (col("large_baskets") > 1))
        pairs = self._repeated_pairs(self._profiles.where(is_leader))
        return pairs.select("a", "b").union(star_edges.select("leader", "item"))

    def neighbour_counts(self) -> DataFrame:
        """Count distinct co-occurring items per `item` as `neighbours`, omitting isolated items."""
        small_only_neighbours = (
            self._with_large_baskets(self._small_pairs())
            .where("shared_large = 0")
            .select(explode(array("a", "b")).alias("item"), lit(1).alias("neighbours"))
        )
        # An item co-occurs with everything in its largest basket, whose size is known. Search only
        # its other large baskets, and only for leaders, weighted by group size (`followers`).
        leaders = self._large.join(self._profiles.where("item = leader"), "item")
        other_baskets = leaders.where("basket != largest.basket").selectExpr(
            "basket", "size", "leader", "largest.basket AS largest"
        )
        candidates = leaders.select("basket", "size", "item", "followers")
        counts_outside_largest = (
            tiled_join(other_baskets, candidates, "basket", "size")
            .selectExpr("leader", "largest AS basket", "item", "followers")
            .distinct()
            .join(self._large, ["basket", "item"], "left_anti")
            .groupBy("leader")
            .agg(F.sum("followers").alias("beyond"))
        )
        large_basket_neighbours = lookup_join(
            self._profiles, counts_outside_largest, "leader"
        ).selectExpr("item", "largest.size - 1 + coalesce(beyond, 0)")
        return (
            small_only_neighbours.union(large_basket_neighbours)
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """The large-basket count and the `largest` basket of each item in any large basket.

        Items with the same set of large baskets share a 128-bit fingerprint. The minimum item in
        each group is its representative (`leader`), and `followers` is the total group size.
        """
        fingerprint = struct(
            *(bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1))
        )
        items = self._large.groupBy("item").agg(
            count("*").alias("large_baskets"),
            F.max(struct("size", "basket")).alias("largest"),
            fingerprint.alias("fingerprint"),
        )
        leaders = items.groupBy("fingerprint").agg(
            F.min("item").alias("leader"), count("*").alias("followers")
        )
        return materialize(
            items.join(materialize(leaders), "fingerprint").drop("fingerprint")
        )

    def _small_pairs(self) -> DataFrame:
        """Return one row for each item pair in each small basket."""
        subsequent_items = F.slice("items", col("position") + 2, size("items"))
        return (
            self._small.groupBy("basket")
            .agg(sort_array(collect_list("item")).alias("items"))
            .select("items", posexplode("items").alias("position", "a"))
            .select(
                "a", explode(subsequent_items).alias("b"), lit(1).alias("shared_small")
            )
        )

    def _repeated_pairs(self, profiles: DataFrame) -> DataFrame:
        # If two items share two large baskets, the smaller basket is neither item's largest. Each
        # item's largest basket can therefore be pruned, which eliminates baskets with no overlap.
        overlaps = self._large.join(profiles, "item").where("basket != largest.basket")
        join_sides = (
            overlaps.select("basket", "size", col("item").alias(side)) for side in "ab"
        )
        candidates = (
            tiled_join(*join_sides, "basket", "size")
            .where("a < b")
            .select("a", "b", lit(0))
        )
        return (
            self._with_large_baskets(self._small_pairs().union(candidates))
            .selectExpr("a", "b", "shared_small + shared_large AS baskets")
            .where("baskets > 1")
        )

    def _with_large_baskets(self, cooccurrences: DataFrame) -> DataFrame:
        """Sum small-basket co-occurrences per pair and add the count of shared large baskets."""
        pairs = materialize(
            cooccurrences.groupBy("a", "b").agg(
                F.sum("shared_small").alias("shared_small")
            )
        )
        candidates = pairs.select("a", "b")
        for side in "ab":
            basket_counts = self._profiles.select("item", "large_baskets").toDF(
                side, f"size_{side}"
            )
            candidates = candidates.join(basket_counts, side)
        shared_counts = count_shared_elements(
            candidates, self._large.selectExpr("item owner", "basket element")
        )
        return pairs.join(shared_counts, ["a", "b"], "left").select(
            "a", "b", "shared_small", zeroifnull("shared").alias("shared_large")
        )
