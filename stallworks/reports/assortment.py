"""Market basket analysis and seller assortment similarity."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    size,
    sort_array,
)

from stallworks.jobs import job
from stallworks.models.facts import CATEGORY
from stallworks.models.staging import UNKNOWN_CATEGORY
from stallworks.models.tables import open_tables
from stallworks.operators.baskets import Baskets
from stallworks.operators.graph import basket_pagerank, connected_components
from stallworks.operators.joins import lookup_join, inner_join_dimension
from stallworks.operators.overlap import find_similar_sets
from stallworks.operators.sizes import get_shuffle_partitions
from stallworks.scratch import materialize


def build_product_baskets(items: DataFrame) -> Baskets:
    """Build a basket of distinct products for each order."""
    return Baskets(items.select("order_id", "product_id"))


def compute_pair_lift(baskets: Baskets) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least two orders."""
    pairs = baskets.repeated_pairs().toDF("product_a", "product_b", "pair_orders")
    product_counts = baskets.members.groupBy("item").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            product_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    total_orders = baskets.members.agg(count_distinct("basket")).scalar()
    lift = col("pair_orders") / col("orders_a") * total_orders / col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def find_copurchase_components(baskets: Baskets) -> DataFrame:
    """Assign each product to its connected component in the graph of repeated co-purchases."""
    components = connected_components(baskets.repeat_links()).toDF(
        "product_id", "group_id"
    )
    component_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    products = (
        baskets.members.select(col("item").alias("product_id"))
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("group_id", coalesce("group_id", "product_id"))
    )
    return lookup_join(products, component_sizes, "group_id").selectExpr(
        "product_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def compute_centrality(baskets: Baskets) -> DataFrame:
    """Compute the degree and PageRank of each product in the co-purchase graph."""
    centrality = baskets.neighbour_counts().join(
        basket_pagerank(baskets.members), "item"
    )
    return centrality.toDF("product_id", "neighbour_count", "score")


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 3,
    support_denominator: int = 1000,
) -> DataFrame:
    """Mine frequent itemsets of known categories with FP-growth.

    An itemset must appear in at least `min_orders` orders and have a support of at least
    `1 / support_denominator`.
    """
    categories = products.where(col(CATEGORY) != UNKNOWN_CATEGORY).select(
        "product_id", CATEGORY
    )
    # collect_set is safe for large orders: the translation table bounds the number of categories.
    baskets = materialize(
        inner_join_dimension(items, categories.distinct(), "product_id")
        .groupBy("order_id")
        .agg(collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    total_orders = max(baskets.count(), 1)
    min_count = max(min_orders, math.ceil(total_orders / support_denominator))
    # FP-growth rounds support * total up to a count; subtract 0.5 to get exactly min_count.
    min_support = min((min_count - 0.5) / total_orders, 1.0)
    num_partitions = get_shuffle_partitions(items.sparkSession)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where(col("freq") >= min_count).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / total_orders).alias("support"),
    )


def find_similar_sellers(
    items: DataFrame, min_similarity: float = 0.5, min_products: int = 3
) -> DataFrame:
    """Find all seller pairs whose sets of sold products meet the `min_similarity` threshold."""
    pairs = find_similar_sets(
        items.select("seller_id", "product_id"), min_similarity, min_products
    )
    return pairs.toDF("seller_a", "seller_b", "shared_products", "similarity")


@job
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs for cross-selling."""
    return compute_pair_lift(
        build_product_baskets(open_tables(spark, data_dir)["stg_order_items"])
    )


@job
def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products linked directly or transitively by repeated co-purchases."""
    return find_copurchase_components(
        build_product_baskets(open_tables(spark, data_dir)["stg_order_items"])
    )


@job
def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by centrality in the co-purchase graph to identify sales drivers."""
    return compute_centrality(
        build_product_baskets(open_tables(spark, data_dir)["stg_order_items"])
    )


@job
def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of categories that are frequently bought in the same order."""
    tables = open_tables(spark, data_dir)
    return find_frequent_category_sets(
        tables["stg_order_items"], tables["stg_products"]
    )


@job
def similar_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers with similar assortments, such as close competitors or duplicate accounts."""
    return find_similar_sellers(open_tables(spark, data_dir)["stg_order_items"])
