"""Item-to-item product recommendations based on consecutive purchases.

The model is a ranked list of products for each anchor. An anchor is either a product, whose list
holds the products bought directly before or after it, or `GLOBAL_ANCHOR`, whose list ranks all
products by popularity. A product's score for a buyer is its maximum over that buyer's anchors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from stallworks.jobs import job
from stallworks.learning.evaluation import TRAINING_END, report_metrics
from stallworks.models.tables import TableProvider, open_tables
from stallworks.operators.joins import (
    has_hot_key,
    lookup_join,
    filter_to_referenced_keys,
    salted_join,
    salted_lookup_join,
)
from stallworks.operators.ordered import Lead, GroupSum, OrderedGroups, RowNumber
from stallworks.reports.buyers import BUYER, get_buyer_orders
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table

GLOBAL_ANCHOR = "everyone"

# Smoothing term added to a product's buyer count, to downweight chance pairs on rare products.
PRIOR_BUYERS = 3

# For buyers with up to this many products, all candidates fit in a single row.
SMALL_BUYER_MAX_PRODUCTS = 32

# Page n of a ranked list ends at rank (n * PAGE_GROWTH) ** 2.
PAGE_GROWTH = 4


def first_purchases(tables: TableProvider) -> DataFrame:
    """Return the earliest purchase time, `bought_at`, for each buyer and product."""
    items = tables["stg_order_items"].select("order_id", "product_id").dropna()
    orders = (
        get_buyer_orders(tables)
        .select("order_id", BUYER, col("order_purchase_timestamp").alias("bought_at"))
        .where(col("bought_at").isNotNull())
    )
    if not (
        has_hot_key(items, "order_id")
        or has_hot_key(tables["stg_orders"], "order_id")
        or has_hot_key(tables["stg_customers"], "customer_id")
    ):
        # With no skewed keys, one shuffle per side serves both the deduplication and the join.
        items = items.repartition("order_id")
        orders = orders.repartition("order_id")
    # Deduplicate both sides first to avoid join fan-out.
    earliest = F.min("bought_at").alias("bought_at")
    purchases = items.distinct().join(
        orders.groupBy("order_id", BUYER).agg(earliest), "order_id"
    )
    return purchases.groupBy(BUYER, "product_id").agg(earliest)


def fit_rankings(purchases: DataFrame) -> DataFrame:
    """Return each `anchor`'s products with their `score`, `rank` and the list's `length`.

    A score is the share of the anchor's buyers who also bought the product. Each purchase is paired
    with its buyer's next one, so even a buyer of millions of products adds one pair per purchase.
    `purchases` is read several times, so it should be materialized.
    """
    timeline = OrderedGroups.of(
        purchases, [BUYER], ["bought_at", "product_id"], is_stored=True
    )
    pair_counts = (
        timeline.annotate(next=Lead("product_id"))
        .rows()
        .where("next IS NOT NULL")
        .selectExpr(
            "stack(2, product_id, next, next, product_id) AS (product_id, neighbour)"
        )
        .groupBy("product_id", "neighbour")
        .count()
    )
    popularity = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    total_buyers = purchases.agg(count_distinct(BUYER)).scalar()
    related = lookup_join(pair_counts, popularity, "product_id").select(
        _product_anchor(), "neighbour", col("count") / (col("buyers") + PRIOR_BUYERS)
    )
    popular = popularity.select(
        lit(GLOBAL_ANCHOR), "product_id", col("buyers") / total_buyers
    )
    scores = related.union(popular).toDF("anchor", "product_id", "score")
    ranked = OrderedGroups.of(
        scores.withColumn("best_first", -scores.score),
        ["anchor"],
        ["best_first", "product_id"],
    ).annotate(rank=RowNumber(), length=GroupSum(lit(1)))
    return ranked.rows().drop("best_first")


def recommend(purchases: DataFrame, rankings: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each buyer's `top_k` unpurchased products, ranked by `choice_no`.

    The result matches a full scan of every list: for a buyer with n products, the first
    n + `top_k` entries of a list are guaranteed to contain its best `top_k` unpurchased ones.
    """
    product_counts = purchases.groupBy(BUYER).agg(count("*").alias("owned"))
    large_buyers = materialize(
        product_counts.where(col("owned") > SMALL_BUYER_MAX_PRODUCTS)
    )
    if large_buyers.isEmpty():
        return _recommend_for_small_buyers(purchases, rankings, top_k)
    small_buyer_recs = _recommend_for_small_buyers(
        lookup_join(purchases, large_buyers, BUYER, "anti"), rankings, top_k
    )
    return small_buyer_recs.unionByName(
        _recommend_for_large_buyers(purchases, large_buyers, rankings, top_k)
    )


def hit_metrics(
    recommended: DataFrame, baseline: DataFrame, holdout_purchases: DataFrame
) -> DataFrame:
    """Count the buyers who later bought a recommended product, for the model and the baseline."""
    predictions = recommended.withColumn("is_baseline", lit(False)).unionByName(
        baseline.withColumn("is_baseline", lit(True))
    )
    return (
        predictions.join(holdout_purchases, [BUYER, "product_id"], "left_semi")
        .select(BUYER, "is_baseline")
        .distinct()
        .selectExpr(
            "count_if(NOT is_baseline) AS hits",
            "count_if(is_baseline) AS baseline_hits",
        )
    )


def _recommend_for_small_buyers(
    purchases: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Recommend products for buyers with at most `SMALL_BUYER_MAX_PRODUCTS` products.

    Each purchase is joined to an array of its anchor's top entries, and each buyer's candidates are
    ranked within one row. The `GLOBAL_ANCHOR` list is shared, so it is added after the last shuffle.
    """
    entries = rankings.where(col("rank") <= SMALL_BUYER_MAX_PRODUCTS + top_k)
    entry = struct((-col("score")).alias("best_first"), "product_id")
    sorted_entries = sort_array(collect_list(entry)).alias("head")
    top_by_anchor = (
        entries.where(col("anchor") != GLOBAL_ANCHOR)
        .groupBy("anchor")
        .agg(sorted_entries)
    )
    popular = entries.where(col("anchor") == GLOBAL_ANCHOR).agg(sorted_entries).scalar()

    anchors = purchases.select(BUYER, "product_id", _product_anchor())
    lookups = anchors.withColumn(
        "depth", count("*").over(Window.partitionBy(BUYER)) + top_k
    )
    buyers = (
        salted_lookup_join(lookups, top_by_anchor, "anchor", keys_from=anchors)
        .select(
            BUYER,
            "product_id",
            F.slice("head", 1, col("depth").cast("int")).alias("head"),
        )
        # Partial aggregation before the shuffle would add a sort without reducing the data.
        .repartition(BUYER)
        .groupBy(BUYER)
        .agg(
            collect_list("product_id").alias("has"), collect_list("head").alias("heads")
        )
        .withColumn("popular", F.slice(popular, 1, size("has") + top_k))
    )
    candidates = sort_array(concat(flatten("heads"), "popular"))["product_id"]
    # array_except also deduplicates, keeping each product's first (highest-scoring) occurrence.
    top_products = F.slice(array_except(candidates, "has"), 1, top_k)
    ranked = buyers.select(BUYER, posexplode(top_products).alias("place", "product_id"))
    return ranked.select(BUYER, (col("place") + 1).alias("choice_no"), "product_id")


def _recommend_for_large_buyers(
    purchases: DataFrame, large_buyers: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Recommend products for `large_buyers`, distributing their candidates across tasks.

    The top entries of a list are enough unless the buyer already owns most of them. Only then is
    the list read to a greater depth.
    """
    owned = materialize(
        lookup_join(purchases, large_buyers, BUYER, "inner").select(
            BUYER, "owned", "product_id"
        )
    )
    anchors = owned.select(BUYER, "owned", _product_anchor())
    anchors = anchors.union(large_buyers.withColumn("anchor", lit(GLOBAL_ANCHOR)))
    max_depth = col("owned") + top_k
    top_rankings = rankings.where(
        col("rank") <= large_buyers.agg(F.max(max_depth)).first()[0]
    )
    rankings = materialize(filter_to_referenced_keys(top_rankings, anchors, "anchor"))
    shallow_lookups = anchors.withColumn("depth", least(max_depth, lit(2 * top_k)))
    deep_lookups = materialize(
        _fetch_ranked_candidates(shallow_lookups.where(col("owned") > top_k), rankings)
        .join(owned.where(col("owned") > top_k), [BUYER, "product_id"], "left_semi")
        .groupBy(*anchors.columns, least(max_depth, "length").alias("depth"))
        .count()
        .where(col("count") > top_k)
    )
    candidates = _fetch_ranked_candidates(
        shallow_lookups.union(deep_lookups.drop("count")), rankings
    )
    score_window = Window.partitionBy(BUYER).orderBy(desc("score"), "product_id")
    return (
        candidates.unionByName(owned, allowMissingColumns=True)
        .groupBy(BUYER, "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .where("NOT is_owned")
        .select(BUYER, row_number().over(score_window).alias("choice_no"), "product_id")
        .where(col("choice_no") <= top_k)
    )


def _fetch_ranked_candidates(lookups: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the anchor's entries up to rank `depth` for each buyer and `anchor`.

    Lists are fetched in pages of increasing size, so a deep lookup becomes a few requests that run
    in separate tasks. Hot pages, such as the first page of `GLOBAL_ANCHOR`, are salted.
    """

    def get_page_number(rank_col: str) -> Column:
        return ceil(sqrt(rank_col) / PAGE_GROWTH)

    def with_page_key(df: DataFrame, page_number: Column) -> DataFrame:
        numbered = df.withColumn("page", page_number)
        return numbered.withColumn("page", concat_ws(":", "page", "anchor"))

    requests = with_page_key(
        lookups, explode(sequence(lit(1), get_page_number("depth")))
    )
    entries = with_page_key(rankings, get_page_number("rank")).drop("anchor")
    return salted_join(requests, entries, "page").where("rank <= depth")


def _product_anchor() -> Column:
    return concat(lit("product:"), "product_id").alias("anchor")


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: dt.datetime = TRAINING_END,
) -> DataFrame:
    """Save five recommendations per buyer and compare their hits with a popularity baseline."""
    folder = f"{resolve_output_folder(spark, output_dir)}/product_recommendations"
    purchases = materialize(first_purchases(open_tables(spark, data_dir)))
    is_training = col("bought_at") < training_end
    training = purchases.where(is_training)
    holdout = purchases.where(~is_training)
    rankings = save_table(fit_rankings(training), f"{folder}/model")

    recommended = save_table(recommend(training, rankings), f"{folder}/predictions")
    # Only returning buyers can produce a hit, so compute the baseline just for them.
    repeat_buyer_history = materialize(
        filter_to_referenced_keys(training, holdout, BUYER)
    )
    baseline = recommend(
        repeat_buyer_history, rankings.where(col("anchor") == GLOBAL_ANCHOR)
    )
    report_metrics(hit_metrics(recommended, baseline, holdout), folder)
    return recommended
