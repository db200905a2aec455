"""Mix data sources to target weights, with a cap on how often a document is repeated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from stallworks.llm.frames import nest_rows, join_summary, unnest_rows
from stallworks.llm.words import word_count
from stallworks.operators.ordered import OrderedGroups, RowNumber
from stallworks.scratch import materialize

# Pre-aggregate by the sampling hash's leading bits so a task sorts only a small part of a source.
DRAW_BUCKET_BITS = 12


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's repeat count, adding `size`, `source_size`, `target` and `copies`.

    The budget is `share` times the total document size, allocated across sources by `weights`
    (a mapping, or a DataFrame of `source` and `weight`). Each source's `target` is capped at
    `max_epochs` times its size, and the excess is redistributed to the other sources by weight.
    `size` defaults to the word count of `text`.

    Each document is included once per full epoch of its source. For the remaining partial epoch,
    documents are sampled in order of a seeded hash of their id while doing so brings the source
    closer to its target. The result is deterministic and within half a document of the target.

    A null source is treated as a regular source. Sources without a positive weight or with total
    size 0 get no copies. Null and empty texts have size 0 and are sampled with their source.
    Documents are never truncated. Within a source, rows that share an id (including null) all
    count toward its size and get the same number of copies. Existing columns with the output
    names are overwritten. Empty input returns an empty DataFrame.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    nested_docs = nest_rows(
        docs,
        key=_source_key(source_column),
        draw=xxhash64(lit(seed), id_column),
        size=zeroifnull(word_count(col("text")) if size is None else size).cast("long"),
    )
    doc_sizes = materialize(nested_docs.drop("row"))
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(_weight_table(docs, weights), "key", "left")
        .fillna(0.0, "weight")
    )
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    targets = (
        water_fill(sources, share, max_epochs)
        .withColumn("epochs", full_epochs)
        .withColumn("rest", expr("target - epochs * source_size"))
    )
    plan = targets.join(_sampling_thresholds(doc_sizes, targets), "key", "left")
    copies = expr("epochs + if(draw <= last_draw, 1, 0)")
    planned_docs = join_summary(nested_docs, plan, "key").withColumn("copies", copies)
    return unnest_rows(planned_docs, "size", "source_size", "target", "copies")


def repeat_documents(
    planned_docs: DataFrame, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Build the mixture by repeating each row `copies` times, with a zero-based `epoch` column.

    A seeded shuffle separates copies of the same document and interleaves the sources.
    """
    epoch = explode(sequence(lit(0), col("copies") - 1))
    repeated = planned_docs.where("copies > 0").withColumn("epoch", epoch)
    # Salt with the input partition id to avoid skew when many rows share a document id.
    shuffle_key = xxhash64(lit(seed), id_column, "epoch")
    shuffled = nest_rows(
        repeated, turn=shuffle_key, split=spark_partition_id()
    ).repartition("turn", "split")
    return unnest_rows(shuffled.sortWithinPartitions("turn"))


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select(col(source_column).cast("string").alias("source")).distinct()
    sources = sources.withColumn("unnamed", isnull("source"))
    ranked = (
        OrderedGroups.of(sources, [], ["unnamed", "source"])
        .annotate(rank=RowNumber())
        .rows()
    )
    weight = lit([float(value) for value in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`, computed from `source_size` and `weight` by water-filling.

    The water level is the allocation per unit of weight. Each iteration clamps the sources that
    would exceed their cap at that level, then raises it by redistributing the remaining budget
    among the others. If every source is clamped, the mixture stays under budget.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_n_clamped = 0.0, None
    while True:
        is_clamped = weight * level >= cap
        n_clamped, remaining_budget, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum("source_size") * share - F.sum(when(is_clamped, cap).otherwise(0.0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, remaining_budget / unclamped_weight)
        prev_n_clamped = n_clamped


def _source_key(column: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col(column).cast("string").alias("source"))


def _weight_table(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    return (
        weights.where("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_key("source").alias("key"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )


def _sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest sampling hash (`draw`) included in each source's partial epoch (`rest`).

    Cumulative sums over the hash buckets locate the bucket where the target is reached, so only
    that bucket's documents need sorting.
    """
    low_bits = 64 - DRAW_BUCKET_BITS
    bucketed = doc_sizes.withColumn("bucket", shiftright("draw", low_bits))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - col("size")
    cutoff_buckets = (
        bucketed.groupBy("key", "bucket")
        .agg(F.sum("size").alias("size"))
        .join(targets, "key")
        .withColumn("wanted", col("rest") - preceding_size)
        .where("wanted > 0 AND wanted <= size")
        .select("key", "bucket", "wanted")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("draw")) - col("size") / 2
    )
    max_sampled_hash = F.max(when(col("middle") <= col("wanted"), col("draw")))
    return (
        join_summary(bucketed, cutoff_buckets, ["key", "bucket"])
        .groupBy("key", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", midpoint)
        .groupBy("key")
        .agg(
            coalesce(max_sampled_hash, try_subtract(F.min("draw"), lit(1))).alias(
                "last_draw"
            )
        )
    )
