"""K-d tree sharding that clusters rows with similar metadata into shards of equal byte size.

Uses only native Spark expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from stallworks.llm.frames import nest_rows, unnest_rows
from stallworks.scratch import materialize

# A row's sort key on a dimension is its coordinate, followed by bits of its id hash to break ties.
COORDINATE_BITS = 26
TIE_BITS = 36

# Histogram bins per pass of the weighted median search, divided among the nodes of a level.
BINS_PER_PASS = 8192
MIN_BINS_PER_NODE = 16

# To save passes, a split may miss the weighted median by this fraction of one shard's bytes.
CUT_TOLERANCE = 1e-4

# Slots are numbered within stripes of about this size, so no task processes an entire shard.
STRIPE_BYTES = 1 << 20
MAX_STRIPES_PER_SHARD = 1 << 16


@dataclass(frozen=True)
class Dimension:
    """A metadata column. Numeric values are min-max scaled over `span`; others are hashed."""

    column: str
    span: tuple[float, float] | None = None

    def coordinate(self, value: Column) -> Column:
        """Map a value to a `COORDINATE_BITS`-bit integer. Numeric nulls map to the minimum."""
        if self.span is None:
            return shiftrightunsigned(xxhash64(value), 64 - COORDINATE_BITS)
        low, high = self.span
        scaled = (coalesce(value.cast("double"), lit(low)) - low) / (
            (high - low) or 1.0
        )
        clamped = greatest(least(scaled, lit(1.0)), lit(0.0))
        return floor(clamped * (2**COORDINATE_BITS - 1))


@dataclass(frozen=True)
class ShardTree:
    """A fitted k-d tree that assigns rows to shards, including rows not seen during fitting.

    The root is node 0, and node `n` has children `2n + 1` and `2n + 2`. Node `n` splits on
    dimension `axes[n]`, and `cuts[n]` is the largest key routed to its left child.
    """

    dimensions: list[Dimension]
    axes: list[int]
    cuts: list[int]
    shard_of_leaf: list[int]
    shard_bytes: float
    id_column: str

    @property
    def shard(self) -> Column:
        """An expression for a row's shard id. Requires no join or shuffle."""
        coordinates = array(
            *(dim.coordinate(col(dim.column)) for dim in self.dimensions)
        )
        node = _route_to_node(
            coordinates, _tie_breaker(self.id_column), self.axes, self.cuts
        )
        return _array_literal(self.shard_of_leaf)[node - len(self.cuts)].cast("int")


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of `text` (0 for null), plus one for the record terminator."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def fit_shard_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    size: Column | None = None,
    id_column: str = "doc_id",
) -> ShardTree:
    """Fit a k-d tree that yields a fixed number of `shards`, or shards of about `target_bytes`.

    Each node splits on the dimension with the highest size-weighted variance relative to the full
    dataset. The split point is the median weighted by `size`, which defaults to the `stored_size`
    of `text`. A node with an odd shard count is split proportionally. All nodes of a level are
    split together by iteratively refining histograms, so the input rows are never shuffled.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("name at least one dimension")
    size = stored_size(col("text")) if size is None else zeroifnull(size).cast("long")
    values = struct(*dimensions).alias("values")
    metadata = materialize(
        docs.select(values, _tie_breaker(id_column).alias("tie"), size.alias("size"))
    )
    fitted_dims, total_size = _compute_spans_and_size(metadata)
    coordinates = array(
        *(dim.coordinate(col("values")[dim.column]) for dim in fitted_dims)
    )
    points = metadata.select(coordinates.alias("coordinates"), "tie", "size")

    shards = shards or max(1, math.ceil(total_size / target_bytes))
    # `level` maps each node at the current depth to the number of shards allocated to it.
    level, axes, cuts, root_stats = {0: shards}, [], [], None
    while max(level.values()) > 1:
        routed = points.withColumn(
            "node", _route_to_node(col("coordinates"), col("tie"), axes, cuts)
        )
        node_stats = _compute_node_stats(routed, len(fitted_dims))
        root_stats = root_stats or node_stats.get(0)
        axes += [
            _max_variance_axis(node_stats[n], root_stats) if n in node_stats else 0
            for n in level
        ]
        searches = {
            n: _SplitSearch(
                stats.lows[axes[n]],
                stats.highs[axes[n]],
                stats.size * (shard_count // 2) / shard_count,
            )
            for n, stats in node_stats.items()
            if (shard_count := level[n]) > 1
        }
        medians = _weighted_medians(
            routed, axes, searches, CUT_TOLERANCE * total_size / shards
        )
        # An unsplit node passes all its rows, and its single shard, to its right child.
        cuts += [medians.get(n, -1) for n in level]
        level = {
            2 * n + 1 + side: (level[n] + side) // 2 for n in level for side in (0, 1)
        }

    shard_ids = iter(range(shards))
    shard_of_leaf = [
        next(shard_ids) if shard_count else -1 for shard_count in level.values()
    ]
    return ShardTree(
        fitted_dims, axes, cuts, shard_of_leaf, total_size / shards, id_column
    )


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based position in the shard ordered by id hash.

    Null dimension values are treated as regular values, and null text has the same size as empty
    text. Ties on a dimension are broken by id, so a skewed source or heavily duplicated text is
    split across shards. Rows with identical metadata and id, including nulls, share a shard but
    get distinct slots. Documents are never split, so one larger than a shard leaves other shards
    undersized or empty. Existing `shard` and `slot` columns are overwritten. Empty input returns
    an empty result.
    """
    num_stripes = min(
        max(1, math.ceil(tree.shard_bytes / STRIPE_BYTES)), MAX_STRIPES_PER_SHARD
    )
    tie = _tie_breaker(tree.id_column)
    stripe = shiftright(tie * num_stripes, TIE_BITS)
    rows = nest_rows(docs, shard=tree.shard, stripe=stripe, tie=tie)
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe")) - col(
        "count"
    )
    stripe_offsets = (
        rows.groupBy("shard", "stripe")
        .count()
        .withColumn("start", offset)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("tie")
    )
    numbered = rows.withColumn("number", row_number).join(
        stripe_offsets, ["shard", "stripe"]
    )
    return unnest_rows(
        numbered.withColumn("slot", expr("start + number - 1")), "shard", "slot"
    )


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write Parquet partitioned by shard to a new `path`, splitting large shards across tasks."""
    sharded = docs.withColumn("shard", tree.shard).hint("rebalance", "shard")
    sharded.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _SplitSearch:
    """A key range [`low`, `high`] to search for the split that sends `wanted` of its bytes left."""

    low: int
    high: int
    wanted: float


def _compute_spans_and_size(metadata: DataFrame) -> tuple[list[Dimension], int]:
    """Return the dimensions, with finite min/max bounds for numeric ones, and the total size."""
    fields = metadata.schema["values"].dataType.fields
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]

    def compute_span(name: str) -> Column:
        value = col("values")[name].cast("double")
        finite = when(F.abs(value) < math.inf, value)
        return array(zeroifnull(F.min(finite)), zeroifnull(F.max(finite)))

    total_size, *bounds = metadata.agg(
        zeroifnull(F.sum("size")), *map(compute_span, numeric_columns)
    ).first()
    spans = dict(zip(numeric_columns, map(tuple, bounds)))
    return [
        Dimension(field.name, spans.get(field.name)) for field in fields
    ], total_size


def _compute_node_stats(points: DataFrame, num_dimensions: int) -> dict[int, Row]:
    """Collect each node's `size` and per-dimension key bounds, weighted sums and sums of squares.

    The sums use exact decimal arithmetic so rounding cannot affect the choice of split dimension.
    """
    values = [col("coordinates")[axis] for axis in range(num_dimensions)]
    keys = [_key(value, col("tie")) for value in values]
    weight = col("size").cast("decimal(13, 0)")
    node_stats = points.groupBy("node").agg(
        F.sum("size").alias("size"),
        array(*map(F.min, keys)).alias("lows"),
        array(*map(F.max, keys)).alias("highs"),
        array(*(F.sum(weight * value) for value in values)).alias("sums"),
        array(*(F.sum(weight * (value * value)) for value in values)).alias("squares"),
    )
    return {row.node: row for row in node_stats.collect()}


def _max_variance_axis(node: Row, whole: Row) -> int:
    def variance(stats: Row, axis: int) -> float:
        return (
            int(stats.squares[axis]) * stats.size - int(stats.sums[axis]) ** 2
        ) / max(stats.size, 1) ** 2

    axes = range(len(node.sums))
    return max(
        axes, key=lambda axis: variance(node, axis) / (variance(whole, axis) or 1.0)
    )


def _weighted_medians(
    points: DataFrame,
    axes: list[int],
    searches: dict[int, _SplitSearch],
    tolerance: float,
) -> dict[int, int]:
    """Find each node's split point, narrowing its search range to one histogram bin per pass."""
    cuts = {}
    while searches:
        next_searches = {}
        for node, bins in _histograms(points, axes, searches).items():
            remaining_bytes = searches[node].wanted
            for bin_stats in bins:
                if remaining_bytes <= bin_stats.size or bin_stats is bins[-1]:
                    break
                remaining_bytes -= bin_stats.size
            if bin_stats.low == bin_stats.high or bin_stats.size <= tolerance:
                cuts[node] = (
                    bin_stats.high
                    if 2 * remaining_bytes >= bin_stats.size
                    else bin_stats.low - 1
                )
            else:
                next_searches[node] = _SplitSearch(
                    bin_stats.low, bin_stats.high, remaining_bytes
                )
        searches = next_searches
    return cuts


def _histograms(
    points: DataFrame, axes: list[int], searches: dict[int, _SplitSearch]
) -> dict[int, list[Row]]:
    num_bins = max(MIN_BINS_PER_NODE, BINS_PER_PASS // len(searches))
    ranges = [searches.get(node, _SplitSearch(0, -1, 0.0)) for node in range(len(axes))]
    node = col("node")
    keyed = points.select(
        "node",
        "size",
        _key(get("coordinates", _array_literal(axes)[node]), col("tie")).alias("key"),
        _array_literal([key_range.low for key_range in ranges])[node].alias("low"),
        _array_literal([key_range.high for key_range in ranges])[node].alias("high"),
    )
    bin_width = f"(high - low) div {num_bins} + 1"
    bin_index = expr(
        f"if(key >= low AND key <= high, (key - low) div ({bin_width}), -1) AS place"
    )
    bin_stats = keyed.groupBy("node", bin_index).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("size"),
    )
    histograms = defaultdict(list)
    for row in sorted(bin_stats.collect()):
        if row.place >= 0:
            histograms[row.node].append(row)
    return histograms


def _route_to_node(
    coordinates: Column, tie: Column, axes: list[int], cuts: list[int]
) -> Column:
    """Return the node a row reaches after traversing all levels split so far."""

    def select_child(node: Column, _: Column) -> Column:
        key = _key(get(coordinates, _array_literal(axes)[node]), tie)
        return 2 * node + when(key > _array_literal(cuts)[node], 2).otherwise(1)

    levels = array_repeat(lit(0), len(cuts).bit_length())
    return aggregate(levels, lit(0), select_child) if cuts else lit(0)


def _key(coordinate: Column, tie: Column) -> Column:
    return shiftleft(coordinate, TIE_BITS) + tie


def _tie_breaker(id_column: str) -> Column:
    return shiftrightunsigned(xxhash64(id_column), 64 - TIE_BITS)


def _array_literal(values: list[int]) -> Column:
    """Build an array literal from a single string, which is faster than one literal per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
