"""Skew-tolerant window functions that support groups too large for a single task.

Regular groups use a standard window, which sends each group to one task. Large groups are first
range-partitioned by the sort order into slices of similar size. The window is evaluated within
each slice, and only per-slice aggregates are exchanged between slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from stallworks.operators.sizes import (
    estimate_input_rows,
    is_small,
    find_large_groups,
    estimate_num_partitions,
)
from stallworks.scratch import materialize

_GROUP, _SLICE = "_group", "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class Measure(ABC):
    """A window function over `value` that can be computed from per-slice partial results."""

    def __init__(self, value: Column | str) -> None:
        self.value = value

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function over a window partition that fits in one task."""

    @abstractmethod
    def carry(self, carry_window: WindowSpec, sort_key: Column) -> Column:
        """Compute the value carried into each slice, using a window over per-slice aggregates."""

    @abstractmethod
    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        """Combine one slice's rows with its `carry` to get the result over the full group."""


class RunningSum(Measure):
    """Cumulative sum up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(_FIRST, 0))

    def carry(self, carry_window: WindowSpec, sort_key: Column) -> Column:
        return F.sum(F.sum(self.value)).over(carry_window.rowsBetween(_FIRST, -1))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return coalesce(self.over(window) + zeroifnull(carry), carry)


class RowNumber(RunningSum):
    """1-based row number within the group."""

    def __init__(self) -> None:
        super().__init__(lit(1))


class RunningMax(Measure):
    """Cumulative maximum up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(window.rowsBetween(_FIRST, 0))

    def carry(self, carry_window: WindowSpec, sort_key: Column) -> Column:
        return F.max(F.max(self.value)).over(carry_window.rowsBetween(_FIRST, -1))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return greatest(self.over(window), carry)


class GroupSum(Measure):
    """Sum over all rows in the group."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(_FIRST, _LAST))

    def carry(self, carry_window: WindowSpec, sort_key: Column) -> Column:
        return F.sum(F.sum(self.value)).over(carry_window.rowsBetween(_FIRST, _LAST))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return carry


class Lag(Measure):
    """Value from the previous row, or null for the first row of a group."""

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def carry(self, carry_window: WindowSpec, sort_key: Column) -> Column:
        return lag(max_by(self.value, sort_key)).over(carry_window)

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return when(lag(lit(True)).over(window), self.over(window)).otherwise(carry)


class Lead(Measure):
    """Value from the next row, or null for the last row of a group."""

    def over(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def carry(self, carry_window: WindowSpec, sort_key: Column) -> Column:
        return lead(min_by(self.value, sort_key)).over(carry_window)

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return when(lead(lit(True)).over(window), self.over(window)).otherwise(carry)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order_by`, ascending with nulls first.

    `whole` holds the regular groups and `sliced` the range-partitioned large groups; either may be
    None. Ties on `order_by` land in the same slice, so pre-aggregate them if there can be many.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        is_stored: bool = False,
    ) -> OrderedGroups:
        """Detect and range-partition the large groups in `df`. Empty `keys` means one large group.

        Set `is_stored` when `df` is read directly from a table to skip materializing it.
        """
        if not keys:
            sliced = _slice(
                df.withColumn(_GROUP, lit(0)), order_by, estimate_input_rows(df)
            )
            return cls(keys, order_by, sliced=sliced)
        if is_small(df):
            return cls(keys, order_by, whole=df)

        df = df if is_stored else materialize(df)
        key = struct(*keys)
        group_cols = key.alias("_key"), monotonically_increasing_id().alias(_GROUP)
        hot_keys = materialize(
            find_large_groups(df, keys).select(*group_cols, "estimated_rows")
        )
        if hot_keys.isEmpty():
            return cls(keys, order_by, whole=df)
        (estimated_rows,) = hot_keys.agg(F.sum("estimated_rows")).first()
        hot_keys = hot_keys.drop("estimated_rows")
        is_hot_key = key == col("_key")
        sliced = _slice(
            df.join(hot_keys, is_hot_key).drop("_key"), order_by, estimated_rows
        )
        return cls(keys, order_by, df.join(hot_keys, is_hot_key, "left_anti"), sliced)

    def annotate(self, **measures: Measure) -> OrderedGroups:
        """Add one column per measure."""
        whole, sliced = self.whole, self.sliced
        if whole is not None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order_by)
            whole = whole.withColumns(
                {name: m.over(window) for name, m in measures.items()}
            )
        if sliced is not None:
            sliced = self._annotate_slices(measures)
        return replace(self, whole=whole, sliced=sliced)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. The result can be annotated again without another shuffle."""
        whole, sliced = (
            None if df is None else df.where(condition)
            for df in (self.whole, self.sliced)
        )
        return replace(self, whole=whole, sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop(_GROUP, _SLICE)
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def _annotate_slices(self, measures: Mapping[str, Measure]) -> DataFrame:
        carry_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        window = Window.partitionBy(_GROUP, _SLICE).orderBy(*self.order_by)
        sort_key = struct(*self.order_by)
        carry = struct(
            *(
                m.carry(carry_window, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        carry_df = self.sliced.groupBy(_GROUP, _SLICE).agg(carry.alias("_carry"))
        cols = {
            name: m.over_slice(window, col("_carry")[name])
            for name, m in measures.items()
        }
        return (
            self.sliced.join(carry_df, [_GROUP, _SLICE])
            .withColumns(cols)
            .drop("_carry")
        )


def _slice(df: DataFrame, order_by: Sequence[str], estimated_rows: float) -> DataFrame:
    # Spark collects about 300 sample rows per range partition, so request only as many as needed.
    num_partitions = estimate_num_partitions(df.sparkSession, estimated_rows)
    partitioned = df.repartitionByRange(num_partitions, _GROUP, *order_by)
    # Range boundaries are sampled, so materialize the result to keep slice assignments stable.
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
