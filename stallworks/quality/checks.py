"""Data quality check types and a runner that evaluates them in a single Spark query."""

from __future__ import annotations

import functools
import operator
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, stack

from stallworks.models.tables import TableProvider
from stallworks.operators.counts import union_all
from stallworks.operators.joins import lookup_join

TEST_KEY = ("model", "column_name", "test_name")


class CountSpec(NamedTuple):
    """A count needed by a check: rows of `model` matching `condition`, grouped by `value`."""

    model: str
    condition: Column
    value: str = "NULL"
    is_parent: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of a model. It passes if it finds no failures."""

    model: str
    column: str

    # SQL expression for a single value's failure count, in terms of `own_rows` and `parent_rows`.
    failures_per_value: ClassVar[str]

    @property
    @abstractmethod
    def test_name(self) -> str:
        """The name of this check in the report."""

    @abstractmethod
    def failures(self, tables: TableProvider) -> DataFrame:
        """Return one row per failure, for debugging a failed check."""

    def tallies(self) -> list[CountSpec]:
        """Return the count specs needed to compute the number of failures."""
        return [CountSpec(self.model, self._can_fail(), self.column)]

    def _can_fail(self) -> Column:
        return col(self.column).isNotNull()

    def _value_counts(self, tables: TableProvider) -> DataFrame:
        df = tables[self.model].where(self._can_fail())
        return df.groupBy(self.column).agg(F.count("*").alias("row_count"))


@dataclass(frozen=True)
class Unique(Check):
    """Fails once for each non-null value that appears in more than one row."""

    test_name = "unique"
    failures_per_value = "int(own_rows > 1)"

    def failures(self, tables: TableProvider) -> DataFrame:
        return self._value_counts(tables).where(col("row_count") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once for each distinct non-null value that is not in `values`."""

    values: tuple[str | int, ...]
    test_name = "accepted_values"
    failures_per_value = "int(own_rows > 0)"

    def failures(self, tables: TableProvider) -> DataFrame:
        return self._value_counts(tables)

    def _can_fail(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(Check):
    """Fails for each row whose non-null foreign key is missing from the `parent` model.

    `parent_column` is required only when the parent's key column has a different name.
    """

    parent: str
    parent_column: str | None = None
    test_name = "relationships"
    failures_per_value = "if(parent_rows = 0, own_rows, 0)"

    def failures(self, tables: TableProvider) -> DataFrame:
        child_df = tables[self.model].where(self._can_fail())
        return lookup_join(
            child_df, self.parent_keys(tables).distinct(), self.column, "left_anti"
        )

    def tallies(self) -> list[CountSpec]:
        key = self.parent_column or self.column
        return [
            *super().tallies(),
            CountSpec(self.parent, isnotnull(key), key, is_parent=True),
        ]

    def parent_keys(self, tables: TableProvider) -> DataFrame:
        """Return the parent keys, including duplicates, aliased to the child column name."""
        parent_column = col(self.parent_column or self.column)
        return tables[self.parent].select(parent_column.alias(self.column))


@dataclass(frozen=True)
class RowRule(Check):
    """Fails for each row where the SQL condition `violation` is true."""

    name: str
    violation: str
    failures_per_value = "own_rows"

    @property
    def test_name(self) -> str:
        return self.name

    def failures(self, tables: TableProvider) -> DataFrame:
        return tables[self.model].where(self.violation)

    def tallies(self) -> list[CountSpec]:
        return [CountSpec(self.model, expr(self.violation))]


def not_null(model: str, *columns: str) -> list[RowRule]:
    """Build one check per column that fails for each row where the column is null."""
    return [
        RowRule(model, column, "not_null", f"{column} IS NULL") for column in columns
    ]


def run_checks(tables: TableProvider, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of `failures` and whether it `passed`.

    Each model is scanned once for all its checks, and all count specs are aggregated together. This
    needs one large shuffle of pre-aggregated values and avoids join fan-out from duplicate keys.
    """
    specs_by_model = defaultdict(list)
    for check_index, check in enumerate(checks):
        for spec in check.tallies():
            specs_by_model[spec.model].append((check_index, spec))
    matches_df = union_all(
        _explode_count_specs(tables[model], specs)
        for model, specs in specs_by_model.items()
    )
    # A null parent placeholder adds no failures but guarantees a report row for every check.
    check_indices_df = matches_df.sparkSession.range(len(checks), numPartitions=1)

    when_clauses = " ".join(
        f"WHEN {i} THEN {check.failures_per_value}" for i, check in enumerate(checks)
    )
    labels = zip(*((check.model, check.column, check.test_name) for check in checks))
    label_cols = (
        lit(list(values))[col("test")].alias(key)
        for key, values in zip(TEST_KEY, labels)
    )
    return (
        matches_df.union(check_indices_df.selectExpr("int(id)", "NULL", "true"))
        .groupBy("test", "value")
        .agg(
            count_if(~col("is_parent")).alias("own_rows"),
            count_if("is_parent").alias("parent_rows"),
        )
        .groupBy("test")
        .agg(expr(f"sum(CASE test {when_clauses} END)").alias("failures"))
        .select(*label_cols, "failures", (col("failures") == 0).alias("passed"))
    )


class DataTestsFailed(RuntimeError):
    """Raised when one or more data quality checks fail."""


def raise_on_failures(report_df: DataFrame) -> None:
    """Raise `DataTestsFailed` listing the failed checks, if the report contains any."""
    failed_checks = sorted(
        report_df.where("NOT passed").select(*TEST_KEY, "failures").collect()
    )
    if failed_checks:
        lines = (
            f"  {model}.{column}.{test}: {count}"
            for model, column, test, count in failed_checks
        )
        raise DataTestsFailed(
            "\n".join([f"{len(failed_checks)} data tests failed:", *lines])
        )


def _explode_count_specs(
    df: DataFrame, specs: Sequence[tuple[int, CountSpec]]
) -> DataFrame:
    """Emit `test` (the check index), `value` and `is_parent` per input row and matching spec."""
    stack_args = []
    for check_index, spec in specs:
        value = expr(f"string({spec.value})")
        stack_args += [spec.condition, lit(check_index), value, lit(spec.is_parent)]
    stack_expr = stack(lit(len(specs)), *stack_args).alias(
        "counts", "test", "value", "is_parent"
    )
    # This filter does not change the result, but it enables predicate pushdown to the file scan.
    matches_any_spec = functools.reduce(
        operator.or_, (spec.condition for _, spec in specs)
    )
    return df.where(matches_any_spec).select(stack_expr).where("counts").drop("counts")
