"""Tests that each type of data quality check detects exactly the injected violations."""

from __future__ import annotations

import pytest

from stallworks.quality.checks import (
    AcceptedValues,
    DataTestsFailed,
    Relationship,
    RowRule,
    Unique,
    not_null,
    raise_on_failures,
    run_checks,
)
from tests.support import assert_same_rows

EXPECTED_FAILURES = {
    Unique("child", "key"): 2,
    Unique("parent", "code"): 1,
    Unique("parent", "amount"): 0,
    AcceptedValues("child", "key", ("a",)): 2,
    AcceptedValues("child", "amount", (-1, 0, 1)): 0,
    Relationship("child", "key", "parent", "code"): 3,
    RowRule("child", "amount", "not_negative", "amount < 0"): 2,
    not_null("child", "key")[0]: 2,
    not_null("parent", "amount")[0]: 0,
}


@pytest.fixture(scope="module")
def tables(spark):
    values = "('a', 1), ('a', 1), ('a', 0), ('b', -1), ('b', NULL), ('A', 0), (NULL, -1), (NULL, 1)"
    return {
        "child": spark.sql(f"VALUES {values} AS child (key, amount)"),
        "parent": spark.sql(
            "VALUES ('a', 1), ('a', 2), (NULL, 3) AS parent (code, amount)"
        ),
    }


def test_report_counts_match_failing_rows(tables):
    failure_counts = {
        check: check.failures(tables).count() for check in EXPECTED_FAILURES
    }
    assert failure_counts == EXPECTED_FAILURES
    assert_same_rows(
        run_checks(tables, list(EXPECTED_FAILURES)),
        [
            (
                check.model,
                check.column,
                check.test_name,
                failure_count,
                failure_count == 0,
            )
            for check, failure_count in EXPECTED_FAILURES.items()
        ],
    )


def test_raise_on_failures_accepts_passing_report_and_names_failed_checks(tables):
    raise_on_failures(run_checks(tables, [Unique("parent", "amount")]))
    with pytest.raises(DataTestsFailed, match="child.key.unique: 2"):
        raise_on_failures(
            run_checks(tables, [Unique("parent", "amount"), Unique("child", "key")])
        )
