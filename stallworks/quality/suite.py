"""Data quality checks for the warehouse models, and jobs that report their failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallworks.jobs import job
from stallworks.models.facts import CATEGORY
from stallworks.models.staging import HIGHEST_SCORE, LOWEST_SCORE
from stallworks.models.tables import LOCATED_ORDERS, Tables, open_tables
from stallworks.operators.counts import union_all
from stallworks.quality.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowRule,
    Unique,
    not_null,
    run_checks,
)
from stallworks.scratch import resolve_output_folder
from stallworks.sources.parquet import save_table

# Valid order statuses, in lifecycle order.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
REVIEW_SCORES = tuple(range(LOWEST_SCORE, HIGHEST_SCORE + 1))


def _non_negative_check(model: str, column: str) -> RowRule:
    return RowRule(model, column, "no_negative_prices", f"{column} < 0")


def _score_range_check(model: str) -> RowRule:
    violation = f"review_score NOT BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}"
    return RowRule(model, "review_score", "valid_review_scores", violation)


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Unique(model, column), *not_null(model, column)]


MODEL_CHECKS: tuple[Check, ...] = (
    *_primary_key_checks("stg_orders", "order_id"),
    *not_null("stg_orders", "customer_id", "order_status"),
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    *not_null(
        "stg_order_items",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
    ),
    _non_negative_check("stg_order_items", "price"),
    *not_null("stg_order_payments", "order_id", "payment_sequential"),
    *not_null("stg_order_reviews", "review_id", "order_id", "review_score"),
    AcceptedValues("stg_order_reviews", "review_score", REVIEW_SCORES),
    _score_range_check("stg_order_reviews"),
    *_primary_key_checks("stg_customers", "customer_id"),
    *_primary_key_checks("stg_sellers", "seller_id"),
    *_primary_key_checks("stg_products", "product_id"),
    *_primary_key_checks("fct_orders", "order_id"),
    *not_null("fct_orders", "customer_id", "order_status"),
    Relationship("fct_orders", "customer_id", parent="stg_customers"),
    *not_null("fct_order_items", "order_id", "seller_id", "price", CATEGORY),
    Relationship("fct_order_items", "order_id", parent="fct_orders"),
)

# Staging filters out rows that violate these rules, so they must run on the source tables.
SOURCE_RANGE_CHECKS: tuple[RowRule, ...] = (
    _non_negative_check("order_items", "price"),
    _non_negative_check("order_items", "freight_value"),
    _non_negative_check("order_payments", "payment_value"),
    _score_range_check("order_reviews"),
)


@job
def quality_test_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all model checks without building the warehouse, and save the report."""
    report = run_checks(_ModelsUnderTest(open_tables(spark, data_dir)), MODEL_CHECKS)
    return save_table(report, f"{resolve_output_folder(spark, output_dir)}/test_report")


@job
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary key values in the models."""
    tables = _ModelsUnderTest(open_tables(spark, data_dir))
    return union_all(
        check.failures(tables).select(
            *_check_target_columns(check),
            col(check.column).alias("key_value"),
            "row_count",
        )
        for check in MODEL_CHECKS
        if isinstance(check, Unique)
    )


@job
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid order statuses and review scores, with a row count for each value."""
    tables = open_tables(spark, data_dir)
    checks = (
        AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
        AcceptedValues("order_reviews", "review_score", REVIEW_SCORES),
    )
    return union_all(
        check.failures(tables).select(
            *_check_target_columns(check),
            col(check.column).cast("string").alias("bad_value"),
            "row_count",
        )
        for check in checks
    )


@job
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned fact rows that reference a missing customer or order."""
    tables = _ModelsUnderTest(open_tables(spark, data_dir))
    return union_all(
        check.failures(tables).select(
            *_check_target_columns(check),
            col(check.column).alias("missing_key"),
            "order_id",
        )
        for check in MODEL_CHECKS
        if isinstance(check, Relationship)
    )


@job
def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative amounts and out-of-range scores in source rows that staging filters out."""
    tables = open_tables(spark, data_dir)

    def select_invalid_values(check: RowRule) -> DataFrame:
        failures = check.failures(tables)
        return failures.select(
            *_check_target_columns(check, "table_name"),
            "order_id",
            (
                failures.review_id if "review_id" in failures.columns else lit(None)
            ).alias("review_id"),
            col(check.column).cast("double").alias("bad_value"),
        )

    return union_all(map(select_invalid_values, SOURCE_RANGE_CHECKS))


class _ModelsUnderTest:
    """Table provider that omits payments and reviews from `fct_orders`, as no check uses them."""

    def __init__(self, tables: Tables) -> None:
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[LOCATED_ORDERS if name == "fct_orders" else name]


def _check_target_columns(
    check: Check, model_column: str = "model"
) -> tuple[Column, Column]:
    return lit(check.model).alias(model_column), lit(check.column).alias("column_name")
