"""Staging models: one cleaned view per source table.

Each model is declared once and provides a DataFrame, the SQL for a catalog view, and the
validation rules that the drop audit uses to explain every rejected row. Staging never
deduplicates, so that the data tests can report duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallworks.functions.dates import calendar_days_sql, utc_date_sql
from stallworks.functions.text import title_case_sql
from stallworks.jobs import job
from stallworks.sources.parquet import read_input
from stallworks.sources.schemas import ORDER_COLUMNS, SOURCE_SCHEMAS

UNKNOWN_CATEGORY = "unknown"
LOWEST_SCORE, HIGHEST_SCORE = 1, 5


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on one column. Rows where it is false or null are dropped."""

    column: str
    condition: str


def not_null(column: str) -> Rule:
    return Rule(column, f"{column} IS NOT NULL")


def valid_amount(column: str) -> Rule:
    # Spark sorts NaN above all numbers, so it would pass the comparison.
    return Rule(column, f"{column} >= 0 AND NOT isnan({column})")


def valid_score(column: str) -> Rule:
    return Rule(column, f"{column} BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}")


@dataclass(frozen=True)
class StagingModel:
    """A model that filters `source` by all `rules` and selects the SQL expressions in `columns`.

    `left_join` optionally names a second source table and its join key.
    """

    source: str
    rules: tuple[Rule, ...]
    columns: tuple[str, ...]
    left_join: tuple[str, str] | None = None

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.source, self.left_join[0]) if self.left_join else (self.source,)

    @property
    def keeps(self) -> str:
        """The SQL predicate that a source row must satisfy."""
        return " AND ".join(rule.condition for rule in self.rules)

    def sql(self, relations: Mapping[str, str]) -> str:
        """Render the model as a SELECT statement, given the SQL name of each input table."""
        from_clause = relations[self.source]
        if self.left_join:
            join_table, join_key = self.left_join
            from_clause += f" LEFT JOIN {relations[join_table]} USING ({join_key})"
        return f"SELECT {', '.join(self.columns)} FROM {from_clause} WHERE {self.keeps}"

    def apply(
        self, source_df: DataFrame, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply the model to batch or streaming DataFrames, passed in the order of `reads`."""
        df = source_df.where(self.keeps)
        if self.left_join:
            df = df.join(lookup_df, self.left_join[1], "left")
        return df.selectExpr(*self.columns)


def _location_columns(owner: str) -> tuple[str, ...]:
    return (
        f"{owner}_zip_code_prefix",
        f"{title_case_sql(f'{owner}_city')} AS {owner}_city",
        f"upper({owner}_state) AS {owner}_state",
    )


_PURCHASE_DATE = utc_date_sql("order_purchase_timestamp")
_DELIVERY_DAYS = calendar_days_sql(
    "order_purchase_timestamp", "order_delivered_customer_date"
)
_ENGLISH_NAME = f"coalesce(product_category_name_english, '{UNKNOWN_CATEGORY}')"

STAGING_MODELS: dict[str, StagingModel] = {
    "stg_orders": StagingModel(
        source="shop_orders",
        rules=(not_null("order_id"), not_null("customer_id")),
        columns=(
            *ORDER_COLUMNS,
            f"{_PURCHASE_DATE} AS order_purchase_date",
            f"{_DELIVERY_DAYS} AS delivery_days",
        ),
    ),
    "stg_order_items": StagingModel(
        source="order_items",
        rules=(
            not_null("order_id"),
            valid_amount("price"),
            valid_amount("freight_value"),
        ),
        columns=(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            "price + freight_value AS total_item_value",
        ),
    ),
    "stg_order_payments": StagingModel(
        source="order_payments",
        rules=(not_null("order_id"), valid_amount("payment_value")),
        columns=tuple(SOURCE_SCHEMAS["order_payments"].names),
    ),
    "stg_order_reviews": StagingModel(
        source="order_reviews",
        rules=(not_null("order_id"), valid_score("review_score")),
        columns=(
            "review_id",
            "order_id",
            "review_score",
            "review_creation_date",
            "review_answer_timestamp",
        ),
    ),
    "stg_customers": StagingModel(
        source="customers",
        rules=(not_null("customer_id"),),
        columns=("customer_id", "customer_unique_id", *_location_columns("customer")),
    ),
    "stg_sellers": StagingModel(
        source="sellers",
        rules=(not_null("seller_id"),),
        columns=("seller_id", *_location_columns("seller")),
    ),
    "stg_products": StagingModel(
        source="products",
        rules=(not_null("product_id"),),
        left_join=("category_translation", "product_category_name"),
        columns=(
            "product_id",
            "product_category_name",
            f"{_ENGLISH_NAME} AS product_category_name_english",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
    ),
}


def filter_valid_rows(model_name: str, source_df: DataFrame) -> DataFrame:
    """Return the source rows that pass a staging model's rules, with all source columns."""
    return source_df.where(STAGING_MODELS[model_name].keeps)


def staging_view(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    """Build a staging model from `data_dir` and register it as a temp view of the same name."""
    model = STAGING_MODELS[model_name]
    df = model.apply(*(read_input(spark, data_dir, table) for table in model.reads))
    df.createOrReplaceTempView(model_name)
    return df


@job
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders with non-null order and customer IDs, adding purchase date and delivery days."""
    return staging_view(spark, data_dir, "stg_orders")


@job
def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage items with an order ID and valid amounts, adding the total of price and freight."""
    return staging_view(spark, data_dir, "stg_order_items")


@job
def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payments with an order ID and a valid amount."""
    return staging_view(spark, data_dir, "stg_order_payments")


@job
def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews with an order ID and a score from 1 to 5, dropping the comment columns."""
    return staging_view(spark, data_dir, "stg_order_reviews")


@job
def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers with a non-null ID, title-casing the city and upper-casing the state."""
    return staging_view(spark, data_dir, "stg_customers")


@job
def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sellers with a non-null ID, title-casing the city and upper-casing the state."""
    return staging_view(spark, data_dir, "stg_sellers")


@job
def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products with a non-null ID, adding the English category name or 'unknown'."""
    return staging_view(spark, data_dir, "stg_products")
