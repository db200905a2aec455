"""Source table audits for rows dropped in staging, orphan keys and inconsistent data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from stallworks.functions.text import fold_name
from stallworks.jobs import job
from stallworks.models.facts import CATEGORY
from stallworks.models.staging import STAGING_MODELS, StagingModel
from stallworks.models.tables import TableProvider, open_tables
from stallworks.operators.counts import column_profiles, union_all
from stallworks.operators.joins import lookup_join
from stallworks.quality.checks import Relationship, Unique
from stallworks.scratch import resolve_output_folder
from stallworks.session import run_concurrently
from stallworks.sources.parquet import save_table
from stallworks.sources.schemas import SOURCE_TABLES

SOURCE_RELATIONSHIPS = (
    Relationship("shop_orders", "customer_id", "customers"),
    Relationship("order_items", "order_id", "shop_orders"),
    Relationship("order_payments", "order_id", "shop_orders"),
    Relationship("order_reviews", "order_id", "shop_orders"),
    Relationship("order_items", "product_id", "products"),
    Relationship("order_items", "seller_id", "sellers"),
    Relationship("products", "product_category_name", "category_translation"),
    Relationship(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    Relationship(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)

TIMELINE_VIOLATIONS = {
    "approval_before_purchase": "order_approved_at < order_purchase_timestamp",
    "carrier_before_approval": "order_delivered_carrier_date < order_approved_at",
    "delivery_before_carrier": "order_delivered_customer_date < order_delivered_carrier_date",
    "delivery_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "delivered_without_date": (
        "order_status = 'delivered' AND order_delivered_customer_date IS NULL"
    ),
    "date_without_delivered": (
        "order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL"
    ),
}


def drop_reason(model: StagingModel) -> Column:
    """Return the column name of the first staging rule a row fails, or null if it passes all."""
    return coalesce(
        *(
            when(expr(f"({rule.condition}) IS NOT TRUE"), rule.column)
            for rule in model.rules
        )
    )


def audit_staging_drops(tables: TableProvider, quarantine_dir: str) -> DataFrame:
    """Quarantine each table's dropped rows with their drop reason and count all rows by outcome."""
    flagged_dfs = {
        model.source: tables[model.source].withColumn("drop_reason", drop_reason(model))
        for model in STAGING_MODELS.values()
    }
    outcomes_df = union_all(
        df.select(
            lit(table).alias("table_name"),
            coalesce("drop_reason", lit("kept")).alias("outcome"),
        )
        for table, df in flagged_dfs.items()
    )

    def quarantine_dropped_rows(table: str) -> None:
        save_table(
            flagged_dfs[table].dropna(subset="drop_reason"), f"{quarantine_dir}/{table}"
        )

    run_concurrently(outcomes_df.sparkSession, quarantine_dropped_rows, flagged_dfs)
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        outcomes_df.groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
        .withColumn("row_share", col("row_count") / table_row_count)
    )


def audit_referential_integrity(
    tables: TableProvider, relationships: Sequence[Relationship] = SOURCE_RELATIONSHIPS
) -> DataFrame:
    """Count child rows with a null foreign key, no parent or multiple parents, per relationship.

    Child and parent keys are unioned and counted together. This needs one shuffle of
    pre-aggregated keys for all relationships and avoids join fan-out from duplicate keys.
    """

    def select_keys(
        relationship: Relationship, df: DataFrame, is_child: bool
    ) -> DataFrame:
        return df.select(
            lit(relationship.model).alias("child_table"),
            lit(relationship.column).alias("child_column"),
            col(relationship.column).alias("key"),
            lit(is_child).alias("is_child"),
        )

    key_dfs = []
    for relationship in relationships:
        child_df = tables[relationship.model]
        # A null parent key affects no counts but guarantees a report row if both tables are empty.
        null_key_df = child_df.sparkSession.sql(
            f"SELECT CAST(NULL AS STRING) AS {relationship.column}"
        )
        key_dfs.append(select_keys(relationship, child_df, is_child=True))
        key_dfs.append(
            select_keys(
                relationship,
                relationship.parent_keys(tables).union(null_key_df),
                is_child=False,
            )
        )
    key_counts_df = (
        union_all(key_dfs)
        .groupBy("child_table", "child_column", "key")
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )
    has_key = col("key").isNotNull()
    is_orphan = has_key & (col("parents") == 0)

    def count_child_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("children")).otherwise(0))

    return key_counts_df.groupBy("child_table", "child_column").agg(
        F.sum("children").alias("child_rows"),
        count_child_rows(~has_key).alias("null_rows"),
        count_child_rows(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_child_rows(has_key & (col("parents") > 1)).alias("ambiguous_rows"),
    )


def audit_double_counted_revenue(tables: TableProvider) -> DataFrame:
    """Report the extra fact rows and revenue from each duplicate key in a model joined to items.

    Each key is evaluated as if it were the only duplicate.
    """

    def measure_fanout(model: str, join_key: str) -> DataFrame:
        sales_df = (
            tables["stg_order_items"]
            .groupBy(join_key)
            .agg(
                count("*").alias("item_count"),
                F.sum("total_item_value").alias("revenue"),
            )
        )
        extra_copies = col("row_count") - 1
        return sales_df.join(Unique(model, join_key).failures(tables), join_key).select(
            lit(model).alias("model"),
            col(join_key).alias("key_value"),
            "row_count",
            "item_count",
            (col("item_count") * extra_copies).alias("surplus_items"),
            (col("revenue") * extra_copies).alias("surplus_revenue"),
        )

    join_keys = {
        "stg_products": "product_id",
        "stg_sellers": "seller_id",
        "stg_orders": "order_id",
    }
    return union_all(
        measure_fanout(model, join_key) for model, join_key in join_keys.items()
    )


def audit_untranslated_revenue(
    products_df: DataFrame, translation_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Aggregate products, staged items and revenue for each category with no English name."""
    category_col = "product_category_name"
    translated_df = translation_df.where(col(CATEGORY).isNotNull()).select(category_col)
    untranslated_df = (
        products_df.where(col("product_id").isNotNull())
        .join(translated_df, category_col, "left_anti")
        .select("product_id", category_col)
        .distinct()
    )
    sales_df = items_df.groupBy("product_id").agg(
        count("*").alias("item_count"), F.sum("total_item_value").alias("revenue")
    )
    return (
        untranslated_df.join(sales_df, "product_id", "left")
        .groupBy(category_col)
        .agg(
            count("*").alias("product_count"),
            zeroifnull(F.sum("item_count")).alias("item_count"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )


def find_unreconciled_orders(items_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return orders whose staged payment and item totals are missing or differ by a cent or more.

    The `finding` column classifies the mismatch.
    """

    def sum_in_cents(amount_col: str) -> Column:
        return F.round(F.sum(amount_col) * 100).try_cast("bigint")

    totals_df = (
        items_df.select("order_id", "total_item_value")
        .unionByName(
            payments_df.select("order_id", "payment_value"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            sum_in_cents("total_item_value").alias("item_cents"),
            sum_in_cents("payment_value").alias("paid_cents"),
        )
    )
    difference = zeroifnull("paid_cents") - zeroifnull("item_cents")
    finding = (
        when(col("paid_cents").isNull(), "no_payment")
        .when(col("item_cents").isNull(), "no_items")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    findings_df = totals_df.withColumns(
        {"difference_cents": difference, "finding": finding}
    )
    return findings_df.where(col("finding").isNotNull())


def count_timeline_violations(orders_df: DataFrame) -> DataFrame:
    """Count the violating rows for each order and violation type in `TIMELINE_VIOLATIONS`."""
    violations = array(
        *(
            when(expr(condition), name)
            for name, condition in TIMELINE_VIOLATIONS.items()
        )
    )
    return (
        orders_df.select("order_id", explode(violations).alias("violation"))
        .where("order_id IS NOT NULL AND violation IS NOT NULL")
        .groupBy("order_id", "violation")
        .agg(count("*").alias("row_count"))
    )


def build_canonical_city_mapping(locations_df: DataFrame) -> DataFrame:
    """Map each `city` spelling to the most common one with the same `state` and normalized name."""
    spellings_df = (
        locations_df.groupBy(
            trim(upper("state")).alias("state"), col("city").alias("spelling")
        )
        .agg(count("*").alias("row_count"))
        .withColumn("city_key", fold_name("spelling"))
        .where("state != '' AND city_key != ''")
    )
    canonical_df = spellings_df.groupBy("state", "city_key").agg(
        min_by("spelling", struct(-col("row_count"), "spelling")).alias(
            "preferred_spelling"
        )
    )
    return lookup_join(spellings_df, canonical_df, ["state", "city_key"]).select(
        "state", "spelling", "city_key", "row_count", "preferred_spelling"
    )


@job
def staging_drop_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the source rows that staging keeps or drops, and quarantine the dropped rows."""
    quarantine_dir = f"{resolve_output_folder(spark, output_dir)}/staging_quarantine"
    return audit_staging_drops(open_tables(spark, data_dir), quarantine_dir)


@job
def source_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphan and ambiguous foreign keys across all source table relationships."""
    return audit_referential_integrity(open_tables(spark, data_dir))


@job
def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every source column."""
    tables = open_tables(spark, data_dir)
    return column_profiles({table: tables[table] for table in SOURCE_TABLES})


@job
def repeated_key_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report double-counted revenue per duplicate key to help prioritize repairs."""
    return audit_double_counted_revenue(open_tables(spark, data_dir))


@job
def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per untranslated category to help prioritize translations."""
    tables = open_tables(spark, data_dir)
    return audit_untranslated_revenue(
        tables["products"], tables["category_translation"], tables["stg_order_items"]
    )


@job
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match the value of their items."""
    tables = open_tables(spark, data_dir)
    return find_unreconciled_orders(
        tables["stg_order_items"], tables["stg_order_payments"]
    )


@job
def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with their status."""
    return count_timeline_violations(open_tables(spark, data_dir)["shop_orders"])


@job
def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer, seller and geolocation city names to a canonical spelling."""
    tables = open_tables(spark, data_dir)
    prefixes = {
        "customers": "customer",
        "sellers": "seller",
        "geolocation": "geolocation",
    }
    return build_canonical_city_mapping(
        union_all(
            tables[table]
            .select(f"{prefix}_city", f"{prefix}_state")
            .toDF("city", "state")
            for table, prefix in prefixes.items()
        )
    )
