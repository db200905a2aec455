"""Revenue breakdown and trend reports.

Each report first aggregates the item facts by month, day, category or state. Window functions and
date spines then run on those aggregates, whose row count does not grow with sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stallworks.functions.dates import month_number, utc_month
from stallworks.jobs import job
from stallworks.models.facts import CATEGORY, purchase_month
from stallworks.models.tables import LOCATED_ORDERS, open_tables
from stallworks.operators.joins import salted_lookup_join
from stallworks.operators.sketches import heavy_hitters
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table

# Each cube dimension and the bit it sets in `total_level` when it is rolled up.
GROUPING_ID_BITS = {"purchase_month": 4, CATEGORY: 2, "seller_state": 1}
CUBE_DIMENSIONS = tuple(GROUPING_ID_BITS)


def _revenue() -> Column:
    return F.sum("total_item_value").alias("revenue")


def _drop_null_purchase_dates(item_facts: DataFrame) -> DataFrame:
    return item_facts.where(col("order_purchase_date").isNotNull())


def compute_cube_totals(item_facts: DataFrame) -> DataFrame:
    """Aggregate items, distinct orders and revenue for every subset of `CUBE_DIMENSIONS`.

    `total_level` distinguishes a rolled-up dimension from a null value; see `GROUPING_ID_BITS`.

    A cube with a distinct count would shuffle every order ID once per grouping set. Instead, only
    an order's first row in each group is counted, which allows partial aggregation before the
    shuffle. Three sort orders cover all eight grouping sets.
    """
    order_totals = (
        item_facts.withColumn("purchase_month", purchase_month())
        .groupBy("order_id", *CUBE_DIMENSIONS)
        .agg(count("*").alias("item_count"), _revenue())
    )
    first_flags = {}
    for rotation in range(len(CUBE_DIMENSIONS)):
        dimensions = CUBE_DIMENSIONS[rotation:] + CUBE_DIMENSIONS[:rotation]
        order_window = Window.partitionBy("order_id").orderBy(*dimensions)
        for prefix_len in range(len(dimensions) + 1):
            level = sum(
                GROUPING_ID_BITS[dimension] for dimension in dimensions[prefix_len:]
            )
            group_key = struct("order_id", *dimensions[:prefix_len])
            first_flags.setdefault(
                level, ~group_key.eqNullSafe(lag(group_key).over(order_window))
            )

    grouping_cols = (
        when(col("total_level").bitwiseAND(bit) == 0, col(dimension)).alias(dimension)
        for dimension, bit in GROUPING_ID_BITS.items()
    )
    return (
        order_totals.withColumn(
            "firsts", array(*(first_flags[level] for level in sorted(first_flags)))
        )
        .select("*", posexplode("firsts").alias("total_level", "is_first"))
        .groupBy("total_level", *grouping_cols)
        .agg(
            F.sum("item_count").alias("item_count"),
            count_if("is_first").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def compute_monthly_growth(item_facts: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with the prior month, prior year and market total."""
    monthly = (
        _drop_null_purchase_dates(item_facts)
        .groupBy(CATEGORY, purchase_month())
        .agg(_revenue())
    )
    category_window = Window.partitionBy(CATEGORY).orderBy(
        month_number("purchase_month")
    )

    def revenue_ratio(window: Window) -> Column:
        return try_divide("revenue", F.sum("revenue").over(window))

    return monthly.withColumns(
        {
            "month_ratio": revenue_ratio(category_window.rangeBetween(-1, -1)),
            "year_ratio": revenue_ratio(category_window.rangeBetween(-12, -12)),
            "running_revenue": F.sum("revenue").over(category_window),
            "market_share": revenue_ratio(Window.partitionBy("purchase_month")),
        }
    )


def detect_revenue_spikes(
    item_facts: DataFrame, baseline_days: int = 28, factor: float = 2
) -> DataFrame:
    """Flag days whose revenue exceeds `factor` times the trailing average.

    Days without sales are included with zero revenue.
    """
    day = col("purchase_date")
    sales = _drop_null_purchase_dates(item_facts).withColumnRenamed(
        "order_purchase_date", "purchase_date"
    )
    daily = materialize(sales.groupBy(day).agg(_revenue()))
    date_spine = daily.agg(sequence(F.min(day), F.max(day)).alias("days")).select(
        posexplode("days").alias("days_before", "purchase_date")
    )
    # Explode each day's revenue to its own date and every later date whose baseline includes it.
    day_offset = col("age")
    totals = (
        daily.select("*", explode(sequence(lit(0), lit(baseline_days))).alias("age"))
        .groupBy(date_add(day, day_offset).alias("purchase_date"))
        .agg(
            F.sum(when(day_offset == 0, col("revenue"))).alias("revenue"),
            F.sum(when(day_offset > 0, col("revenue"))).alias("earlier_revenue"),
        )
    )
    revenue = zeroifnull("revenue")
    has_history = col("days_before") >= baseline_days
    baseline = when(has_history, zeroifnull("earlier_revenue") / baseline_days)
    return date_spine.join(totals, "purchase_date", "left").select(
        day,
        revenue.alias("revenue"),
        baseline.alias("baseline"),
        (has_history & (revenue > factor * baseline)).alias("is_spike"),
    )


def get_top_products(item_facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue in each category.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its top rows,
    even for a large category.
    """
    rank_window = Window.partitionBy(CATEGORY).orderBy(desc("revenue"), "product_id")
    return (
        item_facts.where(col(CATEGORY).isNotNull())
        .groupBy(CATEGORY, "product_id")
        .agg(count("*").alias("item_count"), F.round(_revenue(), 2).alias("revenue"))
        .withColumn("product_rank", row_number().over(rank_window))
        .where(col("product_rank") <= top_n)
        .select(CATEGORY, "product_rank", "product_id", "item_count", "revenue")
    )


def compute_demand_mix(item_facts: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Compute each category's share of spending per state, indexed against its market share."""
    state = "customer_state"
    # Pre-aggregate both sides by order so duplicate orders act as a multiplier, not a join fan-out.
    spending = item_facts.where(col(CATEGORY).isNotNull()).groupBy("order_id", CATEGORY)
    order_states = (
        order_facts.where(col(state).isNotNull()).groupBy("order_id", state).count()
    )
    state_revenue = materialize(
        spending.agg(_revenue())
        .join(order_states, "order_id")
        .groupBy(state, CATEGORY)
        .agg(F.sum(col("revenue") * col("count")).alias("revenue"))
    )
    # The size of this set is bounded by the category translation table.
    categories = state_revenue.agg(collect_set(CATEGORY)).scalar()
    state_category_grid = (
        state_revenue.select(state)
        .distinct()
        .withColumn("categories", categories)
        .select(state, explode("categories").alias(CATEGORY))
        .join(state_revenue, [state, CATEGORY], "left")
        .withColumn("revenue", zeroifnull("revenue"))
    )

    def sum_revenue_by(dimension: str) -> Column:
        return F.sum("revenue").over(Window.partitionBy(dimension))

    state_share = try_divide("revenue", sum_revenue_by(state))
    market_share = try_divide(
        sum_revenue_by(CATEGORY), state_revenue.agg(F.sum("revenue")).scalar()
    )
    return state_category_grid.withColumns(
        {
            "state_share": state_share,
            "demand_index": try_divide(state_share, market_share),
        }
    )


def compute_monthly_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate staged payments by order month and type, with value share and mean installments."""
    order_months = orders.groupBy("order_id").agg(
        F.min(utc_month("order_purchase_timestamp")).alias("purchase_month")
    )
    monthly_total = F.sum("paid_value").over(Window.partitionBy("purchase_month"))
    return (
        salted_lookup_join(payments, order_months, "order_id")
        .groupBy("purchase_month", "payment_type")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("payment_value").alias("paid_value"),
            avg("payment_installments").alias("avg_installments"),
        )
        .select(
            "purchase_month",
            "payment_type",
            "payment_count",
            "order_count",
            "paid_value",
            try_divide("paid_value", monthly_total).alias("value_share"),
            "avg_installments",
        )
    )


def estimate_best_sellers(
    items: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find sellers and products with at least `min_share` of all items using one-pass sketches."""
    ids = items.select(
        col("seller_id").alias("seller"), col("product_id").alias("product")
    )
    unpivoted = ids.unpivot([], ["seller", "product"], "kind", "key_value")
    frequent_keys = heavy_hitters(unpivoted, "kind", "key_value", min_share, max_error)
    return frequent_keys.withColumnRenamed("estimate", "approx_items")


@job
def revenue_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's totals for every combination of month, category and seller state."""
    totals = compute_cube_totals(open_tables(spark, data_dir)["fct_order_items"])
    return save_table(
        totals, f"{resolve_output_folder(spark, output_dir)}/revenue_cube"
    )


@job
def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's month-over-month growth, year-over-year growth and market share."""
    return compute_monthly_growth(open_tables(spark, data_dir)["fct_order_items"])


@job
def daily_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose revenue is more than twice the average of the previous four weeks."""
    return detect_revenue_spikes(open_tables(spark, data_dir)["fct_order_items"])


@job
def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each category."""
    return get_top_products(open_tables(spark, data_dir)["fct_order_items"])


@job
def state_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's spending mix with the market's, to find untapped demand."""
    tables = open_tables(spark, data_dir)
    return compute_demand_mix(tables["fct_order_items"], tables[LOCATED_ORDERS])


@job
def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the monthly mix of payment types and the use of installments."""
    tables = open_tables(spark, data_dir)
    return compute_monthly_payment_mix(
        tables["stg_order_payments"], tables["shop_orders"]
    )


@job
def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products that account for at least 0.5% of all items sold."""
    return estimate_best_sellers(open_tables(spark, data_dir)["stg_order_items"])
