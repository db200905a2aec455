"""Forecast weekly revenue per category with a linear trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
    zeroifnull,
)

from stallworks.jobs import job
from stallworks.learning.evaluation import error_metrics, report_metrics
from stallworks.models.facts import CATEGORY
from stallworks.models.tables import open_tables
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table


def weekly_forecast(
    item_facts: DataFrame, first_week: dt.date, weeks: int
) -> DataFrame:
    """Return actual, forecast and baseline category revenue for `weeks` weeks from `first_week`.

    The forecast extrapolates a least-squares fit over all earlier weeks, including those with no
    sales. The baseline is their mean. The first aggregation reduces the data to weekly totals.
    """
    week = col("week")
    revenue = col("actual_revenue")
    week_offset = floor(datediff("order_purchase_date", lit(first_week)) / 7).cast(
        "int"
    )
    weekly_revenue = materialize(
        item_facts.withColumn("week", week_offset)
        .where(col(CATEGORY).isNotNull() & (week < weeks))
        .groupBy(CATEGORY, "week")
        .agg(F.sum("total_item_value").alias("actual_revenue"))
    )
    series = (
        weekly_revenue.where(week < 0)
        .select(CATEGORY)
        .distinct()
        .withColumn("earliest", weekly_revenue.agg(F.min(week)).scalar())
        .select(CATEGORY, explode(sequence("earliest", lit(weeks - 1))).alias("week"))
        .join(weekly_revenue, [CATEGORY, "week"], "left")
        .withColumn("actual_revenue", zeroifnull(revenue))
    )
    window = Window.partitionBy(CATEGORY)
    history = when((week < 0) & (revenue < float("inf")), revenue)
    baseline = avg(history).over(window)
    slope, intercept = (
        fit(history, week).over(window) for fit in (regr_slope, regr_intercept)
    )
    forecast = greatest(coalesce(intercept + slope * week, baseline), lit(0.0))
    return series.select(
        CATEGORY,
        date_add(lit(first_week), week * 7).alias("week_start"),
        revenue,
        forecast.alias("forecast_revenue"),
        baseline.alias("baseline_revenue"),
    ).where(col("week_start") >= first_week)


@job
def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_week: dt.date = dt.date(2018, 7, 2),
    weeks: int = 8,
) -> DataFrame:
    """Save a forecast of each category's weekly revenue for inventory planning."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/category_revenue_forecast"
    forecast = weekly_forecast(
        open_tables(spark, data_dir)["fct_order_items"], first_week, weeks
    )
    predictions = save_table(forecast, f"{model_dir}/predictions")
    metrics = error_metrics(
        predictions, "actual_revenue", "forecast_revenue", "baseline_revenue"
    )
    report_metrics(metrics, model_dir)
    return predictions.drop("baseline_revenue")
