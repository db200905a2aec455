"""Predict an order's delivery time and late-delivery risk at purchase time.

Both models use the same features: distance, promised delivery time, and historical durations for
the order's sellers and destination. These statistics grow with the number of sellers, so they are
saved as a table next to the model and joined in, rather than embedded in the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    trim,
    when,
    zeroifnull,
)

from stallworks.functions.dates import calendar_days, elapsed_hours
from stallworks.jobs import job
from stallworks.learning.evaluation import (
    TRAINING_END,
    error_metrics,
    ranking_metrics,
    report_metrics,
)
from stallworks.learning.stored import apply_model, constant_prediction, save_model
from stallworks.models.tables import TableProvider, open_tables
from stallworks.operators.counts import filter_unique_key_rows, union_all
from stallworks.operators.joins import join_dimensions, lookup_join
from stallworks.reports.geography import ZIP, with_distance, compute_zip_locations
from stallworks.reports.logistics import FULFILMENT_STAGES, delay_days
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"

# Grouping key for the historical duration statistics of each fulfilment stage.
STAGE_GROUP_KEYS = {"handling": "seller_id", "transit": "customer_state"}

# Smoothing weight, in orders, that shrinks small groups towards the global mean.
PRIOR_ORDERS = 3


def order_legs(tables: TableProvider) -> DataFrame:
    """Return one row per uniquely keyed order and seller, with a null seller if it has none."""
    promised_col = "order_estimated_delivery_date"
    orders = filter_unique_key_rows(tables["shop_orders"], "order_id").where(
        col(PURCHASED).isNotNull()
    )
    customers = _deduplicate_locations(tables["stg_customers"], "customer")
    sellers = _deduplicate_locations(tables["stg_sellers"], "seller")
    order_sellers = tables["order_items"].select("order_id", "seller_id").distinct()
    # Join from the order-seller pairs so Spark can split skewed orders with many sellers.
    orders = materialize(lookup_join(orders, customers, "customer_id"))
    legs = lookup_join(order_sellers, sellers, "seller_id").join(orders, "order_id")
    legs = legs.unionByName(
        orders.join(order_sellers, "order_id", "left_anti"), allowMissingColumns=True
    )

    def stage_days(stage: str) -> Column:
        days = elapsed_hours(*FULFILMENT_STAGES[stage]) / 24
        return when(days >= 0, days).alias(stage)

    return with_distance(
        legs, materialize(compute_zip_locations(tables["geolocation"]))
    ).select(
        "order_id",
        *STAGE_GROUP_KEYS.values(),
        PURCHASED,
        DELIVERED,
        "distance_km",
        (col("seller_state") != col("customer_state")).alias("crosses_states"),
        calendar_days(PURCHASED, promised_col).alias("promised_days"),
        calendar_days(PURCHASED, DELIVERED).alias("delivery_days"),
        (delay_days() > 0).alias("was_late"),
        *map(stage_days, STAGE_GROUP_KEYS),
    )


def track_records(train_legs: DataFrame) -> DataFrame:
    """Aggregate the order count and sum of log durations per `stage` and group key (`owner`)."""
    durations = union_all(
        train_legs.select(lit(stage), group_key, stage).toDF("stage", "owner", "days")
        for stage, group_key in STAGE_GROUP_KEYS.items()
    )
    return (
        durations.dropna()
        .groupBy("stage", "owner")
        .agg(count("*").alias("orders"), F.sum(log1p("days")).alias("log_days"))
    )


def order_features(
    legs: DataFrame, stats: DataFrame, in_records: bool = False
) -> DataFrame:
    """Return one row per order with its `label` and `features`, based mainly on its slowest leg.

    Set `in_records` if `stats` was computed from these legs. Each leg's own outcome is then
    subtracted first (leave-one-out encoding) to prevent target leakage through small groups.
    """
    stage_means = dict(
        stats.groupBy("stage").agg(F.sum("log_days") / F.sum("orders")).collect()
    )
    stats_by_key = {
        group_key: stats.where(stats.stage == stage).select(
            col("owner").alias(group_key),
            struct("orders", "log_days").alias(f"{stage}_record"),
        )
        for stage, group_key in STAGE_GROUP_KEYS.items()
    }
    legs = join_dimensions(legs, **stats_by_key)
    for stage in STAGE_GROUP_KEYS:
        order_count = col(f"{stage}_record.orders")
        log_days = col(f"{stage}_record.log_days")
        if in_records:
            order_count -= col(stage).isNotNull().cast("int")
            log_days -= zeroifnull(log1p(stage))
        smoothed_mean = (
            zeroifnull(log_days) + PRIOR_ORDERS * stage_means.get(stage, 0.0)
        ) / (zeroifnull(order_count) + PRIOR_ORDERS)
        legs = legs.withColumn(f"usual_{stage}", expm1(smoothed_mean))
    distance = F.max("distance_km") / 1000
    promised_days = greatest(F.max("promised_days"), lit(0))
    features = (
        log1p(F.max("usual_handling")),
        log1p(avg("usual_handling")),
        log1p(F.max("usual_transit")),
        log1p(F.max(col("usual_handling") + col("usual_transit"))),
        log1p(distance),
        log1p(avg("distance_km") / 1000),
        sqrt(distance),
        distance.isNull(),
        avg(col("crosses_states").cast("int")),
        log1p(promised_days),
        promised_days == 0,
        log(count("*")),
    )
    feature_array = array(*(zeroifnull(feature.cast("double")) for feature in features))
    return legs.groupBy("order_id", "label").agg(
        array_to_vector(feature_array).alias("features")
    )


def train_delivery_days(legs: DataFrame, model_dir: str) -> None:
    """Fit and save the delivery time model on legs whose `label` is the delivery time in days.

    The regression is linear in log days, so it approximates the median and is robust to outliers.
    """
    train_df = _training_features(legs, model_dir).withColumn("label", log1p("label"))
    if train_df.isEmpty():
        save_model(model_dir, constant_prediction("0D"))
    else:
        save_model(model_dir, GeneralizedLinearRegression(regParam=1e-4).fit(train_df))


def predict_delivery_days(legs: DataFrame, model_dir: str) -> DataFrame:
    """Return each order's `label` and `predicted_days`, using the model in `model_dir`."""
    days = greatest(expm1("prediction"), lit(0.0))
    return _score(legs, model_dir).select(
        "order_id", "label", days.alias("predicted_days")
    )


def train_late_risk(legs: DataFrame, model_dir: str) -> None:
    """Fit and save the late-delivery model on legs whose `label` indicates a late order.

    Uses logistic regression fitted with Newton's method (IRLS), which converges in a few passes.
    """
    train_df = _training_features(legs, model_dir).withColumn(
        "label", col("label").cast("double")
    )
    late_rate = train_df.agg(zeroifnull(avg("label"))).first()[0]
    if 0 < late_rate < 1:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-2
        )
        save_model(model_dir, estimator.fit(train_df))
    else:
        save_model(model_dir, constant_prediction(f"{late_rate}D"))


def predict_late_risk(legs: DataFrame, model_dir: str) -> DataFrame:
    """Return each order's `label` and `late_risk`, using the model in `model_dir`."""
    return _score(legs, model_dir).selectExpr(
        "order_id", "label", "prediction AS late_risk"
    )


def _deduplicate_locations(df: DataFrame, entity: str) -> DataFrame:
    zip_col = f"{entity}_{ZIP}"
    state_col = f"{entity}_state"
    return df.groupBy(f"{entity}_id").agg(
        F.min(zip_col).alias(zip_col), F.min(trim(state_col)).alias(state_col)
    )


def _training_features(legs: DataFrame, model_dir: str) -> DataFrame:
    stats = save_table(track_records(legs), f"{model_dir}/track_records")
    return materialize(order_features(legs, stats, in_records=True))


def _score(legs: DataFrame, model_dir: str) -> DataFrame:
    stats = legs.sparkSession.read.parquet(f"{model_dir}/track_records")
    return apply_model(model_dir, order_features(legs, stats))


@job
def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: dt.datetime = TRAINING_END,
) -> DataFrame:
    """Train the delivery time model and score orders placed on or after the training cutoff."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/delivery_days_model"
    days = col("delivery_days")
    legs = materialize(order_legs(open_tables(spark, data_dir)))
    legs = legs.withColumn("label", when(days >= 0, days))
    train_legs = legs.where(legs.label.isNotNull() & (col(DELIVERED) < training_end))
    train_delivery_days(train_legs, model_dir)

    predictions = predict_delivery_days(
        legs.where(col(PURCHASED) >= training_end), model_dir
    )
    predictions = predictions.withColumnRenamed("label", "actual_days")
    predictions = save_table(predictions, f"{model_dir}/predictions")
    # The exact median keeps one counter per distinct number of days, so memory use is bounded.
    median = (
        train_legs.select("order_id", "label")
        .distinct()
        .agg(F.median("label"))
        .scalar()
    )
    eval_df = predictions.withColumn("baseline", median)
    report_metrics(
        error_metrics(eval_df, "actual_days", "predicted_days", "baseline"), model_dir
    )
    return predictions


@job
def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: dt.datetime = TRAINING_END,
) -> DataFrame:
    """Train the late-delivery model and score orders placed on or after the training cutoff."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/late_delivery_model"
    legs = order_legs(open_tables(spark, data_dir)).where(
        col("promised_days").isNotNull()
    )
    legs = materialize(legs.withColumn("label", col("was_late")))
    is_before_cutoff = col(PURCHASED) < training_end
    train_late_risk(
        legs.where(is_before_cutoff & (col(DELIVERED) < training_end)), model_dir
    )

    predictions = predict_late_risk(legs.where(~is_before_cutoff), model_dir)
    predictions = predictions.withColumnRenamed("label", "was_late")
    predictions = save_table(predictions, f"{model_dir}/predictions")
    report_metrics(ranking_metrics(predictions, "was_late", "late_risk"), model_dir)
    return predictions
