"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, least, lit, stddev_pop, struct, when

from stallworks.jobs import job
from stallworks.models.tables import open_tables
from stallworks.operators.clustering import fit_centres, nearest_centre
from stallworks.reports.buyers import compute_rfm_metrics, get_buyer_orders
from stallworks.scratch import resolve_output_folder
from stallworks.sources.parquet import save_table

# Order count and spend are long-tailed; log-transform them so outliers do not dominate the fit.
RFM_FEATURES = {
    "recency": "recency_days",
    "frequency": "ln(order_count)",
    "monetary": "log1p(spend)",
}

# Convergence tolerance: the distance from a centre to its segment's mean, in standard deviations.
SEGMENT_TOLERANCE = 0.004


def with_scaled_features(rfm_metrics: DataFrame) -> DataFrame:
    """Add the `RFM_FEATURES`, scaled to zero mean and unit variance. Constant features become 0."""
    features = {name: expr(sql) for name, sql in RFM_FEATURES.items()}
    finite_values = (when(value < float("inf"), value) for value in features.values())
    stats = rfm_metrics.agg(
        *(
            struct(avg(v), stddev_pop(v), F.min(v) < F.max(v), F.max(v))
            for v in finite_values
        )
    ).first()
    return rfm_metrics.withColumns(
        {
            name: (
                (least(value, lit(max_value)) - mean) / stddev
                if has_variance
                else lit(0.0)
            )
            for (name, value), (mean, stddev, has_variance, max_value) in zip(
                features.items(), stats
            )
        }
    )


def segment_buyers(rfm_metrics: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add scaled features and a k-means `segment` to the output of `compute_rfm_metrics`."""
    feature_cols = list(RFM_FEATURES)
    buyers = with_scaled_features(rfm_metrics)
    points = buyers.select(*feature_cols, lit(1).alias("buyers"))
    centres = fit_centres(
        points, feature_cols, "buyers", num_segments, SEGMENT_TOLERANCE
    )
    return buyers.withColumn("segment", nearest_centre(feature_cols, centres)["number"])


@job
def buyer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments; save the assignments, segment sizes and feature means."""
    folder = resolve_output_folder(spark, output_dir)
    tables = open_tables(spark, data_dir)
    rfm_metrics = compute_rfm_metrics(
        get_buyer_orders(tables), tables["stg_order_payments"]
    )
    buyers = save_table(segment_buyers(rfm_metrics), f"{folder}/buyer_segments")
    profiles = buyers.groupBy("segment").agg(
        count("*").alias("buyer_count"),
        *(avg(name).alias(name) for name in RFM_FEATURES),
    )
    save_table(profiles, f"{folder}/segment_profiles")
    return buyers.drop(*RFM_FEATURES)
