"""Evaluate a model on holdout data and save the metrics alongside it."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, bool_or, col, count, when

from stallworks.sources.parquet import save_table

# Default train/test cutoff: models are trained on earlier data and evaluated on later data.
TRAINING_END = dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc)

log = logging.getLogger(__name__)


def report_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Save a single-row metrics DataFrame to `<model_dir>/metrics` and log it."""
    saved_metrics = save_table(metrics, f"{model_dir}/metrics")
    if log.isEnabledFor(logging.INFO):
        log.info("metrics of %s: %s", model_dir, saved_metrics.first().asDict())


def ranking_metrics(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute ROC AUC: the fraction of positive-negative pairs where the positive scores higher.

    Ties count as half. The metric is computed by sorting rather than by enumerating pairs.
    """
    eval_df = predictions.where(col(label_col).isNotNull())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="label", numBins=0
    )
    auc = evaluator.evaluate(eval_df.withColumn("label", col(label_col).cast("double")))
    has_both_classes = bool_or(label_col) & ~bool_and(label_col)
    return eval_df.agg(
        count("*").alias("judged_rows"),
        when(has_both_classes, auc).alias("ordered_pair_share"),
    )


def error_metrics(
    predictions: DataFrame, actual: str, predicted: str, baseline: str
) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a baseline over labelled rows."""
    return predictions.agg(
        count(actual).alias("judged_rows"),
        avg(F.abs(col(actual) - col(predicted))).alias("mean_absolute_error"),
        avg(F.abs(col(actual) - col(baseline))).alias("baseline_mean_absolute_error"),
    )
