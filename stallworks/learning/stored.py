"""Model persistence, so that training and scoring can run as separate jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame


def save_model(folder: str, *stages: Transformer) -> None:
    """Save fitted stages as a pipeline model at `<folder>/model`."""
    PipelineModel(list(stages)).write().overwrite().save(f"{folder}/model")


def apply_model(folder: str, df: DataFrame) -> DataFrame:
    """Transform `df` with the model that `save_model` wrote to `folder`."""
    return PipelineModel.load(f"{folder}/model").transform(df)


def constant_prediction(value_sql: str) -> Transformer:
    """Return a fallback model that predicts a constant, for degenerate training data."""
    return SQLTransformer(
        statement=f"SELECT *, {value_sql} AS prediction FROM __THIS__"
    )


def positive_probability(scored: DataFrame) -> Column:
    """Return the positive-class probability from a classifier or a `constant_prediction`."""
    if "probability" in scored.columns:
        return vector_to_array(scored["probability"])[1]
    return scored["prediction"]
