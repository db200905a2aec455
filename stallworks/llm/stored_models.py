"""Save and load fitted models as Parquet so training and scoring can run as separate jobs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from stallworks.llm.additive_model import AdditiveModel, Term
from stallworks.llm.language_model import LanguageModel, Vocabulary, most_frequent
from stallworks.llm.maxent import FAN_OUT, FactoredSoftmax
from stallworks.llm.quality_classifier import FEATURES

_TERMS_SCHEMA = (
    "features array<string>, edges array<array<double>>, log_odds array<double>"
)


def save_quality_model(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Save the model to a new `path`: one row per lookup table, plus one for the intercept."""
    rows = [([], [], [model.intercept])]
    for term in model.terms:
        feature_names = [FEATURES[i] for i in term.features]
        edges = [bin_edges.tolist() for bin_edges in term.edges]
        rows.append((feature_names, edges, term.table.ravel().tolist()))
    spark.createDataFrame(rows, _TERMS_SCHEMA).coalesce(1).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load a model saved by `save_quality_model`."""

    def build_term(
        feature_names: list[str], edges: list[list[float]], log_odds: list[float]
    ) -> Term:
        table = np.reshape(log_odds, [len(bin_edges) + 1 for bin_edges in edges])
        return Term(
            tuple(map(FEATURES.index, feature_names)),
            tuple(map(np.array, edges)),
            table,
        )

    intercept_row, *term_rows = sorted(
        spark.read.schema(_TERMS_SCHEMA).parquet(path).collect()
    )
    return AdditiveModel(
        intercept_row.log_odds[0], [build_term(*row) for row in term_rows]
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model to `<path>/counts` and `<path>/parameters`, which must not already exist."""
    vocabulary = model.vocabulary
    parameters = {
        "head_words": vocabulary.head.num_rows,
        "slot_mass": vocabulary.slot_mass,
        "tokens": vocabulary.tokens,
        "distinct": vocabulary.distinct,
        "smoothing": vocabulary.smoothing,
        **{name: array.ravel() for name, array in model.softmax._asdict().items()},
    }
    vocabulary.counts.write.parquet(f"{path}/counts")
    spark.createDataFrame(pa.Table.from_pylist([parameters])).write.parquet(
        f"{path}/parameters"
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by `save_language_model`."""
    counts, parameters = (
        spark.read.parquet(f"{path}/{name}") for name in ("counts", "parameters")
    )
    parameters = parameters.toArrow()
    head_words, *vocabulary_args = (
        parameters[name][0].as_py()
        for name in ("head_words", "tokens", "distinct", "smoothing")
    )
    slot_mass, prior, weights, squares = (
        np.array(parameters[name][0].values)
        for name in ("slot_mass", *FactoredSoftmax._fields)
    )
    return LanguageModel(
        Vocabulary(
            counts, most_frequent(counts, head_words), slot_mass, *vocabulary_args
        ),
        FactoredSoftmax(
            prior.reshape(-1, FAN_OUT), weights.reshape(-1, FAN_OUT), squares
        ),
    )
