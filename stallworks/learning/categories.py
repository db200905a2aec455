"""Predict a product's category from its size, weight and numeric listing attributes.

These features are roughly log-normal within a category, so the model is Gaussian naive Bayes
on the log-transformed values. Training takes a single aggregation.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, nullif, percentile_approx, right

from stallworks.jobs import job
from stallworks.learning.evaluation import report_metrics
from stallworks.learning.stored import apply_model, constant_prediction, save_model
from stallworks.models.tables import open_tables
from stallworks.operators.counts import filter_unique_key_rows
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table
from stallworks.sources.schemas import SOURCE_SCHEMAS, TEXT

NUMERIC_FEATURES = [
    field.name for field in SOURCE_SCHEMAS["products"] if field.dataType != TEXT
]

# Labelled products with one of these ID suffixes are held out for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def labelled_products(products: DataFrame) -> DataFrame:
    """Return products with a unique ID, their features and `actual_category` (null if missing)."""
    category = nullif("product_category_name", lit("")).alias("actual_category")
    return filter_unique_key_rows(products, "product_id").select(
        "product_id", category, *NUMERIC_FEATURES
    )


def train_categories(products: DataFrame, model_dir: str) -> None:
    """Fit and save the model on `labelled_products` rows that have a category."""
    if products.isEmpty():
        save_model(model_dir, constant_prediction("CAST(NULL AS STRING)"))
        return
    scaler = _fit_scaler(products)
    assembler = VectorAssembler(
        inputCols=[f"log_{name}" for name in NUMERIC_FEATURES], outputCol="features"
    )
    indexer = StringIndexer(inputCol="actual_category", outputCol="label").fit(products)
    train_df = assembler.transform(scaler.transform(indexer.transform(products)))
    classifier = NaiveBayes(modelType="gaussian", predictionCol="category_no").fit(
        train_df
    )
    decoder = IndexToString(
        inputCol="category_no", outputCol="prediction", labels=indexer.labels
    )
    save_model(model_dir, scaler, assembler, classifier, decoder)


def predict_categories(products: DataFrame, model_dir: str) -> DataFrame:
    """Return each product's actual and predicted category, using the model in `model_dir`."""
    scored = apply_model(model_dir, products)
    return scored.selectExpr(
        "product_id", "actual_category", "prediction AS predicted_category"
    )


def _fit_scaler(products: DataFrame) -> SQLTransformer:
    """Fit a log transform that imputes invalid values with the median and clips outliers."""
    log_exprs = {
        name: f"ln(nanvl(CAST({name} AS DOUBLE), NULL))" for name in NUMERIC_FEATURES
    }
    feature_quantiles = products.agg(
        *(
            percentile_approx(F.expr(expr), [0.002, 0.5, 0.998])
            for expr in log_exprs.values()
        )
    ).first()
    columns = []
    for (name, expr), quantiles in zip(log_exprs.items(), feature_quantiles):
        low, median, high = (f"double('{value}')" for value in quantiles or (0, 0, 0))
        columns.append(
            f"least(greatest(coalesce({expr}, {median}), {low}), {high}) AS log_{name}"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


@job
def product_category_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict categories for unlabelled and holdout products, and report holdout accuracy."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/product_category_model"
    products = materialize(labelled_products(open_tables(spark, data_dir)["products"]))
    actual = col("actual_category")
    to_predict = actual.isNull() | right("product_id", lit(1)).isin(
        *HOLDOUT_ID_SUFFIXES
    )
    train_categories(products.where(~to_predict), model_dir)

    predictions = predict_categories(products.where(to_predict), model_dir)
    predictions = save_table(predictions, f"{model_dir}/predictions")
    accuracy = avg((actual == col("predicted_category")).cast("int")).alias("accuracy")
    report_metrics(
        predictions.agg(count(actual).alias("judged_rows"), accuracy), model_dir
    )
    return predictions
