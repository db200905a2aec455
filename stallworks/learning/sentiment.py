"""Classify negative reviews from their text with naive Bayes, which trains in a single pass."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, avg, col, zeroifnull

from stallworks.jobs import job
from stallworks.learning.evaluation import TRAINING_END, ranking_metrics, report_metrics
from stallworks.learning.stored import (
    apply_model,
    constant_prediction,
    positive_probability,
    save_model,
)
from stallworks.models.staging import filter_valid_rows
from stallworks.models.tables import open_tables
from stallworks.reports.reviews import tokenize_comments, is_low
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table

# Words are hashed into this many features, so the model does not grow with the vocabulary.
WORD_FEATURES = 2**17

# Most features are empty. More smoothing would give them much of the minority class's weight.
SMOOTHING = 0.1


def commented_reviews(source_reviews: DataFrame) -> DataFrame:
    """Return distinct, valid reviews with a message and answer time, tokenized into `words`."""
    reviews = filter_valid_rows("stg_order_reviews", source_reviews).where(
        "review_comment_message IS NOT NULL AND review_answer_timestamp IS NOT NULL"
    )
    return reviews.distinct().select(
        "review_id",
        "order_id",
        "review_answer_timestamp",
        is_low().alias("is_low"),
        array_distinct(tokenize_comments()).alias("words"),
    )


def train_sentiment(reviews: DataFrame, folder: str) -> None:
    """Fit the model on the output of `commented_reviews` and save it in `folder`."""
    training = reviews.withColumn("label", col("is_low").cast("double"))
    low_score_rate = training.agg(zeroifnull(avg("label"))).first()[0]
    if 0 < low_score_rate < 1:
        hasher = HashingTF(
            numFeatures=WORD_FEATURES, inputCol="words", outputCol="features"
        )
        save_model(
            folder,
            hasher,
            NaiveBayes(smoothing=SMOOTHING).fit(hasher.transform(training)),
        )
    else:
        save_model(folder, constant_prediction(f"{low_score_rate}D"))


def predict_sentiment(reviews: DataFrame, folder: str) -> DataFrame:
    """Score each review with the model saved in `folder`, adding `low_probability`."""
    scored = apply_model(folder, reviews)
    return scored.select(
        *reviews.columns, positive_probability(scored).alias("low_probability")
    )


@job
def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: dt.datetime = TRAINING_END,
) -> DataFrame:
    """Train the sentiment classifier and score the reviews answered on or after `training_end`."""
    folder = f"{resolve_output_folder(spark, output_dir)}/review_sentiment_model"
    reviews = materialize(
        commented_reviews(open_tables(spark, data_dir)["order_reviews"])
    )
    is_training = col("review_answer_timestamp") < training_end
    train_sentiment(reviews.where(is_training), folder)

    predictions = predict_sentiment(reviews.where(~is_training), folder)
    predictions = predictions.drop("review_answer_timestamp", "words")
    predictions = save_table(predictions, f"{folder}/predictions")
    report_metrics(ranking_metrics(predictions, "is_low", "low_probability"), folder)
    return predictions
