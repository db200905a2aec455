"""Review score analysis by delivery delay and comment terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, avg, col, count, count_if, explode

from stallworks.functions.text import words
from stallworks.jobs import job
from stallworks.models.staging import filter_valid_rows
from stallworks.models.tables import open_tables
from stallworks.reports.logistics import delay_days

LOW_SCORE_THRESHOLD = 2


def tokenize_comments() -> Column:
    """Tokenize a review's title and message into words."""
    return words("review_comment_title", "review_comment_message")


def is_low(score_column: str = "review_score") -> Column:
    """Return whether the score is at or below `LOW_SCORE_THRESHOLD`, marking a negative review."""
    return col(score_column) <= LOW_SCORE_THRESHOLD


def aggregate_scores_by_delay(order_facts: DataFrame) -> DataFrame:
    """Aggregate scores by days of delay, weighting orders equally regardless of review count."""
    return order_facts.groupBy(delay_days().alias("delay_days")).agg(
        count("*").alias("order_count"),
        count("avg_review_score").alias("reviewed_count"),
        avg("avg_review_score").alias("mean_score"),
        avg(is_low("avg_review_score").cast("int")).alias("low_share"),
    )


def aggregate_scores_by_term(
    source_reviews: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Aggregate review scores for each term that appears in at least `min_reviews` reviews."""
    return (
        filter_valid_rows("stg_order_reviews", source_reviews)
        .select("review_score", array_distinct(tokenize_comments()).alias("terms"))
        .select("review_score", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count("*").alias("review_count"),
            count_if(is_low()).alias("low_count"),
            avg("review_score").alias("avg_score"),
        )
        .where(col("review_count") >= min_reviews)
    )


@job
def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by days delivered before or after the estimated date."""
    return aggregate_scores_by_delay(open_tables(spark, data_dir)["fct_orders"])


@job
def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scores by review comment term to identify terms associated with low scores."""
    return aggregate_scores_by_term(open_tables(spark, data_dir)["order_reviews"])
