"""Topic modelling of review comments with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    row_number,
    size,
    sort_array,
    struct,
)

from stallworks.jobs import job
from stallworks.learning.stored import save_model
from stallworks.models.staging import filter_valid_rows
from stallworks.models.tables import open_tables
from stallworks.operators.joins import lookup_join
from stallworks.reports.reviews import tokenize_comments, is_low
from stallworks.scratch import materialize, resolve_output_folder
from stallworks.sources.parquet import save_table

TOP_TERMS_PER_TOPIC = 8

_TERMS_WITH_FALLBACK_SQL = (
    "SELECT *, if(size(telling) > 0, telling, words) AS terms FROM __THIS__"
)


def find_stop_words(comments: DataFrame, max_term_share: float) -> list[str]:
    """Return words found in over `max_term_share` of comments, as language-independent stop words.

    The result size is bounded by the average words per comment divided by `max_term_share`.
    """
    by_word = comments.select(explode(array_distinct("words")).alias("word")).groupBy(
        "word"
    )
    frequent_words = by_word.count().where(
        col("count") > max_term_share * comments.count()
    )
    return sorted(row.word for row in frequent_words.collect())


def with_topics(
    comments: DataFrame,
    folder: str,
    topics: int,
    max_term_share: float,
    hash_buckets: int,
    passes: int,
) -> DataFrame:
    """Fit and save an LDA model on `words`; add each comment's `terms` and dominant `topic_no`.

    Every pass uses all comments. Terms are hashed, so the model size is fixed and rare terms are
    not dropped. A comment that contains only stop words keeps them as its terms.
    """
    if comments.isEmpty():
        return comments.selectExpr("*", "words AS terms", "int(NULL) AS topic_no")
    stop_words = find_stop_words(comments, max_term_share)
    stages = [
        StopWordsRemover(inputCol="words", outputCol="telling", stopWords=stop_words),
        SQLTransformer(statement=_TERMS_WITH_FALLBACK_SQL),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=hash_buckets),
    ]
    documents = comments
    for stage in stages:
        documents = stage.transform(documents)
    # Weight on empty hash buckets would collapse all topics into the largest one. To avoid this,
    # scale the prior by bucket occupancy and let the first pass fully replace the random weights.
    vocab_size = comments.select(explode("words")).distinct().count()
    prior = min(1.0, vocab_size / hash_buckets) / topics
    lda = LDA(
        k=topics, maxIter=passes, subsamplingRate=1.0, learningOffset=1e-6, seed=0
    )
    model = lda.setTopicConcentration(prior).fit(documents)
    save_model(folder, *stages, model)

    dominant_topic = array_position("shares", array_max("shares")).cast("int")
    return (
        model.transform(documents)
        .withColumn("shares", vector_to_array("topicDistribution"))
        .select(*comments.columns, "terms", dominant_topic.alias("topic_no"))
    )


def topic_names(comments: DataFrame) -> DataFrame:
    """Return the `top_terms` per `topic_no`: those frequent in its comments and rare elsewhere."""
    terms = comments.select("topic_no", explode("terms").alias("term"))
    counts = terms.groupBy("topic_no", "term").count()
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    relevance = col("count") * (col("count") / col("total"))
    rank = row_number().over(
        Window.partitionBy("topic_no").orderBy(relevance.desc(), "term")
    )
    ranked_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return (
        lookup_join(counts, totals, "term")
        .withColumn("rank", rank)
        .where(col("rank") <= TOP_TERMS_PER_TOPIC)
        .groupBy("topic_no")
        .agg(array_join(ranked_terms, " ").alias("top_terms"))
    )


@job
def review_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = 8,
    max_term_share: float = 0.1,
    hash_buckets: int = 1 << 16,
    passes: int = 20,
) -> DataFrame:
    """Extract topics from review comments and report each topic's review score statistics."""
    folder = f"{resolve_output_folder(spark, output_dir)}/review_topics"
    comments = materialize(
        filter_valid_rows(
            "stg_order_reviews", open_tables(spark, data_dir)["order_reviews"]
        )
        .select("review_score", tokenize_comments().alias("words"))
        .where(size("words") > 0)
    )
    assignments = materialize(
        with_topics(comments, folder, topics, max_term_share, hash_buckets, passes)
    )
    topic_stats = assignments.groupBy("topic_no").agg(
        count("*").alias("review_count"),
        count_if(is_low()).alias("low_count"),
        avg(is_low().cast("int")).alias("low_share"),
        avg("review_score").alias("avg_score"),
    )
    return save_table(
        topic_names(assignments).join(topic_stats, "topic_no"), f"{folder}/themes"
    )
