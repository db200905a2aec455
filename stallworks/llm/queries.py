"""Corpus queries that run each operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, expr, inline, length, lit

from stallworks.llm.frames import spread, text_or_empty
from stallworks.llm.html_extraction import extract_main_text
from stallworks.llm.jaccard_join import similar_documents
from stallworks.llm.language_model import score_documents, train_language_model
from stallworks.llm.mixing import cycled_weights, plan_mixture
from stallworks.llm.packing import pack_documents
from stallworks.llm.quality_classifier import classify_quality, fit_quality_model
from stallworks.llm.quality_rules import apply_rules, text_metrics
from stallworks.llm.sharding import assign_shards, fit_shard_tree, stored_size
from stallworks.llm.top_k_search import quantize, top_k_inner_products
from stallworks.session import configure

SOURCE_WEIGHT_CYCLE = (1, 2, 3)

# Each row holds a full document, so Spark's default batch sizes would use a lot of executor memory.
CORPUS_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, applying defaults for any unset session configs."""
    for key, value in CORPUS_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds` hash-based folds."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out(5))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"))
    crc = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, repeating each at most three times."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixture = plan_mixture(spread(docs), cycled_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mixture.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with metrics for the main rules."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    metrics = inline(array(text_metrics(text_or_empty("text"))))
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (
        apply_rules(docs)
        .select("doc_id", metrics, col("kept").alias("passed"))
        .withColumns({"base_failed": base_failed, "kept": col("passed")})
        .drop("passed")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out(10)))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels and score how likely each document is to be high quality."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    scored = classify_quality(
        docs, fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal byte size, clustered by language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    tree = fit_shard_tree(docs, ["lang", "source", "n_chars"], shards=16)
    return assign_shards(docs, tree).select(
        "doc_id",
        stored_size(col("text")).alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)
