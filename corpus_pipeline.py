"""Build packed training sequences from raw documents: classify, filter, deduplicate, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the input data
directory. Every stage except the last preserves the document schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stallworks.llm.frames import nest_rows, spread, unnest_rows
from stallworks.llm.jaccard_join import drop_near_duplicates
from stallworks.llm.kept_stages import StageCheckpoints, stage_funnel
from stallworks.llm.mixing import cycled_weights, plan_mixture, repeat_documents
from stallworks.llm.packing import assemble_sequences, pack_documents
from stallworks.llm.quality_classifier import filter_by_quality, fit_quality_model
from stallworks.llm.quality_rules import filter_by_rules
from stallworks.llm.queries import SOURCE_WEIGHT_CYCLE, read_table, training_labels
from stallworks.llm.words import word_count
from stallworks.scratch import RollingCheckpoint
from stallworks.session import build_session

SEQUENCE_LENGTH = 2048


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labels and drop documents it predicts as low quality."""
    docs = spread(docs)
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any of the standard quality rules."""
    return filter_by_rules(spread(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ID."""
    mixture_plan = plan_mixture(
        nest_rows(docs),
        cycled_weights(docs, SOURCE_WEIGHT_CYCLE),
        size=word_count(col("row.text")),
        id_column="row.doc_id",
        source_column="row.source",
    )
    return unnest_rows(
        repeat_documents(mixture_plan.select("row", "copies"), id_column="row.doc_id")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequence segments, with token IDs and their CRC32 checksum."""
    return pack_documents(docs, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("jaccard_join", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed to shared storage, so losing an executor only recomputes
    the current stage. Each checkpoint is released as soon as the next one is written.
    """
    checkpoint = RollingCheckpoint(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpoint.advance(lambda docs: stage(spark, docs, sf_dir))
    return checkpoint.rows


def run_or_resume(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint every stage in `work_dir` and return the outputs by stage name.

    Stages that a previous run completed on the same input files are skipped.
    """
    docs = read_table(spark, data_dir, "documents")
    checkpoints = StageCheckpoints(
        work_dir, [docs, read_table(spark, data_dir, "labels")]
    )
    for name, stage in STAGES:
        docs = checkpoints.result(name, lambda: stage(spark, docs, data_dir))
    return checkpoints.results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the assembled, padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if args.work:
        results = run_or_resume(spark, args.data, args.work)
        _, segments = results.popitem()
        stage_funnel(
            {"input": read_table(spark, args.data, "documents"), **results}
        ).show()
    else:
        segments = run(spark, args.data)
    assemble_sequences(segments, pad_to=SEQUENCE_LENGTH).write.parquet(args.output)


if __name__ == "__main__":
    main()
