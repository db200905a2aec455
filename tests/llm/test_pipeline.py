from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

import corpus_pipeline
from corpus_pipeline import STAGES, main, run, run_or_resume
from stallworks.llm.jaccard_join import similar_documents
from stallworks.llm.kept_stages import StageCheckpoints, stage_funnel
from stallworks.llm.packing import pack_documents
from stallworks.scratch import SHARED_FOLDER_SETTING, materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "kept",
    "fingerprint",
    "size",
    "copies",
    "epoch",
    "turn",
    "offset",
)

CLEAN = [(n, prose(n, 100 + n, 10**6), "ab"[n % 2]) for n in range(60)]
CLEAN_EDGE_CASES = [
    (60, prose(60, 20_000, 10**6), None),
    (None, prose(61, 120, 10**6), "a"),
]
# Deliberately corrupted documents, half of which are labelled.
SPAM = [(n, prose(n, 100, 10**6).replace(" ", "!! "), "a") for n in range(100, 140)]
TOO_SHORT = [(200, prose(200, 45, 10**6), "a")]
DUPLICATES = [
    CLEAN[0],
    (300, CLEAN[1][1], "a"),
    (301, CLEAN[2][1] + " postscript", "b"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = [(400 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [*CLEAN, *CLEAN_EDGE_CASES, *SPAM, *TOO_SHORT, *DUPLICATES, *edge_case_rows]
    docs = with_extra_columns(spark.createDataFrame(rows, SCHEMA), *CONFLICTING_COLUMNS)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, 1) for n in (*range(40), 200)] + [(n, 0) for n in range(100, 120)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def ids(docs: DataFrame) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    for result in results[1:-1]:
        assert (
            result.dtypes == results[0].dtypes and result.subtract(results[0]).isEmpty()
        )

    classified, rule_filtered, deduplicated, mixed = map(ids, results[1:-1])
    clean, duplicates = (
        Counter(row[0] for row in rows)
        for rows in (CLEAN + CLEAN_EDGE_CASES, DUPLICATES)
    )
    assert classified.keys().isdisjoint(row[0] for row in SPAM) and classified[200]
    assert rule_filtered == clean + duplicates
    assert deduplicated == clean
    # Weights 1, 2 and 3 target 1.2 epochs of "a", 2.4 of "b" and 0.7 of the long document.
    copies_by_source = {
        (source, mixed[doc_id]) for doc_id, _, source in CLEAN + CLEAN_EDGE_CASES
    }
    assert copies_by_source == {("a", 1), ("a", 2), ("b", 2), ("b", 3), (None, 1)}
    assert ids(results[-1].where("start = 0")) == mixed


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in STAGES:
        assert stage(
            spark, materialize(spark.createDataFrame([], SCHEMA)), corpus_dir
        ).isEmpty()


def test_run_removes_intermediate_files_from_shared_dir(spark, tiny_dir):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_files = set(shared_dir.rglob("*.parquet"))
    chunks_df = run(spark, tiny_dir)
    assert chunks_df.count() > 100
    assert {
        file.as_uri() for file in set(shared_dir.rglob("*.parquet")) - existing_files
    } == {*chunks_df.inputFiles()}


def test_cli_writes_padded_sequences(spark, corpus_dir, tmp_path):
    main([f"--data={corpus_dir}", f"--output={tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert {len(row.token_ids) for row in sequences} == {4 * 2048}


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, corpus_dir, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, data_dir):
        return docs.where("doc_id < 30 OR raise_error('the application dies') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*STAGES[:3], (STAGES[3][0], failing_stage)]
    )
    with pytest.raises(SparkRuntimeException, match="the application dies"):
        run_or_resume(spark, corpus_dir, f"{tmp_path}/work")

    completed_stages = [(name, failing_stage) for name, _ in STAGES[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + STAGES[3:])
    main(
        [
            f"--data={corpus_dir}",
            f"--output={tmp_path}/sequences",
            f"--work={tmp_path}/work",
        ]
    )
    assert f"jaccard_join|{len(CLEAN + CLEAN_EDGE_CASES):9}|" in capsys.readouterr().out

    monkeypatch.undo()
    resumed_df = run_or_resume(spark, corpus_dir, f"{tmp_path}/work")["packing"]
    assert_same_rows(resumed_df, run(spark, corpus_dir))


def test_checkpoints_are_invalidated_when_inputs_change(spark, tmp_path):
    for texts, expected in (([], (0, 0)), (["one", None], (2, 3)), (["é"], (3, 5))):
        documents(spark, texts).write.mode("append").parquet(f"{tmp_path}/documents")
        docs = spark.read.parquet(f"{tmp_path}/documents")
        checkpoints = StageCheckpoints(f"{tmp_path}/work", [docs])
        checkpoints.result("copy", lambda: docs)
        assert_same_rows(stage_funnel(checkpoints.results), [("copy", *expected)])


@pytest.mark.parametrize("operator", [pack_documents, similar_documents])
def test_task_retries_do_not_change_results(spark, operator):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    docs = documents(spark, [text for _, text, _ in CLEAN + DUPLICATES])
    assert_same_rows(operator(docs.mapInArrow(fail_once, docs.schema)), operator(docs))
