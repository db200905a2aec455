"""Checkpoint each pipeline stage so that a run can resume after an application failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from stallworks.operators.counts import union_all
from stallworks.scratch import scratch_scope
from stallworks.sources.store import Store

FINISHED_MARKER = "_FINISHED"


class StageCheckpoints:
    """Checkpoint the stage `results` for file-backed `inputs` in a subdirectory of `work_dir`.

    The subdirectory is keyed by the paths, sizes and modification times of the input files, so
    changing the inputs invalidates the checkpoints. Changing a stage does not: use a new `work_dir`
    in that case. Each attempt writes to its own directory and is valid only once its completion
    marker exists. Nothing is ever deleted.
    """

    def __init__(self, work_dir: str, inputs: Sequence[DataFrame]) -> None:
        self._spark = inputs[0].sparkSession
        self._folder = f"{work_dir}/inputs-{_files_digest(inputs)}"
        self._store = Store(self._spark, work_dir)
        self.results: dict[str, DataFrame] = {}

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load the next stage's checkpoint, computing it first if no run has completed it."""
        stage_dir = f"{self._folder}/{len(self.results) + 1}-{name}"
        path = self._finished_attempt(stage_dir) or self._attempt(stage_dir, compute)
        self.results[name] = self._spark.read.parquet(path)
        return self.results[name]

    def _finished_attempt(self, stage_dir: str) -> str | None:
        paths = (attempt.path for attempt in self._store.entries(stage_dir))
        return next(
            (p for p in paths if self._store.exists(f"{p}/{FINISHED_MARKER}")), None
        )

    def _attempt(self, stage_dir: str, compute: Callable[[], DataFrame]) -> str:
        path = self._store.own_folder(stage_dir, "attempt").path
        with scratch_scope(self._spark):
            compute().write.mode("append").parquet(path)
        self._store.touch(f"{path}/{FINISHED_MARKER}")
        return path


def stage_funnel(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `documents` and `text_bytes` output by each `stage`, in order; 0 if empty."""
    counts = (
        docs.agg(
            lit(stage_index).alias("number"),
            lit(name).alias("stage"),
            count("*").alias("documents"),
            zeroifnull(F.sum(octet_length("text"))).alias("text_bytes"),
        )
        for stage_index, (name, docs) in enumerate(results.items())
    )
    return union_all(counts).orderBy("number").drop("number")


def _files_digest(tables: Sequence[DataFrame]) -> str:
    fields = [
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    ]
    files = union_all(table.select(*fields) for table in tables).distinct()
    return f"{(files.agg(bit_xor(xxhash64('*'))).first()[0] or 0) % 2**64:016x}"
