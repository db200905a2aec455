"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stallworks.session import is_single_node
from stallworks.sources.store import ManagedFolder, Store

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_fallback_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder accessible to every executor.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    scope = _scope.get()
    if scope is None:
        return _create_temp_folder(spark, _resolve_shared_folder(spark), prefix)
    folder = f"{scope}/{prefix}-{uuid.uuid4().hex}"
    Store(spark, scope).make_folder(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the `with` block when it exits."""
    root = _resolve_shared_folder(spark)
    with Store(spark, root).work_folder(root) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a temporary folder deleted at application exit."""
    if output_dir:
        return output_dir.rstrip("/")
    return _create_temp_folder(spark, _resolve_shared_folder(spark), "output")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using `spark` if given.

    This durably truncates the lineage and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    return _write_and_clean_up(spark, compute, create_scratch_folder(spark, "rows"))


class RollingCheckpoint:
    """An iteratively updated DataFrame that keeps only its latest checkpoint in scratch space."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = df
        self._spark = df.sparkSession
        self._parent = create_scratch_folder(self._spark, "relay")
        self._latest: ManagedFolder | None = None

    def advance(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `transform` and checkpoint the result. Earlier checkpoints become unreadable."""
        folder = Store(self._spark, self._parent).own_folder(self._parent, "rows")
        self.rows = _write_and_clean_up(
            self._spark, lambda: transform(self.rows), folder.path
        )
        if self._latest is not None:
            self._latest.remove()
        self._latest = folder
        return self.rows


def _write_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    with scratch_scope(spark):
        df = compute()
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    Store(spark, parent).make_folder_until_exit(folder)
    return folder


def _resolve_shared_folder(spark: SparkSession) -> str:
    with _fallback_lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_single_node(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _create_temp_folder(
            spark, f"file://{tempfile.gettempdir()}", "stallworks"
        )
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir()
