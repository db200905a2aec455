"""Tests for session configuration, concurrent actions and scratch space."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from stallworks.models.changes import orders_upsert
from stallworks.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from stallworks.session import run_concurrently
from tests.support import assert_same_rows, create_session_with_conf, run_reference_sql


@pytest.fixture
def shared_folder(spark) -> Path:
    return Path(spark.conf.get(SHARED_FOLDER_SETTING))


def test_explicit_session_conf_is_preserved(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.parquet.outputTimestampType": "INT96"}
    )
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(counts) == [3, 6]


def test_materialize_writes_to_shared_folder(spark, shared_folder):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(shared_folder) in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside"))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda name: Path(create_scratch_folder(spark, name)), ["inside"]
        )
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_job_with_output_folder_cleans_up_scratch(
    spark, tiny_dir, shared_folder, tmp_path
):
    paths_before = set(shared_folder.iterdir())
    orders_df = orders_upsert(spark, tiny_dir, str(tmp_path))
    assert set(shared_folder.iterdir()) == paths_before
    assert_same_rows(orders_df, run_reference_sql(tiny_dir, "orders_upsert"))


def test_create_scratch_folder_raises_on_cluster_without_shared_folder():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(mock_spark, "rows")
