from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallworks.operators.sizes import ROWS_PER_TASK_SETTING
from stallworks.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import create_session_with_conf, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a shared SparkSession that retries each failed task once.

    The time zone is deliberately far from UTC, since results must not depend on it.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "stallworks-tests",
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session with low thresholds, so small inputs exercise the large-data code paths.

    Automatic broadcast joins and shuffle partition coalescing are disabled, and hot keys, large
    groups and large files are split.
    """
    return create_session_with_conf(
        spark,
        {
            ROWS_PER_TASK_SETTING: "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@pytest.fixture(params=["spark", "crowded"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
