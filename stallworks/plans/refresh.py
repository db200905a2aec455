"""Monthly refresh pipeline: raw CSV to lake, lake to warehouse, then model builds and tests."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from stallworks.jobs import job
from stallworks.plans.warehouse import Warehouse
from stallworks.quality.checks import TEST_KEY
from stallworks.reports.dashboard import build_dashboard_metrics
from stallworks.scratch import resolve_output_folder
from stallworks.sources.csv_files import read_export
from stallworks.sources.lake import Lake
from stallworks.sources.parquet import read_input
from stallworks.sources.raw_zone import unpack_for_reading
from stallworks.sources.store import Store

log = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{time.strftime('%Y%m%d-%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Refresh:
    """A resumable run of the refresh pipeline.

    Each stage fully overwrites its output and writes a completion marker to the warehouse.
    Rerunning the same `run_id`, from any process, resumes at the first unfinished stage.
    `files` and `allow_missing` are passed to `read_export`, and `before_table` to `load_sources`.
    """

    raw_dir: str
    lake: Lake
    warehouse: Warehouse
    run_id: str = field(default_factory=new_run_id)
    files: Mapping[str, str] | None = None
    before_table: Callable[[str], None] | None = None
    allow_missing: bool = False

    def run(self, retries: int = 1, retry_delay_seconds: float = 0) -> DataFrame:
        """Run the unfinished stages in order and return the test report.

        A failed stage is retried up to `retries` times before its error is raised; missing files
        fail immediately. Data test failures do not raise here, since retrying cannot fix them.
        See `raise_on_failures`.
        """
        stages = {
            "lake": self._publish,
            "warehouse": self._load,
            "models": self._build_and_test,
        }
        finished = self.finished_stages()
        for name, stage in stages.items():
            if name not in finished:
                _attempt(name, stage, retries, retry_delay_seconds)
                self._store.touch(f"{self._journal}/{name}")
        return self.warehouse.attach().test_report()

    def finished_stages(self) -> set[str]:
        """Return the names of the stages this run has completed."""
        return {marker.name for marker in self._store.entries(self._journal)}

    @property
    def _journal(self) -> str:
        return f"{self.warehouse.location}/runs/{self.run_id}"

    @property
    def _store(self) -> Store:
        return Store(self.warehouse.spark, self.warehouse.location)

    def _publish(self) -> None:
        export = read_export(
            self.lake.spark, self.raw_dir, self.files, self.allow_missing
        )
        self.lake.publish(export)

    def _load(self) -> None:
        self.warehouse.load_sources(self.lake.tables(), self.before_table)

    def _build_and_test(self) -> None:
        self.warehouse.attach().build_models()
        self.warehouse.run_tests()


def _attempt(
    name: str, stage: Callable[[], None], retries: int, delay_seconds: float
) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            log.info("running stage %s", name)
            return stage()
        except Exception as error:
            if not retries_left or isinstance(error, FileNotFoundError):
                raise
            log.warning("stage %s failed and will be tried again: %s", name, error)
            time.sleep(delay_seconds)


@job
def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse from a raw CSV export; return dashboard metrics and test failures."""
    refresh = _create_refresh_from_delivery(spark, data_dir, output_dir)
    test_failures = refresh.run().select(
        lit("test_failures"), concat_ws(".", *TEST_KEY), col("failures").cast("double")
    )
    return build_dashboard_metrics(refresh.warehouse).union(test_failures)


@job
def warehouse_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: str = "shop_orders",
) -> DataFrame:
    """Test recovery: inject a load failure at one table, retry, and return the order fact table."""
    pending_failures = {stop_at}

    def fail_once(table: str) -> None:
        if table in pending_failures:
            pending_failures.remove(table)
            raise InterruptedError(f"the recovery drill stopped the load at {table}")

    refresh = _create_refresh_from_delivery(spark, data_dir, output_dir, fail_once)
    refresh.run(retries=1)
    return refresh.warehouse["fct_orders"]


def _create_refresh_from_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    before_table: Callable[[str], None] | None = None,
) -> Refresh:
    raw_dir = unpack_for_reading(read_input(spark, data_dir, "raw_csv"))
    lake = Lake(spark, f"{resolve_output_folder(spark, output_dir)}/lake")
    warehouse = Warehouse.for_job(spark, output_dir)
    return Refresh(
        raw_dir, lake, warehouse, before_table=before_table, allow_missing=True
    )
