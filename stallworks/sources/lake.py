"""Data lake storage for the source tables: typed Parquet, one directory per table."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallworks.jobs import job
from stallworks.operators.counts import null_counts, row_counts
from stallworks.scratch import resolve_output_folder
from stallworks.session import run_concurrently
from stallworks.sources.csv_files import read_csv_table, read_export
from stallworks.sources.parquet import read_input, save_table
from stallworks.sources.raw_zone import unpack_for_reading
from stallworks.sources.schemas import SOURCE_TABLES
from stallworks.sources.store import ManagedFolder, Store

PUBLISHED_MARKER = "_PUBLISHED"


def read_delivered_export(delivery: DataFrame) -> dict[str, DataFrame]:
    """Land a delivery and return all typed source tables. Tables with no files are empty."""
    return read_export(
        delivery.sparkSession, unpack_for_reading(delivery), allow_missing=True
    )


def write_folders(
    spark: SparkSession, tables: Mapping[str, DataFrame], processed_dir: str
) -> dict[str, DataFrame]:
    """Overwrite `<processed_dir>/<table>` for each table and read the tables back."""
    saved_dfs = run_concurrently(
        spark, lambda name: save_table(tables[name], f"{processed_dir}/{name}"), tables
    )
    return dict(zip(tables, saved_dfs))


def convert_export(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    files: Mapping[str, str] | None = None,
    allow_missing: bool = False,
) -> dict[str, DataFrame]:
    """Load tables with `read_export` and write them as Parquet to `<processed_dir>/<table>`."""
    return write_folders(
        spark, read_export(spark, raw_dir, files, allow_missing), processed_dir
    )


class Lake:
    """A set of Parquet tables published atomically, safe for concurrent readers.

    Each publish writes a new release directory, then a commit marker. Readers use the latest
    committed release, so they never see missing data, a partial export, or a mix of two exports.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._store = Store(spark, location)
        self._own_releases: dict[str, ManagedFolder] = {}

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Replace the lake's contents with `tables` and return the new release's path."""
        version = max((version for version, _ in self._releases()), default=0) + 1
        release = self._store.own_folder(self.location, f"release-{version:06d}")
        self._own_releases[release.path] = release
        write_folders(self.spark, tables, release.path)
        self._store.touch(f"{release.path}/{PUBLISHED_MARKER}")
        return release.path

    def current_release(self) -> str:
        """Return the path of the latest published release."""
        for _, release in reversed(self._releases()):
            if self._is_published(release):
                return release
        raise FileNotFoundError(f"nothing has been published to {self.location}")

    def tables(self) -> dict[str, DataFrame]:
        """Read the published tables, inferring each schema from its Parquet files."""
        release = self.current_release()
        table_names = [entry.name for entry in self._store.entries(release)]
        table_names.remove(PUBLISHED_MARKER)
        dfs = run_concurrently(
            self.spark,
            lambda name: self.spark.read.parquet(f"{release}/{name}"),
            table_names,
        )
        return dict(zip(table_names, dfs))

    def superseded_releases(self, keep: int = 1) -> list[str]:
        """List releases older than the latest `keep` published ones, including failed releases."""
        if keep < 1:
            raise ValueError("the current release must be kept")
        releases = [release for _, release in self._releases()]
        retained = list(filter(self._is_published, releases))[-keep:]
        return releases[: releases.index(retained[0])] if retained else []

    def expire(self, keep: int = 1) -> list[str]:
        """Delete the `superseded_releases` created by this instance.

        Releases written by other runs are never deleted. Their paths are returned for cleanup by
        the storage retention policy or their owner.
        """
        for release in self.superseded_releases(keep):
            if release in self._own_releases:
                self._own_releases[release].remove()
        return self.superseded_releases(keep)

    def _is_published(self, release: str) -> bool:
        return self._store.exists(f"{release}/{PUBLISHED_MARKER}")

    def _releases(self) -> list[tuple[int, str]]:
        return sorted(
            (int(entry.name.split("-")[1]), entry.path)
            for entry in self._store.entries(self.location)
            if entry.name.startswith("release-")
        )


@job
def csv_to_parquet_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a delivery to typed Parquet tables and return row and null counts per column."""
    raw_dir = unpack_for_reading(read_input(spark, data_dir, "raw_csv"))
    processed_dir = f"{resolve_output_folder(spark, output_dir)}/processed"
    return null_counts(
        convert_export(spark, raw_dir, processed_dir, allow_missing=True)
    )


@job
def ingest_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a delivery's order files to Parquet and return the typed orders."""
    return _ingest_table(spark, data_dir, "shop_orders", output_dir)


@job
def ingest_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a delivery's multiline review CSV files to Parquet and return the reviews."""
    return _ingest_table(spark, data_dir, "order_reviews", output_dir)


@job
def lake_republish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a delivery twice over last month's lake and return row counts for each release."""
    lake = Lake(spark, f"{resolve_output_folder(spark, output_dir)}/lake")
    prior_tables = {
        table: read_input(spark, data_dir, table) for table in SOURCE_TABLES
    }
    export = read_delivered_export(read_input(spark, data_dir, "raw_csv"))
    releases = {
        "rows_before": prior_tables,
        "rows_after": export,
        "rows_after_rerun": export,
    }
    count_dfs = []
    for column, tables in releases.items():
        lake.publish(tables)
        count_dfs.append(
            row_counts(lake.tables()).withColumnRenamed("row_count", column)
        )
    return functools.reduce(
        lambda left, right: left.join(right, "table_name"), count_dfs
    )


def _ingest_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> DataFrame:
    raw_dir = unpack_for_reading(read_input(spark, data_dir, "raw_csv"), table)
    table_dir = f"{resolve_output_folder(spark, output_dir)}/processed/{table}"
    return save_table(read_csv_table(spark, f"{raw_dir}/{table}", table), table_dir)
