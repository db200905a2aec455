"""Discover an export's CSV files and read them as typed rows or raw text records."""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, inline, lit, regexp_count, when

from stallworks.session import run_concurrently
from stallworks.sources.csv_format import (
    FILE_PATTERN,
    split_record,
    text_schema,
    cast_rows,
)
from stallworks.sources.csv_records import read_records
from stallworks.sources.parquet import empty_dataframe
from stallworks.sources.raw_zone import RAW_PREFIX, is_data_record
from stallworks.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from stallworks.sources.store import Store

# The file name suffix for each table in a flat export. Any prefix is allowed.
FLAT_FILE_NAMES = {
    "shop_orders": "orders_dataset.csv",
    "order_items": "order_items_dataset.csv",
    "order_payments": "order_payments_dataset.csv",
    "order_reviews": "order_reviews_dataset.csv",
    "customers": "customers_dataset.csv",
    "sellers": "sellers_dataset.csv",
    "products": "products_dataset.csv",
    "geolocation": "geolocation_dataset.csv",
    "category_translation": "product_category_name_translation.csv",
}


class IncompleteExport(FileNotFoundError):
    """Raised when an export has no files for some `tables`."""

    def __init__(self, raw_dir: str, tables: Sequence[str]) -> None:
        super().__init__(f"{raw_dir} has no file for {', '.join(tables)}")
        self.tables = tables


def read_export(
    spark: SparkSession,
    raw_dir: str,
    table_paths: Mapping[str, str] | None = None,
    allow_missing: bool = False,
) -> dict[str, DataFrame]:
    """Read all source tables as typed rows from `<raw_dir>/<table>/*.csv` or `FLAT_FILE_NAMES`.

    For other layouts, `table_paths` maps tables to paths relative to `raw_dir`; the file name may
    be a glob pattern. A table with no files would overwrite its stored data with an empty result,
    so it raises `IncompleteExport` unless `allow_missing` is set.
    """
    lines_by_table = _find_export(spark, raw_dir, table_paths or {}, allow_missing)

    def read_table(table: str) -> DataFrame:
        if table not in lines_by_table:
            return empty_dataframe(spark, SOURCE_SCHEMAS[table])
        return _parse_csv_lines(lines_by_table[table], table)

    return dict(zip(SOURCE_TABLES, run_concurrently(spark, read_table, SOURCE_TABLES)))


def read_as_delivery(
    spark: SparkSession,
    raw_dir: str,
    table_paths: Mapping[str, str] | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Read the same files as `read_export`, one row per record, with paths `raw/<table>/<name>`."""
    lines_by_table = _find_export(spark, raw_dir, table_paths or {}, allow_missing)
    if not lines_by_table:
        raise IncompleteExport(raw_dir, SOURCE_TABLES)
    name = col("_metadata.file_name")
    name = when(name.endswith(".csv"), name).otherwise(concat(name, lit("%.csv")))
    tables = (
        read_records(lines_by_table[t], concat(lit(f"{RAW_PREFIX}{t}/"), name))
        for t in lines_by_table
    )
    return functools.reduce(DataFrame.union, tables).withColumnRenamed(
        "file", "file_path"
    )


def read_csv_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a folder's CSV files as `table`, or return an empty DataFrame if there are none."""
    lines = _find_files(spark, folder, FILE_PATTERN)
    return (
        empty_dataframe(spark, SOURCE_SCHEMAS[table])
        if lines is None
        else _parse_csv_lines(lines, table)
    )


def read_csv_files(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """Read the files at `paths` as `table`, without glob expansion."""
    return _parse_csv_lines(
        spark.read.text([*map(_escape_glob, paths)], lineSep="\n"), table
    )


def raise_on_hidden_files(
    spark: SparkSession, folder: str, pattern: str = FILE_PATTERN
) -> None:
    """Raise if a file name starts with "_" or ".", since Spark would silently skip it."""
    hidden_files = Store(spark, folder).hidden_names(folder, pattern)
    if hidden_files:
        raise ValueError(
            f"rename {', '.join(hidden_files)} in {folder}: Spark cannot read such names"
        )


def listing_options(pattern: str = FILE_PATTERN) -> dict[str, str]:
    """Return reader options that list matching files recursively, for `is_direct_child` to filter.

    Otherwise a subfolder named like a partition would be read instead of the top-level files.
    """
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def is_direct_child(spark: SparkSession, folder: str, path: Column) -> Column:
    """Check whether a file under `folder` is at its top level rather than in a subfolder."""
    depth = len(re.findall("[^/]+", Store(spark, folder).qualified(folder)))
    return regexp_count(path, lit("[^/]+")) == depth + 1


def _find_export(
    spark: SparkSession,
    raw_dir: str,
    table_paths: Mapping[str, str],
    allow_missing: bool,
) -> dict[str, DataFrame]:
    """Return the lines of each table with files. Tables in `table_paths` are always required."""
    store = Store(spark, raw_dir)
    store.require(raw_dir)

    def find_table_files(table: str) -> DataFrame | None:
        if table in table_paths:
            return _find_files(spark, *f"{raw_dir}/{table_paths[table]}".rsplit("/", 1))
        if store.exists(f"{raw_dir}/{table}"):
            return _find_files(spark, f"{raw_dir}/{table}", FILE_PATTERN)
        return _find_files(spark, raw_dir, f"*{FLAT_FILE_NAMES[table]}")

    results = zip(
        SOURCE_TABLES, run_concurrently(spark, find_table_files, SOURCE_TABLES)
    )
    lines_by_table = {table: lines for table, lines in results if lines is not None}
    missing = [
        table
        for table in (table_paths if allow_missing else SOURCE_TABLES)
        if table not in lines_by_table
    ]
    if missing:
        raise IncompleteExport(raw_dir, missing)
    return lines_by_table


def _find_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame | None:
    if not Store(spark, folder).has_match(folder, pattern):
        return None
    raise_on_hidden_files(spark, folder, pattern)
    lines = spark.read.text(
        _escape_glob(folder), lineSep="\n", **listing_options(pattern)
    )
    return lines.where(is_direct_child(spark, folder, col("_metadata.file_path")))


def _parse_csv_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse lines into typed rows, always skipping each file's first record as its header."""
    cells = split_record(col("record_text"), text_schema(table))
    records = read_records(lines).where(is_data_record())
    return cast_rows(records.select(inline(array(cells))), table)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
