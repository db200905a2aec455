"""Land a delivery as files in the raw zone.

A delivery is a table with one row per record: `file_path`, `record_no` (0 for the header) and
`record_text`. Spark writes it in chunks of bounded length, so large files are split across many
tasks. The driver handles only file names.
"""

from __future__ import annotations

import itertools
import re
import shutil
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from stallworks.jobs import job
from stallworks.operators.sizes import rows_per_task, get_shuffle_partitions
from stallworks.scratch import resolve_output_folder, create_scratch_folder
from stallworks.session import run_concurrently
from stallworks.sources.parquet import read_input
from stallworks.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from stallworks.sources.store import FileEntry, Store

RAW_PREFIX = "raw/"
CSV_SUFFIX = ".csv"
PART_SEPARATOR = "%part-"
FILES_PER_BATCH = 1024


def is_source_table_file() -> Column:
    """Match records whose path is `raw/<table>/<name>.csv` for a known source table."""
    return col("file_path").rlike(rf"\Araw/(?:{'|'.join(SOURCE_TABLES)})/[^/]*\.csv\z")


def is_data_record() -> Column:
    """Match records that are neither headers nor blank."""
    return (col("record_no") != 0) & (col("record_text") != "")


def table_records(delivery: DataFrame, table: str | None = None) -> DataFrame:
    """Filter to records of all source tables, or only `table`, and add `table_name`."""
    prefix = RAW_PREFIX if table is None else f"{RAW_PREFIX}{table}/"
    records_df = delivery.where(
        col("file_path").startswith(prefix) & is_source_table_file()
    )
    return records_df.withColumn("table_name", _table_folder())


def case_by_table(build_expr: Callable[[StructType], Column]) -> Column:
    """Return a column that evaluates `build_expr` for the schema of each row's `table_name`."""
    return coalesce(
        *(
            when(col("table_name") == table, build_expr(schema))
            for table, schema in SOURCE_SCHEMAS.items()
        )
    )


def land_delivery(delivery: DataFrame, raw_dir: str) -> DataFrame:
    """Write each `raw/**.csv` file of a delivery into `raw_dir`, byte for byte.

    Each file is moved to its final path only once complete, overwriting any existing file.
    Returns a manifest with one row per delivered file, whether or not it was landed.

    If the file system supports neither concatenation nor writes at an offset, large files remain
    split into part files. Parts after the first have `PART_SEPARATOR` and a number in their name,
    and repeat the header so that readers get the same rows.
    """
    spark = delivery.sparkSession
    store = Store(spark, raw_dir)
    is_raw_csv = col("file_path").startswith(RAW_PREFIX) & col("file_path").endswith(
        CSV_SUFFIX
    )
    manifest_df = delivery.groupBy("file_path").agg(
        is_raw_csv.alias("landed"),
        when(is_source_table_file(), _table_folder()).alias("table_name"),
        count("*").alias("record_count"),
        when(is_raw_csv, F.sum(octet_length("record_text") + 1)).alias("byte_count"),
    )
    path_hash = sha2("file_path", 256).alias("folder")
    chunk_id = floor(col("record_no") / rows_per_task(spark)).alias("piece")
    lines_df = delivery.where(is_raw_csv).select(
        path_hash, chunk_id, "record_no", "record_text"
    )
    can_concat = store.is_mounted or store.can_concatenate

    with store.work_folder(raw_dir) as staging_dir:

        def commit_file(file: Row) -> None:
            chunks = [
                _get_single_file(store, chunk_dir)
                for chunk_dir in _list_chunks(store, staging_dir, file.folder)
            ]
            target = f"{raw_dir}/{sanitize_path(file.file_path)}"
            if not can_concat:
                return _save_as_part_files(store, chunks, target)
            merged_path = _concat_chunks(
                spark, store, chunks, f"{staging_dir}/{file.folder}"
            )
            if store.size(merged_path) != file.byte_count:
                raise OSError(f"{file.file_path} was not written in full")
            store.move_file(merged_path, target)

        _write_chunks(
            lines_df if can_concat else _with_repeated_headers(lines_df), staging_dir
        )
        files_df = manifest_df.where("landed").select(
            "file_path", "byte_count", path_hash
        )
        _run_in_batches(spark, commit_file, files_df.toLocalIterator())
    return manifest_df


def sanitize_path(file_path: str) -> str:
    """Convert a delivered path to a safe path relative to the raw directory.

    Ordinary names are unchanged. Anything that could cause path traversal, make two paths
    collide, or hide a file from Spark's readers is percent-encoded.
    """
    *dir_names, file_name = (
        re.sub(r"[%:\\\x00-\x1f]", _percent_encode, segment)
        for segment in file_path.removeprefix(RAW_PREFIX).split("/")
    )
    for index, dir_name in enumerate(dir_names):
        if dir_name in ("", ".", "..") or dir_name.endswith(CSV_SUFFIX):
            dir_names[index] = dir_name.replace(".", "%2E") or "%"
    return "/".join([*dir_names, re.sub(r"\A[_.]", _percent_encode, file_name)])


def unpack_for_reading(delivery: DataFrame, table: str | None = None) -> str:
    """Land all source table files, or only `table`'s, in a new raw directory and return its path.

    Headerless files get a blank header so that the first record is not parsed as one.
    """
    raw_dir = f"{create_scratch_folder(delivery.sparkSession, 'delivery')}/raw"
    records_df = table_records(delivery, table).selectExpr(
        "file_path", "abs(record_no) AS record_no", "record_text"
    )
    first_records_df = records_df.groupBy("file_path").agg(
        F.min("record_no").alias("first_no")
    )
    headers_df = first_records_df.where("first_no > 0").selectExpr(
        "file_path", "0", "''"
    )
    land_delivery(records_df.union(headers_df), raw_dir)
    return raw_dir


def _table_folder() -> Column:
    return substring_index(substring_index("file_path", "/", 2), "/", -1)


def _percent_encode(found: re.Match) -> str:
    return f"%{ord(found[0]):02X}"


def _with_repeated_headers(lines_df: DataFrame) -> DataFrame:
    """Copy each file's first record into all of its subsequent chunks."""
    first_record = F.min(struct("piece", "record_no", "record_text")).alias("first")
    chunks_df = lines_df.groupBy("folder", "piece").agg(first_record)
    header = F.min("first").over(Window.partitionBy("folder"))
    headers_df = chunks_df.withColumn("header", header).where("piece > header.piece")
    return lines_df.union(
        headers_df.selectExpr("folder", "piece", "NULL", "header.record_text")
    )


def _write_chunks(lines_df: DataFrame, staging_dir: str) -> None:
    """Write one text file per `folder` and `piece`, sorted by `record_no` with nulls first."""
    (
        lines_df.repartition(
            get_shuffle_partitions(lines_df.sparkSession), "folder", "piece"
        )
        .sortWithinPartitions("folder", "piece", "record_no")
        .select("folder", "piece", "record_text")
        .write.partitionBy("folder", "piece")
        .option("maxRecordsPerFile", 0)
        .text(f"{staging_dir}/pieces", compression="none", lineSep="\n")
    )


def _list_chunks(store: Store, staging_dir: str, path_hash: str) -> list[FileEntry]:
    """List the directories that `_write_chunks` created for one file, sorted by chunk number."""
    chunk_dirs = store.entries(f"{staging_dir}/pieces/folder={path_hash}")
    return sorted(chunk_dirs, key=lambda entry: int(entry.name.removeprefix("piece=")))


def _get_single_file(store: Store, chunk_dir: FileEntry) -> FileEntry:
    (file,) = store.entries(chunk_dir.path)
    return file


def _run_in_batches(spark: SparkSession, action: Callable, files: Iterator) -> None:
    while batch := list(itertools.islice(files, FILES_PER_BATCH)):
        run_concurrently(spark, action, batch)


def _save_as_part_files(store: Store, pieces: list[FileEntry], target: str) -> None:
    """Save each chunk as a part file and truncate stale parts from a longer previous version."""
    for index in itertools.count():
        part_suffix = f"{PART_SEPARATOR}{index}" if index else ""
        part_path = f"{target.removesuffix(CSV_SUFFIX)}{part_suffix}{CSV_SUFFIX}"
        if index < len(pieces):
            store.move_file(pieces[index].path, part_path)
        elif store.exists(part_path):
            store.touch(pieces[0].path)
            store.move_file(pieces[0].path, part_path)
        else:
            return


def _concat_chunks(
    spark: SparkSession, store: Store, pieces: list[FileEntry], target: str
) -> str:
    """Concatenate a file's chunks without reading them on the driver; return the merged path."""
    if len(pieces) == 1:
        return pieces[0].path
    if store.is_mounted:
        _copy_to_offsets(spark, store, pieces, store.mounted_path(target))
    else:
        sibling_paths = [f"{target}-{index}" for index in range(len(pieces))]
        for chunk, path in zip(pieces, sibling_paths):
            store.move_file(chunk.path, path)
        store.concatenate(sibling_paths, target)
    return target


def _copy_to_offsets(
    spark: SparkSession, store: Store, pieces: list[FileEntry], target: str
) -> None:
    """Copy each chunk to its offset in `target`, one task per chunk. Retries are idempotent."""

    def copy_chunk(chunk: Row) -> None:
        with open(chunk.path, "rb") as source_file, open(target, "r+b") as target_file:
            target_file.seek(chunk.offset)
            shutil.copyfileobj(source_file, target_file)

    open(target, "xb").close()
    paths = (store.mounted_path(chunk.path) for chunk in pieces)
    offsets = itertools.accumulate((chunk.size for chunk in pieces), initial=0)
    chunks_df = spark.createDataFrame(
        list(zip(paths, offsets)), "path string, offset bigint"
    )
    chunks_df.repartitionByRange(len(pieces), "offset").foreach(copy_chunk)


@job
def raw_zone_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land a delivery's CSV files in the raw zone and return a file-to-table manifest."""
    raw_dir = f"{resolve_output_folder(spark, output_dir)}/raw"
    return land_delivery(read_input(spark, data_dir, "raw_csv"), raw_dir)
