"""Validate CSV deliveries for errors that would parse as nulls or misaligned columns."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructField, StructType

from stallworks.jobs import job
from stallworks.models.tables import open_tables
from stallworks.operators.counts import null_counts
from stallworks.scratch import resolve_output_folder
from stallworks.sources.csv_format import cell_count, split_record, cast_cell
from stallworks.sources.lake import read_delivered_export
from stallworks.sources.parquet import read_input, save_table
from stallworks.sources.raw_zone import case_by_table, is_data_record, table_records
from stallworks.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, TEXT

_MAX_COLUMNS = max(len(schema) for schema in SOURCE_SCHEMAS.values())
_RAW_CELLS_SCHEMA = StructType(
    [StructField(f"cell_{position}", TEXT) for position in range(_MAX_COLUMNS)]
)


class Quarantine(NamedTuple):
    """The saved results of `find_rejected_records` and `summarize_rejects` for a delivery."""

    records: DataFrame
    summary: DataFrame


def find_rejected_records(delivery_df: DataFrame) -> DataFrame:
    """Return records that do not match their table's schema, with the `reason` and raw text."""

    def find_first_invalid_column(schema: StructType) -> Column:
        cast_failures = [lit(None).cast(TEXT)]
        for cell_name, field in zip(_RAW_CELLS_SCHEMA.names, schema.fields):
            if field.dataType != TEXT:
                cell = col("cells")[cell_name]
                is_invalid = cell.isNotNull() & cast_cell(cell, field.dataType).isNull()
                cast_failures.append(when(is_invalid, field.name))
        return coalesce(*cast_failures)

    record_text = col("record_text")
    cell_count_diff = cell_count(record_text) - case_by_table(
        lambda schema: lit(len(schema))
    )
    reason = (
        when(col("surplus") < 0, "too_few_cells")
        .when(col("surplus") > 0, "too_many_cells")
        .when(col("bad_column").isNotNull(), "bad_cell")
    )
    # Unnesting a single struct blocks pushdown of the filter below into these expressions,
    # which would re-parse each record for every cell the filter references.
    parsed = inline(
        array(struct(split_record(record_text, _RAW_CELLS_SCHEMA), cell_count_diff))
    )
    return (
        table_records(delivery_df)
        .where(is_data_record())
        .select("*", parsed.alias("cells", "surplus"))
        .withColumn(
            "bad_column",
            when(col("surplus") == 0, case_by_table(find_first_invalid_column)),
        )
        .select(
            "file_path",
            "record_no",
            "table_name",
            reason.alias("reason"),
            col("bad_column").alias("first_bad_column"),
            "record_text",
        )
        .where(col("reason").isNotNull())
    )


def summarize_rejects(delivery_df: DataFrame, rejects_df: DataFrame) -> DataFrame:
    """Count the total, valid and rejected records for each table."""
    records_df = table_records(delivery_df).where(is_data_record())
    read_counts_df = records_df.groupBy("table_name").agg(
        count("*").alias("records_read")
    )
    reject_counts_df = rejects_df.groupBy("table_name").agg(
        count("*").alias("records_rejected")
    )
    return (
        read_counts_df.join(reject_counts_df, "table_name", "left")
        .fillna(0)
        .withColumn("records_fitting", col("records_read") - col("records_rejected"))
    )


def quarantine_rejects(delivery_df: DataFrame, output_dir: str) -> Quarantine:
    """Write a delivery's rejected records and per-table counts to `output_dir`."""
    rejects_df = save_table(
        find_rejected_records(delivery_df), f"{output_dir}/csv_quarantine"
    )
    summary_df = save_table(
        summarize_rejects(delivery_df, rejects_df), f"{output_dir}/csv_reject_summary"
    )
    return Quarantine(rejects_df, summary_df)


def validate_headers(delivery_df: DataFrame) -> DataFrame:
    """Classify each table file's header as 'ok', 'reordered', 'different' or 'missing'."""
    records_df = table_records(delivery_df)
    files_df = records_df.groupBy("file_path", "table_name").agg(
        count_if(is_data_record()).alias("data_records")
    )
    text_without_bom = regexp_replace("record_text", r"\A\uFEFF", "")
    headers_df = records_df.where("record_no = 0").select(
        "file_path", lower(text_without_bom).alias("header")
    )
    header = col("header")
    expected_names = case_by_table(lambda schema: lit(schema.names))
    cells = array(
        *(coalesce(col("cells")[name], lit("")) for name in _RAW_CELLS_SCHEMA.names)
    )
    actual_names = F.slice(cells, 1, size(expected_names))
    header_status = (
        when(header.isNull() | (header == ""), "missing")
        .when(cell_count(header) != size(expected_names), "different")
        .when(actual_names == expected_names, "ok")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .otherwise("different")
    )
    return (
        files_df.join(headers_df, "file_path", "left")
        .withColumn("cells", split_record(header, _RAW_CELLS_SCHEMA))
        .select(
            "file_path", "table_name", header_status.alias("verdict"), "data_records"
        )
    )


def column_drift(
    old_tables: Mapping[str, DataFrame],
    new_tables: Mapping[str, DataFrame],
    min_change: float = 0.01,
    z_threshold: float = 4,
) -> DataFrame:
    """Compare each column's row count and null rate between two sets of tables.

    `has_drifted` is true if the table has become empty, or if the null rate has changed by more
    than `min_change` plus `z_threshold` standard errors, which allows for sampling noise.
    """

    def count_nulls(tables: Mapping[str, DataFrame], suffix: str) -> DataFrame:
        return null_counts(tables).toDF(*join_keys, f"rows_{suffix}", f"nulls_{suffix}")

    join_keys = ["table_name", "column_name"]
    old_count = col("rows_before")
    new_count = col("rows_after")
    old_rate = try_divide("nulls_before", old_count)
    new_rate = try_divide("nulls_after", new_count)
    pooled_rate = (col("nulls_before") + col("nulls_after")) / (old_count + new_count)
    margin_of_error = z_threshold * sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / old_count + 1 / new_count)
    )
    exceeds_threshold = F.abs(new_rate - old_rate) > min_change + margin_of_error
    counts_df = count_nulls(old_tables, "before").join(
        count_nulls(new_tables, "after"), join_keys
    )
    return counts_df.select(
        *join_keys,
        old_count,
        new_count,
        old_rate.alias("null_share_before"),
        new_rate.alias("null_share_after"),
        when((old_count > 0) & (new_count > 0), exceeds_threshold)
        .otherwise(old_count > 0)
        .alias("has_drifted"),
    )


@job
def csv_reject_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV records that do not match their schema, and save per-table counts."""
    delivery_df = read_input(spark, data_dir, "raw_csv")
    return quarantine_rejects(
        delivery_df, resolve_output_folder(spark, output_dir)
    ).records


@job
def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check CSV headers for schema drift that would load values into the wrong columns."""
    return validate_headers(read_input(spark, data_dir, "raw_csv"))


@job
def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a delivery with the tables it would replace to detect null rate drift."""
    tables = open_tables(spark, data_dir)
    export_tables = read_delivered_export(read_input(spark, data_dir, "raw_csv"))
    return column_drift(
        {table: tables[table] for table in SOURCE_TABLES}, export_tables
    )
