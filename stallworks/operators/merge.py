"""Upserts and deletes by key that rewrite only the affected partitions of a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from stallworks.operators.joins import salted_lookup_join
from stallworks.scratch import materialize
from stallworks.sources.parquet import PartitionedTable, save_table
from stallworks.sources.versions import VersionedFolder


def replace_rows(
    table: PartitionedTable, keys_df: DataFrame, new_df: DataFrame
) -> None:
    """Delete the rows whose key is in the single-column `keys_df`, and insert `new_df`.

    This is idempotent as long as every key in `new_df` is also in `keys_df`.
    Both DataFrames are evaluated more than once and must not depend on the table.
    """
    (key,) = keys_df.columns
    layout = table.layout
    existing_df = table.scan()
    is_retained = col("_replaced").isNull()

    def flag_replaced(df: DataFrame) -> DataFrame:
        return salted_lookup_join(df, keys_df.withColumn("_replaced", lit(True)), key)

    existing_flags = flag_replaced(existing_df).select(
        layout.column, (~is_retained).alias("changes"), is_retained.alias("keeps_rows")
    )
    new_flags = new_df.selectExpr(layout.date_sql, "true", "true")
    # This collects one row per date partition, so its size is bounded by the date range.
    affected_partitions = dict(
        existing_flags.union(new_flags)
        .groupBy(layout.column)
        .agg(
            bool_or("changes").alias("changes"),
            bool_or("keeps_rows").alias("keeps_rows"),
        )
        .where("changes")
        .drop("changes")
        .collect()
    )
    if any(affected_partitions.values()):
        retained_df = flag_replaced(
            existing_df.where(layout.among(affected_partitions))
        ).where(is_retained)
        columns = table.schema.names
        table.replace_partitions(
            retained_df.select(*columns).union(new_df.select(*columns))
        )
    for partition, has_rows in affected_partitions.items():
        if not has_rows:
            table.empty_partition(partition)


def latest_per_key(
    changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row by `version_cols` per non-null key, using map-side aggregation."""
    value_cols = [column for column in changes.columns if column != key]
    return (
        changes.where(col(key).isNotNull())
        .groupBy(key)
        .agg(max_by(struct(*value_cols), struct(*version_cols)).alias("latest"))
        .select(key, "latest.*")
    )


def merge_changes(
    table: PartitionedTable,
    changes: DataFrame,
    key: str,
    version_cols: Sequence[str],
    build_upserts: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply the latest change per key, unless the same or a newer version was already applied.

    `build_upserts` maps those changes to the replacement rows for their keys, or no rows for a
    delete. Each key's applied version is logged in a hidden folder of the table, so a stale,
    late-arriving change cannot overwrite a row or restore a deleted one. The log is written
    last: after a failure, retry with the same changes.
    """
    version_log = VersionedFolder(table.spark, f"{table.path}/_changes/applied")
    pending_changes = materialize(latest_per_key(changes, key, version_cols))
    versions = pending_changes.select(key, *version_cols)
    if version_log.exists():
        log_df = table.spark.read.schema(versions.schema).parquet(version_log.current())
        applied_versions = log_df.select(key, struct(*version_cols).alias("_applied"))
        stale_changes = pending_changes.join(applied_versions, key).where(
            struct(*version_cols) <= col("_applied")
        )
        pending_changes = materialize(
            pending_changes.join(stale_changes.select(key), key, "left_anti")
        )
        versions = log_df.join(pending_changes, key, "left_anti").union(
            pending_changes.select(key, *version_cols)
        )
    if pending_changes.isEmpty():
        return
    replace_rows(table, pending_changes.select(key), build_upserts(pending_changes))
    save_table(versions, version_log.spare())
    version_log.switch()
