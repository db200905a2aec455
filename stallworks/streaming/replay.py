"""Replay stored tables through a streaming job to compute its result over the full history.

Rows arrive out of order in several deliveries, and the job is restarted for each one. A replay
therefore exercises late data, duplicates and checkpoint recovery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand

from stallworks.models.tables import TableProvider
from stallworks.scratch import create_scratch_folder
from stallworks.session import run_concurrently
from stallworks.sources.store import FileEntry, Store
from stallworks.streaming.base import StreamJob

DELIVERIES = 2


def replay_tables(
    spark: SparkSession,
    job_type: type[StreamJob],
    tables: TableProvider,
    num_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay every row of a job's source tables through the job and return its result."""
    scratch_dir = create_scratch_folder(spark, "deliveries")
    store = Store(spark, scratch_dir)

    def write_deliveries(table: str) -> list[list[FileEntry]]:
        df = tables[table].withColumn("delivery", floor(rand(seed=0) * num_deliveries))
        table_dir = f"{scratch_dir}/{table}"
        df.write.partitionBy("delivery").parquet(table_dir)
        return [
            store.entries(f"{table_dir}/delivery={i}") for i in range(num_deliveries)
        ]

    files = dict(
        zip(
            job_type.watches,
            run_concurrently(spark, write_deliveries, job_type.watches),
        )
    )
    return replay_files(spark, job_type, files, tables)


def replay_files(
    spark: SparkSession,
    job_type: type[StreamJob],
    files: Mapping[str, Sequence[Sequence[FileEntry]]],
    tables: TableProvider | None = None,
) -> DataFrame:
    """Move scratch `files`, listed by table and delivery, into a job's inbox; return its result."""
    scratch_dir = create_scratch_folder(spark, "replay")
    store = Store(spark, scratch_dir)
    job = job_type(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/output", tables)
    for delivery_index, delivery in enumerate(zip(*files.values())):
        for table, entries in zip(files, delivery):
            for entry in entries:
                store.move_file(
                    entry.path, f"{job.inbox}/{table}/{delivery_index}-{entry.name}"
                )
        job.catch_up()
    return job.result()
