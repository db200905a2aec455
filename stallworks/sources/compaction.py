"""Small-file compaction for partitioned tables with frequent appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from stallworks.sources.parquet import PartitionedTable

TARGET_FILE_BYTES = 128 << 20


def get_partition_file_stats(table: PartitionedTable) -> DataFrame:
    """Return the file count (`files`) and total size (`bytes`) of each non-empty partition."""
    date_col = table.layout.column
    files = (
        table.scan()
        .select(date_col, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(date_col).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_table(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[dt.date | None]:
    """Compact partitions that have more files than their size requires, and return their dates.

    A partition's old files are kept until all new ones are complete. Each new file is written by
    its own task, so a partition's write parallelism equals its output file count.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    date_col = table.layout.column
    required_files = ceil(col("bytes") / target_bytes)
    fragmented_partitions = get_partition_file_stats(table).where(
        required_files < col("files")
    )
    # One row per partition, so the collected result is bounded by the number of dates.
    target_counts = dict(
        fragmented_partitions.select(date_col, required_files).collect()
    )
    if target_counts:
        count_map = create_map(
            *(lit(x) for day, n in target_counts.items() for x in (str(day), n))
        )
        num_files = count_map[coalesce(col(date_col).cast("string"), lit(str(None)))]
        # Hashing the file path and row index spreads duplicate rows and is deterministic on retry.
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        df = table.scan().where(table.layout.among(target_counts))
        table.replace_files(
            df.withColumn("_file", pmod(position_hash, num_files)), "_file"
        )
    return list(target_counts)
