"""Base class for streaming jobs: file sources, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stallworks.models.tables import TableProvider
from stallworks.session import configure
from stallworks.sources.schemas import INPUT_SCHEMAS
from stallworks.sources.store import Store

# Process backlogs in micro-batches that keep the cluster busy but are cheap to retry.
BATCH_BYTES_PER_CORE = 256 * 1024**2


class StreamJob(ABC):
    """Streams files from `<inbox>/<table>` and incrementally updates tables under `output_dir`.

    Checkpoints are also stored in `output_dir`, so a new instance resumes from the previous run.
    No job sets a watermark, because rows can arrive months late and must still be processed.
    `tables` provides the static tables for jobs that use stream-static joins.
    """

    watches: tuple[str, ...]
    joins_tables = False

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        tables: TableProvider | None = None,
        max_batch_bytes: int | None = None,
    ) -> None:
        if self.joins_tables and tables is None:
            raise ValueError(f"{type(self).__name__} needs the tables that stand still")
        self.spark = configure(spark)
        self.inbox = inbox
        self.output_dir = output_dir
        self.tables = tables
        num_cores = spark.sparkContext.defaultParallelism
        self.max_batch_bytes = max_batch_bytes or BATCH_BYTES_PER_CORE * num_cores

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        for writer in self._checkpointed_writers():
            writer.trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start and return the streaming queries, which run in the background until stopped."""
        writers = self._checkpointed_writers()
        return [writer.trigger(processingTime=interval).start() for writer in writers]

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output for all data processed so far."""

    @abstractmethod
    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        """Yield a `(name, writer)` pair for each query, in dependency order."""

    def _checkpointed_writers(self) -> Iterator[DataStreamWriter]:
        for name, writer in self._writers():
            yield writer.option("checkpointLocation", self._path(f"checkpoints/{name}"))

    def _arrivals(self, table: str) -> DataFrame:
        return self._watch(f"{self.inbox}/{table}", INPUT_SCHEMAS[table])

    def _watch(
        self,
        input_dir: str,
        schema: StructType | str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        Store(self.spark, input_dir).make_folder(input_dir)
        # Use a large maxFileAge so files copied in with old modification times are not skipped.
        limits = {"maxBytesPerTrigger": self.max_batch_bytes, "maxFileAge": "36500d"}
        return self.spark.readStream.load(
            input_dir, file_format, schema, **limits, **options
        )

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"
