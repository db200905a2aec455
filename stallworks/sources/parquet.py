"""Read Parquet inputs and overwrite whole tables or individual partitions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, StructField, StructType

from stallworks.operators.sizes import is_small, get_shuffle_partitions
from stallworks.sources.schemas import INPUT_SCHEMAS
from stallworks.sources.store import Store

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if the path does not exist."""
    if Store(spark, path).exists(path):
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with `df` and read it back."""
    _overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Layout:
    """Partition spec: one directory per date, with rows clustered within each partition."""

    column: str
    date_sql: str
    cluster_by: tuple[str, ...] = ()

    def among(self, partitions: Collection[dt.date | None]) -> Column:
        """Build a filter on `partitions` that Spark can use for partition pruning."""
        column = col(self.column)
        date_filter = column.isin([day for day in partitions if day is not None])
        return date_filter | column.isNull() if None in partitions else date_filter


class PartitionedTable:
    """A Parquet table partitioned by a `Layout`. `schema` excludes the partition column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, layout: Layout
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout

    @classmethod
    def write(cls, df: DataFrame, path: str, layout: Layout) -> PartitionedTable:
        """Overwrite the entire table at `path` with `df`."""
        table = cls(df.sparkSession, path, df.schema, layout)
        table._write(df, "static")
        return table

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> PartitionedTable:
        """Load a table partitioned by one date column, inferring its schema and layout."""
        names = (entry.name for entry in Store(spark, path).entries(path))
        partition_cols = {name.partition("=")[0] for name in names if "=" in name}
        *fields, date_field = (
            spark.read.option("mergeSchema", True).parquet(path).schema.fields
        )
        if partition_cols != {date_field.name} or date_field.dataType != DateType():
            raise ValueError(f"{path} is not partitioned by one date")
        return cls(
            spark, path, StructType(fields), Layout(date_field.name, date_field.name)
        )

    def scan(self) -> DataFrame:
        """Read the table, including the partition column for filtering."""
        schema = StructType(
            [*self.schema.fields, StructField(self.layout.column, DateType())]
        )
        return read_or_empty(self.spark, self.path, schema)

    def rows(self) -> DataFrame:
        """Read the table without the partition column."""
        return self.scan().drop(self.layout.column)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark stages the new files and commits them after all tasks finish, so `df` can be read
        from this table and failed tasks can be retried.
        """
        self._write(df, "dynamic")

    def replace_files(self, df: DataFrame, file_col: str) -> None:
        """Overwrite partitions with `scan` rows, with at most one file per `file_col` in each."""
        num_partitions = get_shuffle_partitions(self.spark)
        output_df = df.repartition(num_partitions, self.layout.column, file_col).drop(
            file_col
        )
        self._save(output_df, "dynamic")

    def empty_partition(self, partition_date: dt.date | None) -> None:
        """Truncate one partition, which `replace_partitions` cannot do."""
        partition_dir = (
            f"{self.path}/{self.layout.column}={partition_date or NULL_PARTITION}"
        )
        save_table(empty_dataframe(self.spark, self.schema), partition_dir)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        date_col = self.layout.column
        output_df = df.select(
            *self.schema.names, expr(self.layout.date_sql).alias(date_col)
        )
        if is_small(df):
            # File open overhead dominates small writes, so use all cores regardless of data size.
            output_df = output_df.repartition(
                self.spark.sparkContext.defaultParallelism, date_col
            )
        else:
            # Rebalancing writes one file per low-volume date and splits skewed dates across tasks.
            output_df = output_df.hint("rebalance", date_col)
        self._save(output_df, overwrite_mode)

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        date_col = self.layout.column
        sorted_df = df.sortWithinPartitions(date_col, *self.layout.cluster_by)
        writer = _overwrite_writer(sorted_df).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(date_col).parquet(self.path)


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that skips the `_SUCCESS` marker."""
    writer = df.write.mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
