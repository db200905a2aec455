"""Access to input tables and models by name, used as the entry point for every report."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallworks.jobs import job
from stallworks.models.dictionary import FACT_SCHEMAS
from stallworks.models.facts import (
    BY_PURCHASE_MONTH,
    FACT_MODELS,
    DerivedModel,
    locate_orders,
)
from stallworks.models.staging import STAGING_MODELS
from stallworks.scratch import resolve_output_folder
from stallworks.sources.parquet import PartitionedTable, read_input
from stallworks.sources.schemas import INPUT_SCHEMAS
from stallworks.sources.store import Store
from stallworks.sources.versions import VersionedFolder

MODELS = {**STAGING_MODELS, **FACT_MODELS}

# The order facts for reports that need neither payments nor reviews.
LOCATED_ORDERS = "located_orders"

SOURCES_FOLDER, MARTS_FOLDER = "sources", "marts"

_DERIVED = {
    **MODELS,
    LOCATED_ORDERS: DerivedModel(locate_orders, ("stg_orders", "stg_customers")),
}


class TableProvider(Protocol):
    """Any object that returns source tables and models by name, including a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Tables:
    """Loads source tables with `read_table` and builds models on them as lazy DataFrames."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self._read = read_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in _DERIVED:
            return self._read(name)
        model = _DERIVED[name]
        return model.apply(*(self[table] for table in model.reads))


class WarehouseFiles(Tables):
    """Reads tables from a built warehouse directory, using the materialized fact tables."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(self._source)
        self._spark = spark
        self._location = location

    def __getitem__(self, name: str) -> DataFrame:
        table = "fct_orders" if name == LOCATED_ORDERS else name
        if table in FACT_SCHEMAS:
            return self._stored(MARTS_FOLDER, table, FACT_SCHEMAS[table])
        return super().__getitem__(name)

    def _source(self, table: str) -> DataFrame:
        return self._stored(SOURCES_FOLDER, table, INPUT_SCHEMAS[table])

    def _stored(self, folder: str, table: str, schema: StructType) -> DataFrame:
        path = VersionedFolder(
            self._spark, f"{self._location}/{folder}/{table}"
        ).current()
        return self._spark.read.schema(schema).parquet(path).select(*schema.names)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in a directory of `<table>.parquet` inputs or in a built warehouse.

    Prefer the warehouse when one exists, so that reports skip the joins that build the facts.
    """
    if Store(spark, data_dir).exists(f"{data_dir}/{MARTS_FOLDER}"):
        return WarehouseFiles(spark, data_dir)
    return Tables(lambda table: read_input(spark, data_dir, table))


def fact_rows(tables: TableProvider, name: str) -> DataFrame:
    """Compute all rows of a fact table from the staging models."""
    model = FACT_MODELS[name]
    return model.apply(*(tables[table] for table in model.reads)).to(FACT_SCHEMAS[name])


def store_fact_table(tables: TableProvider, name: str, folder: str) -> PartitionedTable:
    """Build a full fact table and write it to `<folder>/<name>`, partitioned by purchase month."""
    return PartitionedTable.write(
        fact_rows(tables, name), f"{folder}/{name}", BY_PURCHASE_MONTH
    )


@job
def fct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order with its location, delivery days, payment total and average review score."""
    folder = resolve_output_folder(spark, output_dir)
    return store_fact_table(open_tables(spark, data_dir), "fct_orders", folder).rows()


@job
def fct_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order item with its category, seller location, purchase date and order status."""
    folder = resolve_output_folder(spark, output_dir)
    return store_fact_table(
        open_tables(spark, data_dir), "fct_order_items", folder
    ).rows()
