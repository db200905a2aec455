"""Manage the source tables, staging views and fact tables registered in the Spark catalog."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallworks.functions.dates import utc_date_sql
from stallworks.models.changes import INCREMENTAL_FACT_BUILDERS, merge_order_changes
from stallworks.models.dictionary import FACT_SCHEMAS
from stallworks.models.facts import BY_PURCHASE_MONTH, FACT_MODELS
from stallworks.models.staging import STAGING_MODELS
from stallworks.models.tables import MARTS_FOLDER, SOURCES_FOLDER, fact_rows
from stallworks.operators.joins import filter_to_referenced_keys
from stallworks.operators.merge import replace_rows
from stallworks.quality.checks import Check, run_checks
from stallworks.quality.suite import MODEL_CHECKS
from stallworks.scratch import materialize, resolve_output_folder, scratch_scope
from stallworks.session import run_concurrently
from stallworks.sources.parquet import Layout, PartitionedTable, save_table
from stallworks.sources.schemas import SOURCE_SCHEMAS
from stallworks.sources.store import Store
from stallworks.sources.versions import VersionedFolder

DEFAULT_NAME = "marketplace"
STAGING = "staging"

BY_PURCHASE_DAY = Layout(
    "purchase_day",
    utc_date_sql("order_purchase_timestamp"),
    cluster_by=("order_status",),
)
LAYOUTS = {
    "shop_orders": BY_PURCHASE_DAY,
    **dict.fromkeys(FACT_MODELS, BY_PURCHASE_MONTH),
}
SCHEMAS = SOURCE_SCHEMAS | FACT_SCHEMAS


def get_layer(table: str) -> str:
    """Return the warehouse layer that a source table or model belongs to."""
    if table in STAGING_MODELS:
        return STAGING
    return MARTS_FOLDER if table in FACT_MODELS else SOURCES_FOLDER


class Warehouse:
    """Tables in the namespaces `<name>_sources`, `<name>_staging` and `<name>_marts`.

    Data is stored under `location` and the catalog holds only metadata, so a session without a
    persistent catalog can `attach` to a warehouse built by another session.
    """

    def __init__(
        self, spark: SparkSession, location: str, name: str = DEFAULT_NAME
    ) -> None:
        if not name.isidentifier():
            raise ValueError(
                f"a warehouse name must be a plain identifier, not {name!r}"
            )
        self.spark = spark
        self.name = name
        self._store = Store(spark, location)
        self.location = self._store.qualified(location)
        for layer in (SOURCES_FOLDER, STAGING, MARTS_FOLDER):
            self._claim_namespace(layer)

    @classmethod
    def for_job(cls, spark: SparkSession, output_dir: str | None) -> Warehouse:
        """Return the warehouse in a job's output folder, uniquely named by a hash of its path."""
        location = f"{resolve_output_folder(spark, output_dir)}/warehouse"
        digest = hashlib.sha256(
            Store(spark, location).qualified(location).encode()
        ).hexdigest()
        return cls(spark, location, f"{DEFAULT_NAME}_{digest[:12]}")

    def __getitem__(self, table: str) -> DataFrame:
        df = self.spark.table(self.identifier(table))
        return df.drop(LAYOUTS[table].column) if table in LAYOUTS else df

    def identifier(self, table: str) -> str:
        """Return the qualified SQL name of a source table or model."""
        return f"{self.name}_{get_layer(table)}.{table}"

    def load_sources(
        self,
        tables: Mapping[str, DataFrame],
        before_table: Callable[[str], None] | None = None,
    ) -> None:
        """Fully refresh source tables, calling `before_table` with each name before its write.

        Readers see the previous data until all tables are written. If any write fails, the
        previous versions stay active.
        """
        self._replace(tables, before_table)

    def link_sources(self, paths: Mapping[str, str]) -> None:
        """Register external Parquet files as source tables without copying them."""
        for table, path in paths.items():
            self._register(
                table, Store(self.spark, path).require(path), SOURCE_SCHEMAS[table]
            )

    def build_models(self) -> None:
        """Create the staging views, then rebuild the fact tables from them."""
        run_concurrently(self.spark, self._create_view, STAGING_MODELS)
        fact_dfs = run_concurrently(
            self.spark, lambda table: fact_rows(self, table), FACT_MODELS
        )
        self._replace(dict(zip(FACT_MODELS, fact_dfs)))

    def merge_changes(self, changes: DataFrame) -> None:
        """Incrementally merge an order change feed into the orders table and both fact tables.

        Only the orders table tracks which changes have been applied. Facts for every order in the
        feed are recomputed from the merged orders, so they match a full rebuild after any sequence
        of merges and builds, and a failed merge is safe to retry.
        """
        targets = {
            table: self._stored(table) for table in ("shop_orders", *FACT_MODELS)
        }

        def recompute_facts(table: str) -> None:
            replace_rows(
                targets[table],
                keys_df,
                materialize(INCREMENTAL_FACT_BUILDERS[table](keys_df, orders_df, self)),
            )
            self.spark.catalog.refreshTable(self.identifier(table))

        with scratch_scope(self.spark):
            merge_order_changes(targets["shop_orders"], changes)
            self.spark.catalog.refreshTable(self.identifier("shop_orders"))
            keys_df = materialize(changes.select("order_id").dropna().distinct())
            orders_df = materialize(
                filter_to_referenced_keys(self["stg_orders"], keys_df, "order_id")
            )
            run_concurrently(self.spark, recompute_facts, FACT_MODELS)

    def run_tests(self, checks: Sequence[Check] = MODEL_CHECKS) -> DataFrame:
        """Run data quality checks on the built models, then save and return the report."""
        return save_table(run_checks(self, checks), f"{self.location}/test_report")

    def test_report(self) -> DataFrame:
        """Read the report saved by the latest `run_tests` call."""
        return self.spark.read.parquet(f"{self.location}/test_report")

    def attach(self) -> Warehouse:
        """Register the current table versions at this location, whichever session wrote them."""

        def is_registered(table: str) -> bool:
            return self.spark.catalog.tableExists(self.identifier(table))

        def register_current_version(table: str) -> None:
            if (versions := self._versions(table)).exists():
                self._register(
                    table, versions.current(), SCHEMAS[table], LAYOUTS.get(table)
                )

        run_concurrently(self.spark, register_current_version, SCHEMAS)
        for view, model in STAGING_MODELS.items():
            if not is_registered(view) and all(map(is_registered, model.reads)):
                self._create_view(view)
        return self

    def _claim_namespace(self, layer: str) -> None:
        """Create a layer's namespace if missing, and raise if this warehouse does not own it."""
        namespace = f"{self.name}_{layer}"
        owner_comment = f"The warehouse at {self.location}"
        quoted_path = _quote_sql_string(f"{self.location}/_namespaces/{layer}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} COMMENT {_quote_sql_string(owner_comment)} LOCATION {quoted_path}"
        )
        if self.spark.catalog.getDatabase(namespace).description != owner_comment:
            raise ValueError(
                f"{namespace} is in use for other tables; choose another name"
            )

    def _versions(self, table: str) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.location}/{get_layer(table)}/{table}"
        )

    def _stored(self, table: str) -> PartitionedTable:
        path = self._versions(table).current()
        return PartitionedTable(self.spark, path, SCHEMAS[table], LAYOUTS[table])

    def _replace(
        self,
        tables: Mapping[str, DataFrame],
        before_table: Callable[[str], None] | None = None,
    ) -> None:
        def write_version(table: str) -> None:
            if before_table:
                before_table(table)
            df = tables[table]
            path = self._versions(table).spare()
            if table in LAYOUTS:
                PartitionedTable.write(df, path, LAYOUTS[table])
            else:
                save_table(df, path)

        def publish_version(table: str) -> None:
            path = self._versions(table).switch()
            self._register(table, path, tables[table].schema, LAYOUTS.get(table))

        run_concurrently(self.spark, write_version, tables)
        run_concurrently(self.spark, publish_version, tables)

    def _create_view(self, name: str) -> None:
        model = STAGING_MODELS[name]
        query = model.sql({table: self.identifier(table) for table in model.reads})
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(name)} AS {query}")

    def _register(
        self, table: str, path: str, schema: StructType, layout: Layout | None = None
    ) -> None:
        """Register a table at `path`, atomically unless the table is new or its schema changes.

        The table is external, so dropping it does not delete the data.
        """
        name = self.identifier(table)
        nullable_schema = schema.toNullable()
        expected_columns = [
            (field.name, field.dataType.simpleString()) for field in nullable_schema
        ]
        expected_columns += [(layout.column, "date")] if layout else []
        if (
            self.spark.catalog.tableExists(name)
            and self._declared_columns(name) == expected_columns
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}")
            return
        # Catalog-managed partitions would keep their old paths when the table location changes.
        session = self.spark.newSession()
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        partition_clause = f"PARTITIONED BY ({layout.column} DATE)" if layout else ""
        storage_clause = (
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        session.sql(f"CREATE TABLE {name} ({nullable_schema.toDDL()}) {storage_clause}")

    def _declared_columns(self, name: str) -> list[tuple[str, str]]:
        describe_rows = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
        columns = itertools.takewhile(
            lambda row: not row.col_name.startswith("#"), describe_rows
        )
        return [(row.col_name, row.data_type) for row in columns]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
