"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stallworks.plain_sql import build_sql
from stallworks.session import configure
from stallworks.sources.schemas import INPUT_SCHEMAS, SOURCE_SCHEMAS, TIME

Result = DataFrame | pa.Table | Iterable[tuple]


def create_session_with_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext of `spark` but has its own SQL config."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return configure(session)


def utc_timestamp(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def write_rows(path: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows of an input table to a single Parquet file. Omitted columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)


def change(
    number: int,
    changed_at: str,
    order_id: str | None,
    status: str | None = None,
    **columns: object,
) -> dict:
    """Build a change feed record with `number` as its change ID."""
    base_row = {
        "change_id": number,
        "changed_at": utc_timestamp(changed_at),
        "order_id": order_id,
    }
    return base_row | {"is_deleted": False, "order_status": status} | columns


def delivery(files: dict[str, Sequence[str]]) -> list[tuple]:
    """Build (path, record index, record) rows from each file's raw records, header first."""
    return [
        (path, *record)
        for path, records in files.items()
        for record in enumerate(records)
    ]


def connect_duckdb(data_dir: str, *statement_names: str) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with the inputs as views and the named SQL statements materialized as tables."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for table in INPUT_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    for name in statement_names:
        connection.sql(f"CREATE TABLE {name} AS {build_sql(name)}")
    return connection


def write_typed_export(data_dir: str, target: Path) -> str:
    """Cast the raw records to the source schemas in DuckDB and write them as input tables."""
    output_dir = write_inputs(target)
    connection = connect_duckdb(data_dir, "typed_records")
    for table, schema in SOURCE_SCHEMAS.items():
        types = (
            "timestamptz" if f.dataType == TIME else f.dataType.simpleString()
            for f in schema
        )
        columns = ", ".join(
            f"cells[{position}]::{sql_type} AS {name}"
            for position, (name, sql_type) in enumerate(zip(schema.names, types), 1)
        )
        query = f"SELECT {columns} FROM typed_records WHERE table_name = '{table}'"
        connection.execute(f"COPY ({query}) TO '{output_dir}/{table}.parquet'")
    return output_dir


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL statement `name` in DuckDB against the inputs in `data_dir`."""
    return connect_duckdb(data_dir).sql(build_sql(name)).to_arrow_table()


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(result, key=_sort_key)


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        count = metric.get().value() if metric.isDefined() else 0
        return count + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def list_files_recursive(root_dir: Path | str, pattern: str = "*") -> set[str]:
    """Return relative paths of matching files under `root_dir`, excluding checksum files."""
    paths = (path for path in Path(root_dir).rglob(pattern) if path.is_file())
    return {str(path.relative_to(root_dir)) for path in paths if path.suffix != ".crc"}


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else str(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
