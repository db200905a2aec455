"""The command line. Each command is one step that a scheduler can call; see `--help`."""

from __future__ import annotations

import argparse
import csv
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stallworks.jobs import Job, all_jobs, job_parameters, stores_output
from stallworks.models.tables import open_tables
from stallworks.plans.refresh import Refresh, new_run_id
from stallworks.plans.warehouse import DEFAULT_NAME, Warehouse
from stallworks.quality.checks import DataTestsFailed, raise_on_failures
from stallworks.quality.deliveries import (
    column_drift,
    validate_headers,
    quarantine_rejects,
)
from stallworks.reports.dashboard import build_dashboard_metrics
from stallworks.scratch import materialize
from stallworks.session import build_session
from stallworks.sources.compaction import TARGET_FILE_BYTES, compact_table
from stallworks.sources.csv_files import read_as_delivery, read_export
from stallworks.sources.lake import Lake, convert_export
from stallworks.sources.parquet import PartitionedTable, save_table
from stallworks.sources.raw_zone import land_delivery
from stallworks.sources.schemas import INPUT_SCHEMAS, SOURCE_TABLES
from stallworks.streaming.changes import OrderState, OverdueOrders, QualityMonitor
from stallworks.streaming.items import ItemCsvIngest, ItemRevenue
from stallworks.streaming.orders import DailyOrders, ReviewMatcher

STREAMS = {
    "item-csv": ItemCsvIngest,
    "item-revenue": ItemRevenue,
    "daily-orders": DailyOrders,
    "review-match": ReviewMatcher,
    "order-state": OrderState,
    "quality-monitor": QualityMonitor,
    "overdue-orders": OverdueOrders,
}


class AuditFailed(Exception):
    """The audit of an export has findings."""


def land(args: argparse.Namespace) -> None:
    """Write the files of a delivery into the raw zone."""
    delivery = (
        build_session().read.schema(INPUT_SCHEMAS["raw_csv"]).parquet(args.delivery)
    )
    _write_or_print(land_delivery(delivery, args.raw), args.output)


def audit(args: argparse.Namespace) -> None:
    """Check the raw CSV files for drifted headers, unfit records and columns that turn to null."""
    spark = build_session()
    delivery = materialize(read_as_delivery(spark, *_get_export_args(args)))
    headers = save_table(validate_headers(delivery), f"{args.output}/csv_headers")
    rejects = quarantine_rejects(delivery, args.output).summary
    findings = [headers.where("verdict != 'ok'"), rejects.where("records_rejected > 0")]
    if args.lake:
        drift = column_drift(
            Lake(spark, args.lake).tables(), read_export(spark, *_get_export_args(args))
        )
        findings.append(
            save_table(drift, f"{args.output}/column_drift").where("has_drifted")
        )
    for found in findings:
        _print_csv(found)
    if args.strict and not all(found.isEmpty() for found in findings):
        raise AuditFailed(f"the export has faults; see {args.output}")


def convert(args: argparse.Namespace) -> None:
    """Convert the raw CSV files to one Parquet folder per table."""
    convert_export(
        build_session(), args.raw, args.processed, dict(args.file), args.allow_missing
    )


def publish(args: argparse.Namespace) -> None:
    """Publish the raw CSV files as the lake's next release."""
    spark = build_session()
    print(Lake(spark, args.lake).publish(read_export(spark, *_get_export_args(args))))


def superseded(args: argparse.Namespace) -> None:
    """List the folders of the lake's old releases, which are safe to delete."""
    for release in Lake(build_session(), args.lake).superseded_releases(args.keep):
        print(release)


def compact(args: argparse.Namespace) -> None:
    """Merge the small files of a Parquet table that is partitioned by a date."""
    table = PartitionedTable.found_at(build_session(), args.table)
    print(f"partitions rewritten: {len(compact_table(table, args.target_bytes))}")


def load(args: argparse.Namespace) -> None:
    """Replace the warehouse's source tables by those of the lake."""
    warehouse = _open_warehouse(args)
    warehouse.load_sources(Lake(warehouse.spark, args.lake).tables())


def build(args: argparse.Namespace) -> None:
    """Build the staging views and fact tables, then test them."""
    warehouse = _open_warehouse(args).attach()
    warehouse.build_models()
    if not args.no_tests:
        raise_on_failures(warehouse.run_tests())


def test(args: argparse.Namespace) -> None:
    """Run the data tests on the models as they are."""
    raise_on_failures(_open_warehouse(args).attach().run_tests())


def refresh(args: argparse.Namespace) -> None:
    """Run publish, load and build as one resumable run."""
    warehouse = _open_warehouse(args)
    lake = Lake(warehouse.spark, args.lake)
    raw_dir, files, allow_missing = _get_export_args(args)
    run = Refresh(
        raw_dir, lake, warehouse, args.run_id, files, allow_missing=allow_missing
    )
    print(f"run id: {run.run_id}", flush=True)
    raise_on_failures(run.run(args.retries, args.retry_delay))


def merge(args: argparse.Namespace) -> None:
    """Apply a feed of order changes to the warehouse's orders and fact tables."""
    warehouse = _open_warehouse(args).attach()
    reader = warehouse.spark.read.schema(INPUT_SCHEMAS["order_changes"])
    warehouse.merge_changes(reader.parquet(args.changes))


def dashboard(args: argparse.Namespace) -> None:
    """Answer the dashboard's four questions from the stored fact tables."""
    _write_or_print(
        build_dashboard_metrics(_open_warehouse(args).attach()).orderBy(
            "metric", "label"
        ),
        args.output,
    )


def sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables and views."""
    _write_or_print(
        _open_warehouse(args).attach().spark.sql(args.statement), args.output
    )


def run(args: argparse.Namespace) -> None:
    """Run one named job, and store or show its result."""
    job = all_jobs()[args.job]
    options = dict(_parse_job_parameter(job, text) for text in args.set)
    if stores_output(job):
        options["output_dir"] = args.output
    result = job(build_session(), args.data, **options)
    if args.output:
        save_table(result, f"{args.output}/results/{args.job}")
    else:
        _print_csv(result)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` knows, with their parameters."""
    for name, job in all_jobs().items():
        print(f"{name:30} {_docstring_summary(job)}")
        for parameter, default in job_parameters(job).items():
            print(f"{'':32} --set '{parameter}={default}'")


def stream(args: argparse.Namespace) -> None:
    """Process what has arrived in a stream's inbox, once or continuously."""
    spark = build_session()
    tables = open_tables(spark, args.data) if args.data else None
    job = STREAMS[args.stream](spark, args.inbox, args.output, tables)
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command; return its exit status: 1 if the data has faults, 2 if files are missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stallworks").setLevel(logging.INFO)
    try:
        args.command(args)
    except (DataTestsFailed, AuditFailed) as failure:
        print(failure, file=sys.stderr)
        return 1
    except FileNotFoundError as missing:
        print(f"not found: {missing}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stallworks", description="Marketplace analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: argparse.ArgumentParser) -> Callable:
        sub = commands.add_parser(
            command.__name__, help=_docstring_summary(command), parents=shared
        )
        sub.set_defaults(command=command)
        return sub.add_argument

    raw, lake, warehouse, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    raw.add_argument(
        "--raw", required=True, help="folder of <table>/*.csv, or of a flat export"
    )
    raw.add_argument(
        "--allow-missing", action="store_true", help="a table without files is empty"
    )
    raw.add_argument(
        "--file",
        action="append",
        default=[],
        type=_table_files,
        metavar="TABLE=PATTERN",
        help="where else below the raw folder a table's files are; may be given several times",
    )
    lake.add_argument("--lake", required=True, help="folder of the lake's releases")
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--name", default=DEFAULT_NAME, help="prefix of its catalog namespaces"
    )
    result.add_argument(
        "--output", help="new Parquet folder for the result; else it is printed"
    )

    option = add(land, result)
    option(
        "--delivery",
        required=True,
        help="Parquet table of file_path, record_no, record_text",
    )
    option("--raw", required=True, help="folder to land the files in")
    option = add(audit, raw)
    option(
        "--output",
        required=True,
        help="folder for the findings and the rejected records",
    )
    option("--strict", action="store_true", help="exit with 1 if anything is found")
    option("--lake", help="a lake to compare the columns with")
    add(convert, raw)(
        "--processed", required=True, help="folder for the Parquet tables"
    )
    add(publish, raw, lake)
    add(superseded, lake)(
        "--keep", type=int, default=1, help="how many releases to leave out"
    )
    option = add(compact)
    option("--table", required=True, help="folder of the table")
    option(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of a merged file",
    )
    add(load, lake, warehouse)
    add(build, warehouse)("--no-tests", action="store_true", help="only build")
    add(test, warehouse)
    option = add(refresh, raw, lake, warehouse)
    option(
        "--run-id",
        default=new_run_id(),
        help="give that of a broken-off run to resume it",
    )
    option(
        "--retries", type=int, default=1, help="further attempts at a stage that fails"
    )
    option(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds to wait before each of them",
    )
    add(merge, warehouse)(
        "--changes", required=True, help="Parquet table of order changes"
    )
    add(dashboard, warehouse, result)
    add(sql, warehouse, result)("statement")
    option = add(run)
    option("job", choices=all_jobs(), metavar="job", help="see the command `jobs`")
    option(
        "--data",
        required=True,
        help="folder of <table>.parquet inputs, or of a warehouse",
    )
    option("--output", help="folder for the result and all else that the job stores")
    option(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's parameter",
    )
    add(jobs)
    option = add(stream)
    option("stream", choices=STREAMS)
    option("--inbox", required=True, help="folder in which <table>/* files arrive")
    option(
        "--output", required=True, help="folder for the stream's tables and checkpoints"
    )
    option("--data", help="where the tables that stand still are, as for `run`")
    option(
        "--every", metavar="INTERVAL", help="keep running, for example with '1 minute'"
    )
    return parser


def _table_files(text: str) -> tuple[str, str]:
    table, _, pattern = text.partition("=")
    if table not in SOURCE_TABLES or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATTERN with one of {SOURCE_TABLES}"
        )
    return table, pattern


def _parse_job_parameter(job: Job, text: str) -> tuple[str, object]:
    """Read `name=value` as the type of that parameter's default. A time without a zone is UTC."""
    name, _, value = text.partition("=")
    defaults = job_parameters(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no parameter {name!r}; see the command `jobs`"
        )
    kind = type(defaults[name])
    if kind is dt.datetime:
        moment = dt.datetime.fromisoformat(value)
        return name, moment.replace(tzinfo=moment.tzinfo or dt.timezone.utc)
    return name, dt.date.fromisoformat(value) if kind is dt.date else kind(value)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.name)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_export_args(args: argparse.Namespace) -> tuple[str, dict[str, str], bool]:
    return args.raw, dict(args.file), args.allow_missing


def _write_or_print(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        _print_csv(rows)


def _print_csv(rows: DataFrame) -> None:
    """Print all rows as CSV, holding one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(rows.columns)
    writer.writerows(rows.toLocalIterator())
