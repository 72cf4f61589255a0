"""Run the fleet warehouse from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulyard.jobs import JOBS
from haulyard.maintenance import tables as maintenance_tables
from haulyard.maintenance.bronze import ingest_events
from haulyard.ml import serving
from haulyard.ml import tables as model_tables
from haulyard.plans.refresh import refresh_domain
from haulyard.session import build_session
from haulyard.sources.compaction import DEFAULT_FILE_BYTES, compact
from haulyard.sources.inputs import read_source
from haulyard.sources.warehouse import (
    CATALOG_SETTING,
    RAW_FOLDERS,
    ROOT_SETTING,
    SESSION_CATALOG,
    Table,
    Warehouse,
)
from haulyard.streaming import corrections, monitors
from haulyard.streaming import tables as live_tables
from haulyard.streaming.runner import read_table_stream
from haulyard.transport import tables as transport_tables
from haulyard.transport.trips import ingest_tickets

INGESTS = {"maintenance": ingest_events, "transport": ingest_tickets}

STREAMS = {
    "events": corrections.keep_events_current,
    "open-failures": corrections.keep_open_failures_current,
    "site-counts": monitors.keep_site_counts_current,
    "downtime-pairs": monitors.keep_downtime_pairs_current,
    "failure-bursts": monitors.keep_failure_bursts_current,
}

COMPACTABLE_TABLES = {
    table.name: table
    for module in (maintenance_tables, transport_tables, live_tables, model_tables)
    for table in vars(module).values()
    if isinstance(table, Table) and not table.partition_by
}


def _get_maintenance_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    return Warehouse(spark, args.catalog, "maintenance", args.root)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new files and update the silver and gold tables of a domain."""
    return refresh_domain(spark, args.catalog, args.domain, args.root, args.data)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append newly landed files to the bronze table of a domain."""
    INGESTS[args.domain](
        Warehouse(spark, args.catalog, args.domain, args.root), every=args.every
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream updates from the maintenance bronze table into a live table."""
    warehouse = _get_maintenance_warehouse(spark, args)
    STREAMS[args.name](
        warehouse, read_table_stream(warehouse, maintenance_tables.BRONZE), args.every
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table into large files by month and print its unused directories."""
    warehouse = Warehouse(spark, args.catalog, args.domain, args.root)
    compact(warehouse, COMPACTABLE_TABLES[args.table], args.by, args.file_bytes)
    for folder in warehouse.stored(COMPACTABLE_TABLES[args.table]).unused_editions():
        print(folder.path)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the failure classifier on all labelled readings and save it."""
    readings = read_source(spark, args.data, "equipment_readings")
    serving.train_and_save(_get_maintenance_warehouse(spark, args), readings)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each truck's failure risk for a date with the saved classifier and store the results."""
    readings = read_source(spark, args.data, "equipment_readings")
    serving.score_fleet(_get_maintenance_warehouse(spark, args), readings, args.date)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one job over the source tables, and show or write its result."""
    if args.root:
        spark.conf.set(ROOT_SETTING, args.root)
        spark.conf.set(CATALOG_SETTING, args.catalog)
    result = JOBS[args.job](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "domain": {"choices": RAW_FOLDERS},
        "name": {"choices": STREAMS},
        "job": {"choices": JOBS, "metavar": "job", "help": "a name that `list` prints"},
        "table": {"choices": COMPACTABLE_TABLES, "metavar": "table"},
        "--by": {"help": "the column of the time or date"},
        "--file-bytes": {"type": int, "default": DEFAULT_FILE_BYTES},
        "--root": {"help": "the folder under which the warehouse is stored"},
        "--catalog": {"default": SESSION_CATALOG},
        "--data": {"help": "the folder of the source tables"},
        "--every": {
            "help": "keep running and look for new files this often, e.g. '1 minute'"
        },
        "--date": {"type": date.fromisoformat},
        "--output": {"help": "a new folder for the result, as Parquet"},
    }
    parser = argparse.ArgumentParser(prog="haulyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Print every job with its purpose.")
    for name, action, required_options, other_options in (
        ("refresh", _refresh, ["--root"], ["domain", "--data"]),
        ("ingest", _ingest, ["--root"], ["domain", "--every"]),
        ("stream", _stream, ["--root"], ["name", "--every"]),
        ("compact", _compact, ["--root", "--by"], ["domain", "table", "--file-bytes"]),
        ("train", _train, ["--root", "--data"], []),
        ("score", _score, ["--root", "--data", "--date"], []),
        ("run", _run, ["--data"], ["job", "--root", "--output"]),
    ):
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(action))
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(option, required=True, **options[option])
        for option in (*other_options, "--catalog"):
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(job)}" for name, job in JOBS.items()
            )
        )
    elif (result := args.action(spark or build_session(), args)) is not None:
        result.show(truncate=False)
