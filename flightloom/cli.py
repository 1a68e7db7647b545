"""Command-line interface for running the jobs from a scheduler.

The exit code is 0 on success, 1 if a day failed or had no input data, and 2 for invalid
arguments.
"""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightloom.errors import FlightloomError
from flightloom.functions.times import (
    ONE_DAY,
    as_utc,
    get_run_date,
    get_days_in_interval,
)
from flightloom.operators.relational import preview
from flightloom.plans.catalog import REPORTS
from flightloom.plans.feed import compaction, folding, history, latest, typed_load
from flightloom.plans.feed.reports import DayReport, Outcome
from flightloom.plans.flights import transfers
from flightloom.plans.flights.store import FlightStore
from flightloom.plans.mart import databases, late_rows, publishing, status
from flightloom.session import build_session
from flightloom.sources.database import DEFAULT_READERS, Database
from flightloom.sources.feed import days_to_load
from flightloom.sources.pieces import read_file_splits
from flightloom.streaming import bursts, counts, current_status, follow_ups
from flightloom.streaming import feed as feed_streams
from flightloom.streaming.runner import await_all, read_parquet_stream

Job = Callable[[SparkSession, argparse.Namespace], list[DayReport] | None]


def _connection(path: str) -> Database:
    """Load connection settings from a JSON file to keep passwords out of process lists and logs."""
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} is not a connection file: {error}"
        ) from error


_OPTIONS = {
    "source": dict(required=True, help="the feed's root, with one folder per day"),
    "destination": dict(required=True, help="the folder to write to"),
    "namespace": dict(required=True, help="the team whose folder gets the files"),
    "checkpoint": dict(
        required=True, help="a shared folder that records the stream's progress"
    ),
    "quarantine": dict(required=True, help="the folder that lists broken files"),
    "flights": dict(required=True, help="Parquet with the flights"),
    "airports": dict(required=True, help="Parquet with the airport directory"),
    "updates": dict(required=True, help="Parquet with changes to flights"),
    "runs": dict(required=True, help="Parquet with the scheduler's past runs"),
    "warehouse": dict(
        required=True, type=_connection, help="the flight database, as a JSON file"
    ),
    "directory": dict(
        required=True, type=_connection, help="the airport database, as a JSON file"
    ),
    "flights-table": dict(default="flights", help="default: %(default)s"),
    "airports-table": dict(default="airports", help="default: %(default)s"),
    "readers": dict(
        type=int, default=DEFAULT_READERS, help="connections; default: %(default)s"
    ),
    "day": dict(type=date.fromisoformat, help="yyyy-MM-dd; default: the newest"),
    "days": dict(
        type=date.fromisoformat,
        nargs="+",
        help="yyyy-MM-dd ...; default: the run's day",
    ),
    "all-days": dict(action="store_true", help="work on every day instead"),
    "run-at": dict(
        type=datetime.fromisoformat, help="the run's time, in UTC; default: now"
    ),
    "daily": dict(required=True, help="the destination of the command 'compact'"),
    "start": dict(
        type=datetime.fromisoformat, help="inclusive, in UTC; default: yesterday"
    ),
    "end": dict(
        type=datetime.fromisoformat,
        help="exclusive, in UTC; default: a day after start",
    ),
    "loaded-at": dict(type=datetime.fromisoformat, help="the load stamp; default: now"),
    "schema": dict(
        help="declared column types, such as 'message_id bigint, gate string'"
    ),
    "late-destination": dict(
        required=True, help="the folder for flights that came too late"
    ),
    "tables": dict(
        required=True, help="a folder that holds each table as <name>.parquet"
    ),
    "name": dict(
        required=True, choices=REPORTS, metavar="NAME", help="see the command 'reports'"
    ),
    "save-to": dict(
        help="a new folder for the result as Parquet; default: show its first rows"
    ),
    "match-columns": dict(
        action="store_true", help="recognise renamed columns by their values"
    ),
    "until-caught-up": dict(
        action="store_true", help="stop instead of waiting for more files"
    ),
}

_DAY_OPTIONS = ("days", "all-days", "run-at")

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(*options: str) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand named after it, with the given `_OPTIONS`."""

    def register(job: Job) -> Job:
        _COMMANDS[job.__name__.strip("_").replace("_", "-")] = (job, options)
        return job

    return register


def _resolve_days(args: argparse.Namespace) -> list[date] | None:
    return None if args.all_days else args.days or [get_run_date(args.run_at)]


def _resolve_interval(args: argparse.Namespace) -> tuple[datetime, datetime]:
    start = as_utc(args.start or get_run_date() - ONE_DAY)
    return start, as_utc(args.end or start + ONE_DAY)


def _tables(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return [spark.read.parquet(path) for path in paths]


def _read_parquet_stream(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_stream(spark, path, spark.read.parquet(path).schema)


def _get_stream_args(args: argparse.Namespace) -> tuple[str, str, bool]:
    return args.destination, args.checkpoint, args.until_caught_up


def _print_report(report: DayReport) -> None:
    non_null_fields = {
        name: value for name, value in asdict(report).items() if value is not None
    }
    print(json.dumps(non_null_fields, default=str, ensure_ascii=False), flush=True)


@_register_command("source", "day")
def _inspect_latest(spark, args):
    """Show the name, size and first records of the latest file in the feed or for a given day."""
    day = args.day or latest.find_latest_day(spark, args.source)
    preview_df = latest.inspect_latest(spark, args.source, day)
    preview_df.show(preview_df.count(), truncate=80)


@_register_command("source", "destination", "namespace", *_DAY_OPTIONS)
def _copy_latest(spark, args):
    """Copy a day's latest file as CSV."""
    return latest.copy_latest(
        spark, args.source, args.destination, args.namespace, _resolve_days(args)
    )


@_register_command("source", "destination", "namespace", *_DAY_OPTIONS)
def _convert_latest(spark, args):
    """Convert a day's latest file to Parquet."""
    return latest.convert_latest(
        spark, args.source, args.destination, args.namespace, _resolve_days(args)
    )


@_register_command("source", "destination", *_DAY_OPTIONS, "schema", "match-columns")
def _compact(spark, args):
    """Compact a day's files into a Parquet directory."""
    options = _resolve_days(args), args.schema, args.match_columns
    return compaction.compact_days(spark, args.source, args.destination, *options)


@_register_command("daily", "destination")
def _merge_history(spark, args):
    """Merge all compacted days into one table with a unified schema."""
    history.merge_days(spark, args.daily, args.destination)


@_register_command("source", "destination", *_DAY_OPTIONS, "schema")
def _load_typed(spark, args):
    """Load the feed with a fixed schema and quarantine non-conforming data."""
    schema = args.schema or typed_load.MESSAGE_SCHEMA
    typed_load.load_typed(
        spark, args.source, args.destination, schema, _resolve_days(args)
    )


@_register_command("source", "destination", "quarantine")
def _store_milestones(spark, args):
    """Aggregate the entire feed into one row per flight, with a timestamp for each milestone."""
    parsed = read_file_splits(
        spark, args.source, days_to_load(spark, args.source, None)
    )
    folding.store_milestones(parsed, args.destination, args.quarantine)


@_register_command("source", "destination", "checkpoint", "until-caught-up", "schema")
def _follow_compact(spark, args):
    """Continuously compact the days that receive new files."""
    options = *_get_stream_args(args), _print_report, args.schema
    feed_streams.stream_compact(spark, args.source, *options).awaitTermination()


@_register_command(
    "source", "destination", "namespace", "checkpoint", "until-caught-up"
)
def _follow_latest(spark, args):
    """Continuously copy the latest file of each day that receives new files."""
    locations = args.source, args.destination, args.namespace, args.checkpoint
    query = feed_streams.stream_latest(
        spark, *locations, args.until_caught_up, _print_report
    )
    query.awaitTermination()


@_register_command(
    "source", "destination", "quarantine", "checkpoint", "until-caught-up"
)
def _follow_append(spark, args):
    """Continuously append new files to a single raw table."""
    locations = args.source, args.destination, args.quarantine, args.checkpoint
    feed_streams.stream_append(
        spark, *locations, args.until_caught_up
    ).awaitTermination()


@_register_command("flights", "start", "end")
def _status_counts(spark, args):
    """Show the first ten counts by airport and status for an interval."""
    counts_df = status.status_counts(
        spark.read.parquet(args.flights), *_resolve_interval(args)
    )
    preview(counts_df, 10).show(truncate=False)


@_register_command("flights", "airports", "start", "end")
def _status_mart(spark, args):
    """Show the first ten mart rows for an interval."""
    tables = _tables(spark, args.flights, args.airports)
    preview(status.status_mart(*tables, *_resolve_interval(args)), 10).show(
        truncate=False
    )


@_register_command("flights", "airports", "destination", "start", "end", "loaded-at")
def _publish_mart(spark, args):
    """Overwrite a range of whole days in the mart."""
    tables = _tables(spark, args.flights, args.airports)
    publishing.refresh_mart(
        *tables, args.destination, *_resolve_interval(args), args.loaded_at
    )


@_register_command(
    "flights", "airports", "destination", "namespace", "start", "end", "loaded-at"
)
def _deliver_mart(spark, args):
    """Export a date range of the mart as one named file per day."""
    tables = _tables(spark, args.flights, args.airports)
    days = get_days_in_interval(*_resolve_interval(args))
    publishing.deliver_mart_files(
        *tables, args.destination, args.namespace, days, args.loaded_at
    )


@_register_command(
    "warehouse",
    "directory",
    "destination",
    "start",
    "end",
    "loaded-at",
    "flights-table",
    "airports-table",
    "readers",
)
def _publish_from_databases(spark, args):
    """Overwrite a range of whole days in the mart with data from two SQL databases."""
    databases.publish_from_databases(
        spark,
        args.warehouse,
        args.directory,
        args.destination,
        *_resolve_interval(args),
        args.loaded_at,
        flights_table=args.flights_table,
        airports_table=args.airports_table,
        readers=args.readers,
    )


@_register_command("flights", "airports", "runs", "destination", "loaded-at")
def _catch_up(spark, args):
    """Backfill missing and stale days in the mart."""
    tables = _tables(spark, args.flights, args.airports, args.runs)
    reasons = late_rows.backfill_outdated_days(
        *tables, args.destination, args.loaded_at
    )
    return [
        DayReport(day, Outcome.WRITTEN, reason=reason)
        for day, reason in sorted(reasons.items())
    ]


@_register_command(
    "warehouse", "destination", "start", "end", "flights-table", "readers"
)
def _archive_flights(spark, args):
    """Extract whole days of flights from a SQL database to Parquet."""
    read_options = args.flights_table, args.readers
    transfers.archive_flights(
        spark, args.warehouse, args.destination, *_resolve_interval(args), *read_options
    )


@_register_command("flights", "destination", *_DAY_OPTIONS)
def _export_flights(spark, args):
    """Export flights as CSV, with one directory per date."""
    transfers.export_csv(
        spark.read.parquet(args.flights), args.destination, _resolve_days(args)
    )


@_register_command("flights", "destination")
def _store_flights(spark, args):
    """Load flights into a flight store so that updates can be merged later."""
    FlightStore(spark, args.destination).load(spark.read.parquet(args.flights))


@_register_command("updates", "destination")
def _merge_updates(spark, args):
    """Merge late-arriving updates into a flight store."""
    FlightStore(spark, args.destination).merge(spark.read.parquet(args.updates))


@_register_command(
    "flights", "airports", "destination", "checkpoint", "until-caught-up"
)
def _follow_mart(spark, args):
    """Continuously update the mart as flight records arrive."""
    sources = _read_parquet_stream(spark, args.flights), lambda: spark.read.parquet(
        args.airports
    )
    counts.stream_mart(*sources, *_get_stream_args(args)).awaitTermination()


@_register_command(
    "flights", "destination", "late-destination", "checkpoint", "until-caught-up"
)
def _follow_closed_days(spark, args):
    """Count streamed flights in daily windows closing at midnight; write late rows separately."""
    locations = args.destination, args.late_destination, args.checkpoint
    flights_df = _read_parquet_stream(spark, args.flights)
    await_all(counts.stream_closed_days(flights_df, *locations, args.until_caught_up))


@_register_command("flights", "destination", "checkpoint", "until-caught-up")
def _follow_bursts(spark, args):
    """Group streamed cancellations into bursts."""
    bursts.stream_bursts(
        _read_parquet_stream(spark, args.flights), *_get_stream_args(args)
    ).awaitTermination()


@_register_command("updates", "destination", "checkpoint", "until-caught-up")
def _follow_statuses(spark, args):
    """Maintain a table of each flight's current status."""
    updates_df = _read_parquet_stream(spark, args.updates)
    current_status.stream_statuses(
        updates_df, *_get_stream_args(args)
    ).awaitTermination()


@_register_command("updates", "destination", "checkpoint", "until-caught-up")
def _follow_windows(spark, args):
    """Maintain update counts per airport over one-hour sliding windows."""
    counts.stream_windows(
        _read_parquet_stream(spark, args.updates), *_get_stream_args(args)
    ).awaitTermination()


@_register_command("flights", "updates", "destination", "checkpoint", "until-caught-up")
def _follow_delays(spark, args):
    """Track which delayed flights received an update within two hours."""
    sources = _read_parquet_stream(spark, args.flights), _read_parquet_stream(
        spark, args.updates
    )
    follow_ups.stream_follow_ups(*sources, *_get_stream_args(args)).awaitTermination()


@_register_command()
def _reports(spark, args):
    """List the available reports."""
    for name, report in REPORTS.items():
        print(f"{name:28}{report.__doc__.splitlines()[0]}")


@_register_command("name", "tables", "save-to")
def _report(spark, args):
    """Run one report on a directory of tables."""
    report_df = REPORTS[args.name](spark, args.tables)
    if args.save_to:
        report_df.write.parquet(args.save_to)
    else:
        report_df.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        day_group = (
            subparser.add_mutually_exclusive_group() if "days" in options else subparser
        )
        for option in options:
            group = day_group if option in _DAY_OPTIONS else subparser
            group.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its day reports as JSON lines, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"flightloom {args.command}"
    )
    try:
        reports = args.job(spark, args) or []
    except FlightloomError as error:
        print(f"flightloom: {error}", file=sys.stderr)
        return 1
    for report in reports:
        _print_report(report)
    return 0 if all(report.is_written for report in reports) else 1
