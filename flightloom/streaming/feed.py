"""Streaming jobs that process feed files as they arrive.

Each job reads a file at most once and accepts arbitrarily late files. All take an optional
``arrivals`` stream, which avoids listing the entire feed (see `watch_day_partitions`).
"""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightloom.plans.feed.conversion import (
    PROFILED_SCHEMA,
    profile_pieces,
    write_day_folders,
)
from flightloom.plans.feed.latest import copy_files, get_latest_keys
from flightloom.plans.feed.messages import RAW_SCHEMA, raw_records
from flightloom.plans.feed.reports import (
    DayReport,
    broken_files,
    finalize_reports,
    quarantine_table,
)
from flightloom.sinks.day_table import DayTable
from flightloom.sources.feed import read_files
from flightloom.sources.pieces import parse_file_splits
from flightloom.storage import HadoopFileSystem, cached, join_path
from flightloom.streaming.intake import FILES_PER_BATCH, Intake, watch_day_partitions

ReportHandler = Callable[[DayReport], None]


def _publish_reports(
    days: Iterable[date], reports: Iterable[DayReport], on_report: ReportHandler | None
) -> None:
    for report in finalize_reports(days, reports):
        if on_report:
            on_report(report)


def stream_compact(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    until_caught_up: bool = False,
    on_report: ReportHandler | None = None,
    declared: str | None = None,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the same output as `compact_days`, rewriting only the days that have new files.

    New files are parsed into a staging table in the checkpoint directory. Each affected day is
    rebuilt from that table, since one new value can change a column's type. If a day fails, the
    failure is logged, its previous output is retained and the stream continues. ``on_report``
    receives every outcome, for example to raise an alert.
    """
    intake = Intake(spark, source, checkpoint, PROFILED_SCHEMA)

    def compact_files(files_df: DataFrame, days: Sequence[date], step: int) -> None:
        intake.record(profile_pieces(parse_file_splits(files_df, source)), step)
        if days:
            _publish_reports(
                days,
                write_day_folders(intake.read(days), destination, declared),
                on_report,
            )

    process_days = partial(intake.take_new, handle=compact_files)
    return watch_day_partitions(
        spark, source, process_days, checkpoint, until_caught_up, arrivals
    )


def stream_latest(
    spark: SparkSession,
    source: str,
    destination: str,
    namespace: str,
    checkpoint: str,
    until_caught_up: bool = False,
    on_report: ReportHandler | None = None,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Copy a day's latest file whenever a greater key arrives, reporting as `stream_compact` does.

    The only state is a high-water mark per day: the greatest file key processed so far.
    """
    fs = HadoopFileSystem(spark)
    state_path = join_path(checkpoint, "newest.json")

    def process_days(days: Sequence[date]) -> None:
        high_water_marks = (
            json.loads(fs.read_text(state_path)) if fs.exists(state_path) else {}
        )
        files_df = read_files(spark, source, days, newest_only=True)
        latest_keys = get_latest_keys(files_df).items()
        if new_keys := {
            day: key
            for day, key in latest_keys
            if key > high_water_marks.get(str(day), "")
        }:
            _publish_reports(
                new_keys,
                copy_files(files_df, source, destination, namespace, new_keys),
                on_report,
            )
            high_water_marks |= {str(day): key for day, key in new_keys.items()}
            fs.write_text(state_path, json.dumps(high_water_marks))

    return watch_day_partitions(
        spark, source, process_days, checkpoint, until_caught_up, arrivals
    )


def raw_table(spark: SparkSession, root: str) -> DayTable:
    """Return the raw record table written by `stream_append`."""
    return DayTable(spark, root, "ds", RAW_SCHEMA)


def stream_append(
    spark: SparkSession,
    source: str,
    destination: str,
    quarantine: str,
    checkpoint: str,
    until_caught_up: bool = False,
    files_per_step: int = FILES_PER_BATCH,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Append each file's `raw_records` exactly once, or list it in ``quarantine`` if malformed.

    Unlike compaction, this never rewrites a record, so its cost depends only on the new files.
    """
    records_table = raw_table(spark, destination)
    rejects_table = quarantine_table(spark, quarantine)
    intake = Intake(spark, source, checkpoint, files_per_step=files_per_step)

    def append_files(files_df: DataFrame, days: Sequence[date], step: int) -> None:
        with cached(parse_file_splits(files_df, source)) as parsed_df:
            records_table.add_batch(raw_records(parsed_df), step)
            rejects_table.add_batch(broken_files(parsed_df), step)
        intake.record(files_df, step)

    process_days = partial(intake.take_new, handle=append_files)
    return watch_day_partitions(
        spark, source, process_days, checkpoint, until_caught_up, arrivals
    )
