"""Aggregate messages from across the whole feed into one row per flight."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.times import utc_date
from flightloom.operators.relational import to_struct_type, with_pushdown_barrier
from flightloom.plans.feed.reports import broken_files, quarantine_table
from flightloom.session import use_performance_settings
from flightloom.sinks.day_table import DayTable
from flightloom.sources.records import align_records, cast_aligned_fields
from flightloom.storage import materialize

logger = logging.getLogger(__name__)

STAGES = ("check_in", "boarding", "departed", "arrived", "cancelled")

_REQUIRED = "flight_number string, departure_time timestamp, reported_at timestamp"
_DETAILS = (
    "departure_airport string, arrival_airport string, status string, gate string, "
    "delay_minutes double"
)


@dataclass(frozen=True)
class FeedTable:
    """A table built from the feed, with counts of skipped records and malformed files."""

    table: DayTable
    skipped_records: int
    broken_files: int


def report_order() -> Column:
    """Return the sort key for a flight's records: report time, file key, then record number."""
    return F.struct("reported_at", "file_key", "record_no")


def aggregate_flight_messages(
    parsed_df: DataFrame,
    detail_schema: str,
    aggregations: Mapping[str, Column],
    quarantine_path: str,
) -> tuple[DataFrame, int, int]:
    """Return ``aggregations`` per flight, and the counts of skipped records and malformed files.

    Flights are keyed by flight number and departure time. ``detail_schema`` declares the other
    columns that the aggregations use. Records missing the flight number or either timestamp are
    skipped, and malformed files are listed at ``quarantine_path``. Both form separate groups in the
    same aggregation, so the feed is parsed once and only the aggregated rows are materialized.
    """
    spark = parsed_df.sparkSession
    schema = to_struct_type(f"{_REQUIRED}, {detail_schema}")
    records_df = align_records(parsed_df, schema.names, keep_files=True).select(
        "ds",
        "file_key",
        "fault",
        "record_no",
        with_pushdown_barrier(*cast_aligned_fields(schema)),
    )
    is_valid = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in to_struct_type(_REQUIRED).names)
    )
    grouped = records_df.groupBy(
        F.when(is_valid, F.struct("flight_number", "departure_time")).alias("flight"),
        F.when(F.isnotnull("fault"), F.struct("ds", "file_key", "fault")).alias(
            "broken"
        ),
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    with use_performance_settings(spark):
        aggregated_df = materialize(
            grouped.agg(*agg_exprs, F.count("record_no").alias("record_count"))
        )
        rejected_df = aggregated_df.where(F.isnull("flight"))
        quarantine_table(spark, quarantine_path).replace_all(
            broken_files(rejected_df.select("broken.*"))
        )
        skipped_count, malformed_count = rejected_df.agg(
            F.zeroifnull(F.sum("record_count")), F.count("broken")
        ).first()
    if skipped_count or malformed_count:
        logger.warning(
            "%d records skipped; %d broken files in %s",
            skipped_count,
            malformed_count,
            quarantine_path,
        )
    flights_df = aggregated_df.where(F.isnotnull("flight")).select(
        "flight.*", *aggregations, "record_count"
    )
    return flights_df, skipped_count, malformed_count


def store_milestones(
    parsed_df: DataFrame, destination: str, quarantine_path: str
) -> FeedTable:
    """Overwrite ``destination`` with one row per flight, partitioned by UTC departure date.

    Each detail column takes its latest non-null value, so a later null never overwrites it. For
    each of the `STAGES`, ``<stage>_at`` is the earliest report time with that status. Stages may
    arrive in any order.
    """
    latest_values = {
        name: F.max_by(name, F.when(F.isnotnull(name), report_order()))
        for name in to_struct_type(_DETAILS).names
    }
    milestone_times = {
        f"{stage}_at": F.min(F.when(F.col("status") == stage, F.col("reported_at")))
        for stage in STAGES
    }
    flights_df, *rejected_counts = aggregate_flight_messages(
        parsed_df, _DETAILS, latest_values | milestone_times, quarantine_path
    )
    flights_df = flights_df.withColumn("departure_dt", utc_date("departure_time"))
    table = DayTable(
        parsed_df.sparkSession, destination, "departure_dt", flights_df.schema
    )
    table.replace_all(flights_df)
    return FeedTable(table, *rejected_counts)
