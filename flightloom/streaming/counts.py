"""Streaming count aggregations over flights and flight updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.flights import count_status
from flightloom.functions.times import utc_date
from flightloom.plans.mart.publishing import mart_table
from flightloom.plans.mart.status import (
    COUNT_KEYS,
    COUNT_SCHEMA,
    MART_ORDER,
    count_statuses,
    filter_departures,
    build_mart_rows,
)
from flightloom.sinks.day_table import DayTable
from flightloom.storage import join_path
from flightloom.streaming.runner import sync_aggregate_to_table, start_stream

_WINDOW_KEYS = ("window_start", "departure_airport")


def stream_mart(
    flights: DataFrame,
    read_airports: Callable[[], DataFrame],
    destination: str,
    checkpoint: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Incrementally update the `mart_table` at ``destination`` from a stream of flights.

    The airport dimension is reloaded for each micro-batch. A row's airport attributes and
    ``loaded_dttm`` come from the micro-batch that last changed its count.
    """
    table = mart_table(flights.sparkSession, destination)

    def enrich_counts(changed_df: DataFrame) -> DataFrame:
        return build_mart_rows(changed_df, read_airports())

    counts_df = count_statuses(flights)
    return sync_aggregate_to_table(
        counts_df, COUNT_KEYS, table, checkpoint, until_caught_up, enrich_counts
    )


def closed_day_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of daily counts written by `stream_closed_days`."""
    schema = f"{COUNT_SCHEMA}, late_count bigint"
    return DayTable(spark, root, "observation_dt", schema, sort_keys=MART_ORDER)


def late_flight_table(
    spark: SparkSession, root: str, flight_schema: StructType
) -> DayTable:
    """Return the table of full late records from `stream_closed_days`, by departure date."""
    schema = StructType([*flight_schema, StructField("observation_dt", DateType())])
    return DayTable(spark, root, "observation_dt", schema)


def stream_closed_days(
    flights: DataFrame,
    destination: str,
    late_destination: str,
    checkpoint: str,
    until_caught_up: bool = False,
) -> list[StreamingQuery]:
    """Count flights per day with a UTC midnight cutoff and route late records to a separate table.

    Lateness is based on ``recorded_at`` rather than processing time, so ``cnt`` and
    ``late_count`` are deterministic on replay. Each output has its own streaming query.
    """
    spark = flights.sparkSession
    departures_df = filter_departures(flights)
    is_late = F.coalesce(
        utc_date("recorded_at") > F.col("observation_dt"), F.lit(False)
    )
    counts_df = departures_df.groupBy(*COUNT_KEYS).agg(
        F.count_if(~is_late).alias("cnt"), F.count_if(is_late).alias("late_count")
    )
    counts_table = closed_day_table(spark, destination)
    late_table = late_flight_table(spark, late_destination, flights.schema)
    counts_checkpoint = join_path(checkpoint, "counts")
    late_checkpoint = join_path(checkpoint, "late")
    return [
        sync_aggregate_to_table(
            counts_df, COUNT_KEYS, counts_table, counts_checkpoint, until_caught_up
        ),
        start_stream(
            departures_df.where(is_late),
            late_table.add_batch,
            late_checkpoint,
            until_caught_up,
        ),
    ]


def window_table(spark: SparkSession, root: str) -> DayTable:
    """Return the output table of `stream_windows`, partitioned by each window's UTC start date."""
    schema = (
        "window_start timestamp, departure_airport string, update_count bigint, "
        "delayed_count bigint, cancelled_count bigint, window_dt date"
    )
    return DayTable(spark, root, "window_dt", schema, sort_keys=_WINDOW_KEYS)


def stream_windows(
    updates: DataFrame, destination: str, checkpoint: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Count updates per airport in 60-minute windows that slide every 15 minutes.

    Deletes are excluded, and redelivered updates are deduplicated however late they arrive.
    """
    counts_df = (
        updates.where(~F.col("is_deleted"))
        .select("update_id", "changed_at", "departure_airport", "status")
        .dropDuplicates(["update_id"])
        .groupBy(
            F.window("changed_at", "60 minutes", "15 minutes"), "departure_airport"
        )
        .agg(
            F.count("*").alias("update_count"),
            count_status("delayed"),
            count_status("cancelled"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_dt": utc_date("window.start"),
            }
        )
        .drop("window")
    )
    table = window_table(updates.sparkSession, destination)
    return sync_aggregate_to_table(
        counts_df, _WINDOW_KEYS, table, checkpoint, until_caught_up
    )
