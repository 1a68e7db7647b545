"""Sessionize each airport's cancelled departures into bursts with gaps of at most one hour.

Spark's session windows need a watermark to emit changes, which would drop late rows. Instead,
the stream logs cancellations by day and rebuilds only the bursts affected by each micro-batch.
Departures in the same clock hour always belong to the same burst. Window functions therefore run
over at most one row per airport and hour, and the hour is also the join key from flight to burst.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.times import (
    ONE_DAY,
    ONE_HOUR,
    to_microseconds,
    time_bucket,
    utc_date,
)
from flightloom.operators.relational import collect_distinct_days
from flightloom.sinks.day_table import DayTable
from flightloom.storage import cached, join_path
from flightloom.streaming.runner import start_stream, get_stream_journal

_SPAN_COLUMNS = ("departure_airport", "first_departure", "last_departure")
_AIRPORT_HOUR_KEYS = ["departure_airport", "hour"]
_LOG_SCHEMA = (
    "departure_airport string, departure_time timestamp, flight_id bigint, ds date"
)


def burst_table(spark: SparkSession, root: str) -> DayTable:
    """Return the burst table, partitioned by the UTC date on which each burst ends."""
    schema = (
        "departure_airport string, first_departure timestamp, last_departure timestamp, "
        "flight_count bigint, last_dt date"
    )
    return DayTable(spark, root, "last_dt", schema, sort_keys=_SPAN_COLUMNS)


def _find_affected_spans(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge new cancellations into existing bursts and return the spans that contain any."""
    new_spans_df = (
        incoming_df.groupBy(
            "departure_airport", time_bucket("departure_time", ONE_HOUR)
        )
        .agg(
            F.min("departure_time").alias("first_departure"),
            F.max("departure_time").alias("last_departure"),
        )
        .select(*_SPAN_COLUMNS, F.lit(True).alias("is_new"))
    )
    window = Window.partitionBy("departure_airport").orderBy(
        "first_departure", "is_new"
    )
    max_prev_end = F.max("last_departure").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_burst = F.unix_micros("first_departure") - F.unix_micros(
        max_prev_end
    ) > to_microseconds(ONE_HOUR)
    return (
        existing_df.select(*_SPAN_COLUMNS, F.lit(False).alias("is_new"))
        .union(new_spans_df)
        .withColumn("opens", starts_burst)
        .withColumn("burst_no", F.count_if("opens").over(window))
        .groupBy("departure_airport", "burst_no")
        .agg(
            F.min("first_departure").alias("first_departure"),
            F.max("last_departure").alias("last_departure"),
            F.bool_or("is_new").alias("is_touched"),
        )
        .where("is_touched")
        .select(*_SPAN_COLUMNS)
    )


def _rebuild_bursts(
    existing_df: DataFrame, spans_df: DataFrame, cancellations_df: DataFrame
) -> DataFrame:
    """Recount the flights in each span and replace the existing bursts that it covers."""
    span_hours = F.sequence(
        *(time_bucket(bound, ONE_HOUR) for bound in _SPAN_COLUMNS[1:])
    )
    hours_df = spans_df.withColumn("hour", F.explode(span_hours))
    recounted_df = (
        cancellations_df.withColumn("hour", time_bucket("departure_time", ONE_HOUR))
        .join(hours_df, _AIRPORT_HOUR_KEYS)
        .groupBy(*_SPAN_COLUMNS)
        .agg(F.count_distinct("flight_id").alias("flight_count"))
        .withColumn("last_dt", utc_date("last_departure"))
    )
    unchanged_df = existing_df.withColumn(
        "hour", time_bucket("last_departure", ONE_HOUR)
    ).join(hours_df.select(*_AIRPORT_HOUR_KEYS), _AIRPORT_HOUR_KEYS, "anti")
    return unchanged_df.drop("hour").unionByName(recounted_df)


def stream_bursts(
    flights: DataFrame, destination: str, checkpoint: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Incrementally update the `burst_table`. A late flight may extend a burst or merge two."""
    spark = flights.sparkSession
    table = burst_table(spark, destination)
    cancellation_log = DayTable(
        spark, join_path(checkpoint, "cancellations"), "ds", _LOG_SCHEMA
    )
    journal = get_stream_journal(table, checkpoint)

    def read_candidate_bursts(batch_days: Sequence[date]) -> DataFrame:
        return table.read(day for day in table.days() if day + ONE_DAY >= batch_days[0])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.recover()
        with cached(batch_df.distinct()) as incoming_df:
            batch_days = collect_distinct_days(incoming_df, "ds")
            if not batch_days:
                return
            cancellation_log.add_batch(incoming_df, batch_id)
            with cached(
                _find_affected_spans(read_candidate_bursts(batch_days), incoming_df)
            ) as spans_df:
                span_days = F.sequence(
                    utc_date("first_departure"), utc_date("last_departure")
                )
                days = collect_distinct_days(spans_df, F.explode(span_days))
                journal.commit(
                    _rebuild_bursts(
                        table.read(days), spans_df, cancellation_log.read(days)
                    ),
                    days,
                )

    cancellations_df = (
        flights.where(F.col("status") == "cancelled")
        .dropna(subset=["departure_airport", "departure_time"])
        .select("departure_airport", "departure_time", "flight_id")
        .withColumn("ds", utc_date("departure_time"))
    )
    return start_stream(cancellations_df, process_batch, checkpoint, until_caught_up)
