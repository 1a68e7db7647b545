"""Maintain each flight's current status from a CDC stream that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.times import utc_date
from flightloom.operators.relational import collect_distinct_days
from flightloom.plans.flights.changes import CHANGED_COLUMNS, latest_update
from flightloom.sinks.day_table import DayTable
from flightloom.storage import cached
from flightloom.streaming.runner import start_stream, upsert


def status_table(spark: SparkSession, root: str) -> DayTable:
    """Return a table with one row per non-deleted flight, partitioned by last change date (UTC)."""
    schema = (
        "flight_id bigint, update_id bigint, changed_at timestamp, departure_time timestamp, "
        "departure_airport string, status string, delay_minutes int, changed_dt date"
    )
    return DayTable(spark, root, "changed_dt", schema)


def stream_statuses(
    updates: DataFrame, destination: str, checkpoint: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Apply upserts and deletes to the `status_table` as updates arrive.

    The streaming state holds each flight's latest update, including deletes, so an older update
    can never overwrite it. The state also tracks the days on which the flight changed. One of
    those partitions contains its row, so a micro-batch rewrites them without a full table scan.
    """
    table = status_table(updates.sparkSession, destination)
    flight_state_df = updates.groupBy("flight_id").agg(
        latest_update(), F.collect_set(utc_date("changed_at")).alias("days")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changed_df:
            active_df = (
                changed_df.select("flight_id", "change.*")
                .where(~F.col("is_deleted"))
                .select("flight_id", "update_id", "changed_at", *CHANGED_COLUMNS)
                .withColumn("changed_dt", utc_date("changed_at"))
            )
            days = collect_distinct_days(changed_df, F.explode("days"))
            upsert(table, checkpoint, changed_df.select("flight_id"), active_df, days)

    return start_stream(flight_state_df, process_batch, checkpoint, until_caught_up)
