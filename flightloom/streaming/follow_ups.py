"""Track which delayed flights were updated within two hours, from two out-of-order streams.

A stream-stream outer join needs a watermark, which would drop late rows, and it would pair
every delay notice for a flight with every update. Instead, both streams are logged by day, and
each micro-batch recomputes only the day partitions whose notices it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.times import ONE_DAY, to_microseconds, utc_date
from flightloom.operators.relational import collect_distinct_days
from flightloom.plans.flights.delays import (
    FOLLOW_UP_WINDOW,
    delay_events,
    summarize_follow_ups,
)
from flightloom.sinks.day_table import DayTable
from flightloom.storage import cached, join_path
from flightloom.streaming.runner import start_stream


def follow_up_table(spark: SparkSession, root: str) -> DayTable:
    """Return a table with one row per delay notice, partitioned by the UTC date it was recorded."""
    schema = (
        "flight_id bigint, recorded_at timestamp, update_count bigint, "
        "first_changed_at timestamp, first_status string, recorded_dt date"
    )
    return DayTable(spark, root, "recorded_dt", schema)


def stream_follow_ups(
    flights: DataFrame,
    updates: DataFrame,
    destination: str,
    checkpoint: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Keep the `follow_up_table` in sync with `summarize_follow_ups` over all events received."""
    spark = flights.sparkSession
    table = follow_up_table(spark, destination)
    events_df = delay_events(flights, updates).withColumn("ds", utc_date("at"))
    event_log = DayTable(spark, join_path(checkpoint, "events"), "ds", events_df.schema)
    lookback_micros = F.when(F.isnull("update_id"), 0).otherwise(
        to_microseconds(FOLLOW_UP_WINDOW)
    )
    earliest_notice_day = utc_date(
        F.timestamp_micros(F.unix_micros("at") - lookback_micros)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            event_log.add_batch(incoming_df, batch_id)
            days = collect_distinct_days(
                incoming_df, F.explode(F.array("ds", earliest_notice_day))
            )
        candidate_events_df = event_log.read([*days, *(day + ONE_DAY for day in days)])
        notices_df = summarize_follow_ups(candidate_events_df).withColumn(
            "recorded_dt", utc_date("recorded_at")
        )
        table.replace(notices_df.where(F.col("recorded_dt").isin(days)))

    return start_stream(events_df, process_batch, checkpoint, until_caught_up)
