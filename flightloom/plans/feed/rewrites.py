"""Full rewrites of the feed: message deduplication and repartitioning by departure date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from flightloom.functions.times import utc_date
from flightloom.functions.values import parse_as
from flightloom.plans.feed.messages import RAW_SCHEMA, raw_records
from flightloom.sinks.day_table import DayTable


def deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Return each message's earliest record, with its integer ``message_no`` and ``copy_count``.

    Records are ordered by landing time, then file key, then position in the file.
    Records without an integer ID cannot be deduplicated, so each forms its own group. This also
    avoids the skew of sending them all to one task.
    """
    records = raw_records(parsed)
    message_no = parse_as(F.col("message_id"), LongType())
    arrival_order = F.struct("modified_at", "file_key", "record_no")
    return (
        records.withColumn("message_no", message_no)
        .groupBy("message_no", F.when(F.isnull("message_no"), arrival_order))
        .agg(
            F.min_by(F.struct(*records.columns), arrival_order).alias("first"),
            F.count("*").alias("copy_count"),
        )
        .select("first.*", "message_no", "copy_count")
    )


def deduplicate(parsed: DataFrame, destination: str) -> DayTable:
    """Overwrite ``destination`` with `deduplicate_messages` output, partitioned by feed date."""
    schema = f"{RAW_SCHEMA}, message_no bigint, copy_count bigint"
    table = DayTable(parsed.sparkSession, destination, "ds", schema)
    table.replace_all(deduplicate_messages(parsed))
    return table


def refile_by_departure(parsed: DataFrame, destination: str) -> DayTable:
    """Overwrite ``destination`` with all records, partitioned by UTC departure date.

    Records with a missing or unparseable departure time go to the null partition.
    """
    records = (
        raw_records(parsed)
        .withColumn("departs_at", parse_as(F.col("departure_time"), TimestampType()))
        .withColumn("departure_dt", utc_date("departs_at"))
    )
    table = DayTable(parsed.sparkSession, destination, "departure_dt", records.schema)
    table.replace_all(records)
    return table


def summarize_repartitioning(repartitioned: DataFrame) -> DataFrame:
    """Count the records and files that each feed date contributed to each departure date."""
    return repartitioned.groupBy("departure_dt", "ds").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("file_key").alias("file_count"),
        F.min("departs_at").alias("first_departure"),
        F.max("departs_at").alias("last_departure"),
    )
