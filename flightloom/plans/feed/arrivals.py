"""Audits of file arrival times and of the files that scheduled runs picked up or missed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from flightloom.functions.times import to_microseconds, time_bucket, utc_date
from flightloom.functions.values import parse_as
from flightloom.operators.joins import lookup_join
from flightloom.operators.quantiles import compute_exact_medians
from flightloom.operators.relational import with_pushdown_barrier
from flightloom.operators.sequences import Sequences, running_max, running_sum
from flightloom.plans.runs import successful_runs
from flightloom.sources.records import align_records, get_aligned_value
from flightloom.storage import materialize

REFRESH_PERIOD = timedelta(minutes=15)


def find_arrival_gaps(
    files: DataFrame, period: timedelta = REFRESH_PERIOD
) -> DataFrame:
    """Find intervals longer than ``period`` in which no data file landed.

    No such gap fits inside a time bucket of that length, so files are first aggregated to one row
    per bucket. Only those rows, 96 per day by default, need a global sort.
    """
    buckets = files.groupBy(time_bucket("modified_at", period).alias("slot")).agg(
        F.min(F.struct("modified_at", "file_key")).alias("first"),
        F.max("modified_at").alias("last"),
    )
    gaps = buckets.select(
        F.lag("last").over(Window.orderBy("slot")).alias("gap_start"),
        F.col("first.modified_at").alias("gap_end"),
        F.col("first.file_key").alias("next_file_key"),
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(gap_micros > to_microseconds(period)).select(
        "gap_start",
        "gap_end",
        F.floor(gap_micros / 1e6).alias("gap_seconds"),
        "next_file_key",
    )


def compute_landing_lag(parsed: DataFrame) -> DataFrame:
    """Compute the daily median and maximum lag from a record's ``reported_at`` to file arrival.

    This measures feed staleness before ingestion. Records without that timestamp are excluded.
    """
    reported_at = parse_as(get_aligned_value(0), TimestampType())
    lag = F.unix_micros("modified_at") - F.unix_micros(reported_at)
    lags = align_records(parsed, ["reported_at"]).select(
        "ds", with_pushdown_barrier(lag.alias("micros"))
    )
    return compute_exact_medians(lags, ["ds"], "micros").select(
        "ds",
        F.col("row_count").alias("record_count"),
        (F.col("median") / 1e6).alias("median_seconds"),
        (F.col("greatest") / 1e6).alias("max_seconds"),
    )


def audit_polls(files: DataFrame, runs: DataFrame) -> DataFrame:
    """For each data file, count the copy runs that saw it and those that picked it as the latest.

    Each day's files and polls are unioned into one timeline instead of being joined pairwise. A
    poll picks the running maximum file key, and a file is visible to all subsequent polls.
    """
    polls = successful_runs(runs, "feed_copy").select(
        utc_date("interval_start").alias("ds"), F.col("started_at").alias("at")
    )
    poll_counts = polls.groupBy("ds", "at").agg(F.count("*").alias("polls"))
    arrivals = files.select("ds", F.col("modified_at").alias("at"), "file_key")
    events = arrivals.withColumn("polls", F.lit(0)).unionByName(
        poll_counts, allowMissingColumns=True
    )
    timeline = materialize(
        Sequences.of(events, ["ds"], ["at", "polls", "file_key"])
        .add(
            newest=running_max(F.col("file_key")),
            polls_so_far=running_sum(F.col("polls")),
        )
        .rows
    )
    picked_files = (
        timeline.where((F.col("polls") > 0) & F.isnotnull("newest"))
        .groupBy(F.col("newest").alias("file_key"))
        .agg(F.sum("polls").alias("picked_count"), F.min("at").alias("first_picked_at"))
    )
    daily_polls = polls.groupBy("ds").agg(F.count("*").alias("day_polls"))
    file_events = lookup_join(
        timeline.where(F.isnotnull("file_key")), daily_polls, ["ds"], "left"
    )
    seen_count = F.coalesce("day_polls", F.lit(0)) - F.col("polls_so_far")
    file_status = (
        F.when(F.isnotnull("picked_count"), "picked")
        .when(seen_count > 0, "superseded")
        .otherwise("unseen")
    )
    return file_events.join(picked_files, "file_key", "left").select(
        "file_key",
        "ds",
        seen_count.alias("seen_count"),
        F.coalesce("picked_count", F.lit(0)).alias("picked_count"),
        "first_picked_at",
        file_status.alias("verdict"),
    )


def find_missed_files(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the files and records that landed after each day's last successful compaction."""
    compactions = (
        successful_runs(runs, "feed_compact")
        .groupBy(utc_date("interval_start").alias("ds"))
        .agg(F.max("started_at").alias("compacted_at"))
    )
    record_count = F.zeroifnull("record_count").alias("records")
    files = parsed.where(F.col("records_before") == 0).select(
        "ds", "modified_at", record_count
    )
    is_missed = F.isnull("compacted_at") | (
        F.col("modified_at") > F.col("compacted_at")
    )
    return (
        lookup_join(files, compactions, ["ds"], "left")
        .groupBy("ds", "compacted_at")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("records").alias("record_count"),
            F.count_if(is_missed).alias("missed_files"),
            F.sum(F.when(is_missed, F.col("records")).otherwise(0)).alias(
                "missed_records"
            ),
        )
    )
