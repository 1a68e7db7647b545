"""Detect and backfill gaps in the daily mart caused by late-arriving rows and missed runs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.times import to_utc, utc_date
from flightloom.operators.joins import lookup_join
from flightloom.operators.relational import count_by
from flightloom.plans.mart.publishing import publish_mart
from flightloom.plans.mart.status import COUNT_KEYS, join_airports, filter_departures
from flightloom.plans.runs import last_run_per_day

MART_JOB = "status_mart"


def reconstruct_published_mart(
    flights: DataFrame, airports: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconstruct each day of the mart from the rows available as of its last successful run."""
    departures = filter_departures(flights).select(*COUNT_KEYS, "recorded_at")
    available_rows = lookup_join(
        departures, last_run_per_day(runs, MART_JOB), ["observation_dt"]
    ).where(F.isnull("recorded_at") | (F.col("recorded_at") <= F.col("published_at")))
    counts = count_by(available_rows, [*COUNT_KEYS, "published_at"])
    with_load_time = counts.withColumn("loaded_dttm", to_utc("published_at")).drop(
        "published_at"
    )
    return join_airports(with_load_time, airports)


def find_outdated_days(flights: DataFrame, runs: DataFrame) -> DataFrame:
    """Find flight days with no successful run (``missing``) or rows added since (``stale``)."""
    latest_per_day = (
        filter_departures(flights)
        .groupBy("observation_dt")
        .agg(F.max("recorded_at").alias("newest"))
    )
    reason = F.when(F.isnull("published_at"), "missing").when(
        F.col("newest") > F.col("published_at"), "stale"
    )
    return (
        latest_per_day.join(last_run_per_day(runs, MART_JOB), "observation_dt", "left")
        .select("observation_dt", reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )


def backfill_outdated_days(
    flights: DataFrame,
    airports: DataFrame,
    runs: DataFrame,
    destination: str,
    loaded_at: datetime | None = None,
) -> dict[date, str]:
    """Republish only the days from `find_outdated_days` and return the reason for each."""
    reasons_by_day = dict(find_outdated_days(flights, runs).collect())
    publish_mart(flights, airports, destination, reasons_by_day, loaded_at)
    return reasons_by_day


def lateness_profile(flights: DataFrame) -> DataFrame:
    """Compute each day's cumulative completeness by days late, to help size the lookback window."""
    days_late = F.greatest(
        F.datediff(utc_date("recorded_at"), "observation_dt"), F.lit(0)
    )
    day_window = Window.partitionBy("observation_dt")
    cumulative_count = F.sum("row_count").over(day_window.orderBy("days_late"))
    return (
        filter_departures(flights)
        .where(F.isnotnull("recorded_at"))
        .groupBy("observation_dt", days_late.alias("days_late"))
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "known_count": cumulative_count,
                "known_share": cumulative_count / F.sum("row_count").over(day_window),
            }
        )
    )
