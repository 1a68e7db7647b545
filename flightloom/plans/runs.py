"""Queries over the scheduler's run history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.times import utc_date


def successful_runs(runs: DataFrame, job_name: str) -> DataFrame:
    """Return the successful runs of ``job_name``."""
    return runs.where((F.col("job_name") == job_name) & (F.col("outcome") == "success"))


def last_run_per_day(runs: DataFrame, job_name: str) -> DataFrame:
    """Return the start time (``published_at``) of the latest successful run covering each UTC day.

    A run must cover the full day; partially covered days and empty intervals are ignored.
    """
    exclusive_start = F.timestamp_micros(F.unix_micros("interval_start") - 1)
    first_day = F.date_add(utc_date(exclusive_start), 1)
    last_day = F.date_sub(utc_date("interval_end"), 1)
    covered_day = F.explode(
        F.when(first_day <= last_day, F.sequence(first_day, last_day))
    )
    return (
        successful_runs(runs, job_name)
        .select(covered_day.alias("observation_dt"), "started_at")
        .groupBy("observation_dt")
        .agg(F.max("started_at").alias("published_at"))
    )
