"""Scheduler entry points for the copy and compaction jobs, which run and report per day."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.functions.keys import dataset_prefix
from flightloom.functions.times import get_run_date, utc_date
from flightloom.operators.relational import collect_distinct_days, small_frame
from flightloom.plans.feed.compaction import compact_days
from flightloom.plans.feed.latest import copy_latest
from flightloom.plans.feed.listing import DAILY_DATASET
from flightloom.plans.feed.reports import DayReport
from flightloom.storage import join_path

COPY_JOB = "feed_copy"
COMPACT_JOB = "feed_compact"

_REPORT_SCHEMA = (
    "job_name string, ds date, result string, file_count bigint, record_count bigint, "
    "record_no int, column_name string, field_text string"
)


def run_job(
    spark: SparkSession,
    job_name: str,
    source: str,
    destination: str,
    namespace: str,
    days: Sequence[date] | None = None,
    run_at: datetime | None = None,
) -> list[DayReport]:
    """Copy or compact ``days`` into a team's datasets, defaulting to ``get_run_date(run_at)``.

    Partitions for other days are not listed, and their output is left unchanged.
    """
    days = [get_run_date(run_at)] if days is None else days
    if job_name == COPY_JOB:
        return copy_latest(spark, source, destination, namespace, days)
    if job_name == COMPACT_JOB:
        daily_path = join_path(destination, dataset_prefix(namespace, DAILY_DATASET))
        return compact_days(spark, source, daily_path, days)
    raise ValueError(f"{job_name!r} is not a feed job")


def _report_rows(job_name: str, report: DayReport) -> Iterator[tuple]:
    run_fields = (
        job_name,
        report.day,
        report.outcome.value,
        report.file_count,
        report.record_count,
    )
    if not report.first_records:
        yield *run_fields, None, None, None
    for record_no, record in enumerate(report.first_records or (), 1):
        yield from (
            (*run_fields, record_no, name, record.get(name)) for name in report.columns
        )


def replay_runs(
    runs: DataFrame, source: str, destination: str, namespace: str
) -> DataFrame:
    """Rerun each feed job for each of its interval start dates in the scheduler's ``runs``.

    Returns one row per job, day, preview record and column, or a single row for a job and day
    that stored nothing. A job's days are independent, so they share the same Spark actions.
    """
    spark, rows = runs.sparkSession, []
    for job_name in (COPY_JOB, COMPACT_JOB):
        days = collect_distinct_days(
            runs.where(F.col("job_name") == job_name), utc_date("interval_start")
        )
        for report in run_job(spark, job_name, source, destination, namespace, days):
            rows += _report_rows(job_name, report)
    return small_frame(spark, _REPORT_SCHEMA, rows)
