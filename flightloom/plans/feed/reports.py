"""Per-day reports for feed jobs and the quarantine table of malformed files."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flightloom.functions.values import NULL_TOKENS
from flightloom.operators.relational import top_n_per_group
from flightloom.sinks.day_table import DayTable

logger = logging.getLogger(__name__)

PREVIEW_RECORDS = 5
QUARANTINE_SCHEMA = "ds date, file_key string, reason string"


class Outcome(StrEnum):
    """The result of processing a day. Only ``WRITTEN`` means that its output changed."""

    WRITTEN = "written"
    EMPTY = "empty"
    FAILED = "failed"


@dataclass(frozen=True)
class DayReport:
    """The outcome of a feed job for one day."""

    day: date
    outcome: Outcome
    file_key: str | None = None
    """The key of the copied file, or of the first malformed file."""

    output_key: str | None = None
    """The key under the destination, if the output is a single named file."""

    reason: str | None = None
    """Why the day failed, or why it had to be written."""

    file_count: int | None = None
    record_count: int | None = None
    """The number of files loaded and records stored for a written day, including duplicates."""

    columns: Sequence[str] | None = None
    first_records: Sequence[Mapping[str, str]] | None = None
    """The first records by file key and position, with their non-null values as raw strings."""

    @property
    def is_written(self) -> bool:
        """Whether the day's output was overwritten."""
        return self.outcome is Outcome.WRITTEN


def preview_records() -> Column:
    """Return the first records of a parsed file or split, for use in a report preview."""
    return F.slice("records", 1, PREVIEW_RECORDS)


def _build_day_report(
    day: date,
    malformed_file: Row | None,
    file_count: int,
    record_count: int,
    preview_splits: Sequence[Row],
) -> DayReport:
    """Build a report from the day's first splits, whose first field must be their position."""
    if malformed_file:
        return DayReport(
            day, Outcome.FAILED, malformed_file.file_key, reason=malformed_file.fault
        )
    first_records = [
        {
            name: text
            for name, text in zip(split.header, fields)
            if text not in NULL_TOKENS
        }
        for split in sorted(preview_splits)
        for fields in split.opening
    ]
    return DayReport(
        day,
        Outcome.WRITTEN,
        file_count=file_count,
        record_count=record_count,
        columns=min(preview_splits).header,
        first_records=first_records[:PREVIEW_RECORDS],
    )


def assess_single_files(parsed: DataFrame) -> list[DayReport]:
    """Build load reports for one parsed file per day from its first splits, without a shuffle."""
    first_splits = parsed.where(F.col("records_before") < PREVIEW_RECORDS)
    columns = ["records_before", "ds", "file_key", "fault", "record_count", "header"]
    splits_by_day = defaultdict(list)
    for split in first_splits.select(
        *columns, preview_records().alias("opening")
    ).collect():
        splits_by_day[split.ds].append(split)
    return [
        _build_day_report(
            day,
            splits[0] if splits[0].fault else None,
            1,
            splits[0].record_count,
            splits,
        )
        for day, splits in splits_by_day.items()
    ]


def assess_days(splits: DataFrame) -> list[DayReport]:
    """Build a load report from each day's splits, taking ``columns`` from one of its files.

    ``splits`` must include `preview_records` as ``opening``. No other records are read.
    """
    is_first_split = F.col("records_before") == 0
    daily_stats = splits.groupBy("ds").agg(
        F.min(F.when(F.isnotnull("fault"), F.struct("file_key", "fault"))).alias(
            "broken"
        ),
        F.count_if(is_first_split).alias("files"),
        F.sum(F.when(is_first_split, F.col("record_count"))).alias("records"),
    )
    order_by = [F.col("record_count") == 0, F.col("file_key"), F.col("records_before")]
    first_splits = top_n_per_group(
        splits, ["ds"], order_by, PREVIEW_RECORDS, "place"
    ).groupBy("ds")
    previews = first_splits.agg(
        F.collect_list(F.struct("place", "header", "opening")).alias("shown")
    )
    return [
        _build_day_report(*row) for row in daily_stats.join(previews, "ds").collect()
    ]


def finalize_reports(
    days: Iterable[date], reports: Iterable[DayReport]
) -> list[DayReport]:
    """Return one report per day in order, defaulting to empty, and log failed or empty days."""
    reports_by_day = {report.day: report for report in reports}
    all_reports = [
        reports_by_day.get(day, DayReport(day, Outcome.EMPTY))
        for day in sorted(set(days))
    ]
    for report in all_reports:
        if report.outcome is Outcome.FAILED:
            logger.warning(
                "%s failed on %s: %s", report.day, report.file_key, report.reason
            )
        elif report.outcome is Outcome.EMPTY:
            logger.warning("%s has no data file", report.day)
    return all_reports


def broken_files(parsed: DataFrame) -> DataFrame:
    """Return the date, key and failure reason of each malformed file."""
    malformed = parsed.where(F.isnotnull("fault"))
    return malformed.select("ds", "file_key", F.col("fault").alias("reason"))


def quarantine_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table that stores the output of `broken_files`."""
    return DayTable(spark, root, "ds", QUARANTINE_SCHEMA)
