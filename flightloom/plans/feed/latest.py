"""Inspect, copy and convert the latest file of each day.

"Latest" means the greatest key in byte order, so ``part_9.csv`` sorts after ``part_10.csv``.
Arrival time is ignored. If the latest file is malformed, there is no fallback to another file.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.errors import NoDataFilesError
from flightloom.functions.keys import dataset_prefix, file_name, output_key
from flightloom.operators.relational import create_empty_df, small_frame, union_all
from flightloom.plans.feed.conversion import (
    profile_pieces,
    to_typed_records,
    write_day_files,
)
from flightloom.plans.feed.listing import COPY_DATASET, copy_key
from flightloom.plans.feed.reports import (
    PREVIEW_RECORDS,
    DayReport,
    assess_single_files,
    finalize_reports,
)
from flightloom.session import use_performance_settings
from flightloom.sinks.csv import csv_text
from flightloom.sinks.named_files import write_named_files
from flightloom.sources.feed import days_to_load, feed_days, list_files, read_files
from flightloom.sources.pieces import parse_file_splits, read_file_splits
from flightloom.sources.records import explode_cells, explode_records
from flightloom.sources.tables import scan_day_partitions, read_partition_schemas
from flightloom.storage import cached, join_path

_DESCRIPTION_SCHEMA = (
    "ds date, file_name string, column_no int, column_name string, column_type string, "
    "row_count bigint, filled_count bigint"
)


def get_latest_keys(files_df: DataFrame) -> dict[date, str]:
    """Return the greatest file key for each day, without opening any file."""
    with use_performance_settings(files_df.sparkSession):
        return dict(files_df.groupBy("ds").agg(F.max("file_key")).collect())


def _parse_selected_files(
    files_df: DataFrame, source: str, file_keys: Mapping[date, str]
) -> DataFrame:
    return parse_file_splits(
        files_df.where(F.col("file_key").isin(list(file_keys.values()))), source
    )


def _with_keys(
    reports: Iterable[DayReport],
    file_keys: Mapping[date, str],
    output_keys: Mapping[date, str],
) -> list[DayReport]:
    return [
        (
            replace(
                report,
                file_key=file_keys[report.day],
                output_key=output_keys[report.day],
            )
            if report.is_written
            else report
        )
        for report in reports
    ]


def _parse_latest(
    spark: SparkSession, source: str, days: Iterable[date] | None
) -> tuple[dict[date, str], DataFrame]:
    files_df = read_files(spark, source, days, newest_only=True)
    file_keys = get_latest_keys(files_df)
    return file_keys, _parse_selected_files(files_df, source, file_keys)


def find_latest_day(
    spark: SparkSession, source: str, after: date = date.min
) -> date | None:
    """Return the latest day with a data file, if later than ``after``. No earlier day is listed."""
    days = (day for day in reversed(feed_days(spark, source)) if day > after)
    return next(
        (day for day in days if not list_files(spark, source, [day]).isEmpty()), None
    )


def read_latest(spark: SparkSession, source: str, day: date | None = None) -> DataFrame:
    """Read the latest file of ``day``, or of the whole feed, using `to_typed_records`."""
    _, parsed_df = _parse_latest(spark, source, [day or find_latest_day(spark, source)])
    return to_typed_records(parsed_df)


def inspect_latest(
    spark: SparkSession,
    source: str,
    day: date | None = None,
    shown_records: int = PREVIEW_RECORDS,
) -> DataFrame:
    """Return the key, record count and first records of the latest file of ``day``, or of each day.

    The result has one row per previewed record and column, so it supports any header. A file with
    no records yields a single row, whose ``row_count`` is null if the file is malformed.
    ``newest_overall`` flags the latest file of the whole feed.

    Raises `NoDataFilesError` if there is nothing to inspect.
    """
    file_keys, parsed_df = _parse_latest(spark, source, day and [day])
    if not file_keys:
        raise NoDataFilesError(
            f"{source} has no data file" + (f" for {day}" if day else "")
        )
    latest_day = max(file_keys)
    is_latest_overall = find_latest_day(spark, source, after=latest_day) is None

    row_count = F.col("record_count")
    remaining_records = shown_records - F.col("records_before")
    preview_df = parsed_df.where(remaining_records > 0).select(
        "ds",
        "file_key",
        "records_before",
        ((F.col("ds") == latest_day) & is_latest_overall).alias("newest_overall"),
        row_count.alias("row_count"),
        F.when(row_count > 0, F.col("header")).alias("header"),
        F.slice("records", 1, remaining_records.cast("int")).alias("records"),
    )
    return explode_cells(explode_records(preview_df, keep_files=True)).select(
        "ds",
        "file_key",
        "newest_overall",
        "row_count",
        F.col("record_no").cast("int"),
        "column_name",
        F.col("value").alias("field_text"),
    )


def copy_files(
    files_df: DataFrame,
    source: str,
    destination: str,
    namespace: str,
    file_keys: Mapping[date, str],
) -> list[DayReport]:
    """Copy one file per day, selected by ``file_keys``. No other file is opened."""
    output_keys = {day: copy_key(namespace, day, key) for day, key in file_keys.items()}
    with use_performance_settings(files_df.sparkSession), cached(
        _parse_selected_files(files_df, source, file_keys)
    ) as parsed_df:
        reports = assess_single_files(parsed_df)
        if keys_to_write := {
            report.day: output_keys[report.day]
            for report in reports
            if report.is_written
        }:
            sort_keys = ["records_before"]
            text = csv_text(
                F.col("header"), F.col("records"), F.col("records_before") == 0
            )
            copies_df = parsed_df.where(F.isnull("fault")).select(
                "ds", *sort_keys, text.alias("text")
            )
            write_named_files(
                copies_df,
                destination,
                keys_to_write,
                sort_keys=sort_keys,
                omit=sort_keys,
                file_format="text",
            )
    return _with_keys(reports, file_keys, output_keys)


def copy_latest(
    spark: SparkSession,
    source: str,
    destination: str,
    namespace: str,
    days: Iterable[date] | None = None,
) -> list[DayReport]:
    """Copy the latest file of some or all days, as CSV, to its `copy_key` under ``destination``.

    The copy preserves columns and values but is not byte-identical. Only an existing copy with
    the same name is overwritten.
    """
    days = days_to_load(spark, source, days)
    files_df = read_files(spark, source, days, newest_only=True)
    reports = copy_files(
        files_df, source, destination, namespace, get_latest_keys(files_df)
    )
    return finalize_reports(days, reports)


def read_copies(spark: SparkSession, destination: str, namespace: str) -> DataFrame:
    """Parse the existing CSV copies as a feed, adding each copy's key as ``dest_key``."""
    root = join_path(destination, dataset_prefix(namespace, COPY_DATASET))
    dest_key = output_key(namespace, COPY_DATASET, "file_key")
    return read_file_splits(spark, root).withColumn("dest_key", dest_key)


def describe_copies(
    spark: SparkSession, destination: str, namespace: str, reports: Iterable[DayReport]
) -> DataFrame:
    """Read back the `copy_latest` output: each copy's source key, column count and row count."""
    source_keys = {
        report.output_key: report.file_key for report in reports if report.output_key
    }
    source_key_map = F.map_from_arrays(
        F.lit(list(source_keys)), F.lit(list(source_keys.values()))
    )
    dest_key = F.col("dest_key")
    copies_df = read_copies(spark, destination, namespace).where(
        dest_key.isin(list(source_keys))
    )
    return copies_df.where(F.col("records_before") == 0).select(
        "ds",
        source_key_map.cast("map<string, string>")[dest_key].alias("file_key"),
        dest_key,
        F.array_size("header").alias("column_count"),
        F.col("record_count").alias("row_count"),
    )


def convert_latest(
    spark: SparkSession,
    source: str,
    destination: str,
    namespace: str,
    days: Iterable[date] | None = None,
) -> list[DayReport]:
    """Like `copy_latest`, but write Parquet with inferred types and add ``.parquet`` to the key."""
    days = days_to_load(spark, source, days)
    file_keys, parsed_df = _parse_latest(spark, source, days)
    output_keys = {
        day: copy_key(namespace, day, key) + ".parquet"
        for day, key in file_keys.items()
    }
    with cached(profile_pieces(parsed_df)) as splits_df:
        reports = write_day_files(splits_df, destination, output_keys)
    return finalize_reports(days, _with_keys(reports, file_keys, output_keys))


def describe_conversions(
    spark: SparkSession, destination: str, reports: Iterable[DayReport]
) -> DataFrame:
    """Read back the `convert_latest` output: each column's stored type and non-null count."""
    written_reports = {report.day: report for report in reports if report.is_written}
    paths = {
        day: join_path(destination, report.output_key)
        for day, report in written_reports.items()
    }
    file_keys = [report.file_key for report in written_reports.values()]
    file_key_by_day = F.map_from_arrays(F.lit(list(written_reports)), F.lit(file_keys))
    schemas = read_partition_schemas(spark, paths)

    def profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
        non_null_counts = F.array(*map(F.count, df.columns[1:])).alias("filled")
        # Add one placeholder row per day so header-only files still appear in the result.
        placeholders_df = small_frame(
            spark, "ds date", [(day,) for day in paths if schemas[day] == schema]
        )
        by_day = df.unionByName(placeholders_df, allowMissingColumns=True).groupBy("ds")
        counts_df = by_day.agg((F.count("*") - 1).alias("row_count"), non_null_counts)
        type_names = [field.dataType.simpleString() for field in schema]
        return counts_df.select(
            "*", F.posexplode("filled").alias("place", "filled_count")
        ).select(
            "ds",
            file_name(file_key_by_day[F.col("ds")]).alias("file_name"),
            (F.col("place") + 1).alias("column_no"),
            F.get(F.lit(schema.names), "place").alias("column_name"),
            F.get(F.lit(type_names), "place").alias("column_type"),
            "row_count",
            "filled_count",
        )

    profile_dfs = scan_day_partitions(spark, paths, schemas, profile_columns)
    return union_all(profile_dfs or [create_empty_df(spark, _DESCRIPTION_SCHEMA)])
