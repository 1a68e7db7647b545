"""Compaction of each day's small CSV files into Parquet, allowing for differing headers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.functions.values import convert
from flightloom.operators.relational import to_struct_type, create_empty_df, union_all
from flightloom.plans.feed.conversion import (
    get_header_name,
    profile_pieces,
    to_typed_records,
    write_day_folders,
)
from flightloom.plans.feed.matching import apply_matches, match_columns
from flightloom.plans.feed.reports import DayReport, finalize_reports
from flightloom.sinks.day_table import DayTable
from flightloom.sources.feed import days_to_load, feed_days
from flightloom.sources.pieces import read_file_splits
from flightloom.sources.tables import scan_day_partitions, read_partition_schemas
from flightloom.storage import stored

TRAINING_DAYS = 14


def read_feed(
    spark: SparkSession,
    source: str,
    days: Iterable[date] | None = None,
    declared: StructType | str | None = None,
) -> DataFrame:
    """Read the given days (default: all) through `to_typed_records`, without compacting them."""
    return to_typed_records(read_file_splits(spark, source, days), declared)


def _days_before(
    spark: SparkSession, source: str, days: Sequence[date], limit: int
) -> list[date]:
    first_day = min(days, default=date.min)
    return [day for day in reversed(feed_days(spark, source)) if day < first_day][
        :limit
    ]


def compact_days(
    spark: SparkSession,
    source: str,
    destination: str,
    days: Iterable[date] | None = None,
    declared: StructType | str | None = None,
    align: bool = False,
    training_days: int = TRAINING_DAYS,
) -> list[DayReport]:
    """Overwrite ``<destination>/ds=<day>`` with all of that day's records, for some or all days.

    Columns are matched by exact name and ordered by first appearance; duplicates are kept. Types
    are inferred per day, so they can differ between partitions. For a long-lived dataset, pin
    them in the ``declared`` schema; values that cannot be cast to it become null.

    With ``align``, `match_columns` maps renamed columns to their canonical names. It also trains
    on the ``training_days`` partitions before the first day, to detect renames across a whole day.

    A day with a corrupt file or no data files is reported, and its output is left unchanged.
    """
    days = days_to_load(spark, source, days)
    prior_days = _days_before(spark, source, days, training_days) if align else []
    with stored(
        profile_pieces(read_file_splits(spark, source, days + prior_days)), "ds"
    ) as splits:
        if align:
            splits = apply_matches(
                splits.where(F.col("ds").isin(days)), match_columns(splits)
            )
        return finalize_reports(days, write_day_folders(splits, destination, declared))


def compacted_folders(
    spark: SparkSession, root: str, days: Iterable[date] | None = None
) -> dict[date, str]:
    """Return the partition path of each compacted day, optionally restricted to ``days``."""
    table = DayTable(spark, root, "ds")
    existing_days = (
        set(table.days()) if days is None else set(table.days()).intersection(days)
    )
    return {day: table.folder(day) for day in sorted(existing_days)}


def read_with_schema(
    spark: SparkSession,
    partition_paths: Mapping[date, str],
    schemas: Mapping[date, StructType],
    target_schema: StructType,
) -> DataFrame:
    """Read the partitions as ``ds`` plus the ``target_schema`` columns, named by position."""
    aliases = [f"_{i}" for i in range(len(target_schema))]

    def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
        source_cols = {
            get_header_name(c): (F.col(f"_{i}"), c.dataType)
            for i, c in enumerate(schema)
        }
        values = [
            (
                convert(*source_cols[field.name], field.dataType)
                if field.name in source_cols
                else F.lit(None).cast(field.dataType)
            )
            for field in target_schema
        ]
        return df.select(
            "ds", *(v.alias(name, metadata={}) for v, name in zip(values, aliases))
        )

    scans = scan_day_partitions(spark, partition_paths, schemas, conform_schema)
    return union_all(
        scans or [conform_schema(create_empty_df(spark, "ds date"), StructType())]
    )


def read_compacted(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Read compacted days as ``ds`` plus ``schema``, casting from each partition's stored types.

    Missing columns and values that cannot be cast become null.
    """
    target_schema = to_struct_type(schema)
    paths = compacted_folders(spark, root, days)
    return read_with_schema(
        spark, paths, read_partition_schemas(spark, paths), target_schema
    ).toDF("ds", *target_schema.names)
