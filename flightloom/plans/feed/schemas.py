"""Per-file and per-day schema inference for the feed, based on a full scan of the values."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.values import (
    INFERRED_TYPES,
    is_missing,
    infer_narrowest_type,
    widest_type,
)
from flightloom.sources.records import parse_files
from flightloom.storage import materialize


@cache
def _column_stats() -> dict[str, Column]:
    """Build a separate array for each column statistic so that Spark can prune unused ones."""
    records = F.col("records")

    def count_missing(name: Column, index: Column) -> Column:
        return F.size(
            F.filter(records, lambda fields: is_missing(F.get(fields, index)))
        )

    stats = {
        "own_type": F.transform(
            "header", lambda name, index: infer_narrowest_type(records, index)
        ),
        "missing_count": F.transform("header", count_missing).cast("array<bigint>"),
    }
    # Reference records outside the lambdas, or Spark would inline and recompute them per column.
    return {name: F.when(records.isNotNull(), values) for name, values in stats.items()}


def infer_column_types() -> Column:
    """Apply `infer_narrowest_type` to each header column of a parsed file or split."""
    return _column_stats()["own_type"]


def file_columns(parsed: DataFrame) -> DataFrame:
    """Return one row per file or split and header column, with ``missing_count`` and ``own_type``.

    The type is null for a column with no values. A malformed file yields one row with a null
    column name. Statistics are computed within each file's row, so no values are shuffled.
    """
    stats = _column_stats()
    return (
        parsed.withColumns(stats)
        .select("*", F.posexplode_outer("header").alias("place", "column_name"))
        .withColumns({name: F.get(name, "place") for name in stats})
        .withColumn("column_no", F.col("place") + 1)
        .drop("header", "records", "place")
    )


def _valid_file_columns(files: DataFrame) -> DataFrame:
    return file_columns(parse_files(files)).where(F.isnotnull("column_no"))


def file_schemas(files: DataFrame) -> DataFrame:
    """Return each valid file's column names, inferred types and missing value counts."""
    column_type = F.coalesce("own_type", F.lit("string")).alias("column_type")
    columns = _valid_file_columns(files)
    return columns.select(
        "file_key", "column_no", "column_name", column_type, "missing_count"
    )


def day_schemas(files: DataFrame) -> DataFrame:
    """Return each day's columns in first-seen order, with types widened to fit all values.

    ``widened_files`` counts the files whose inferred type differs from the merged type.
    """
    inferred_type = F.col("own_type")
    file_counts_by_type = F.map_from_arrays(
        F.lit(list(INFERRED_TYPES)),
        F.array(*(F.count_if(inferred_type == name) for name in INFERRED_TYPES)),
    )
    columns = (
        _valid_file_columns(files)
        .groupBy("ds", "column_name")
        .agg(
            F.min(F.struct("file_key", "column_no")).alias("first"),
            widest_type(inferred_type).alias("column_type"),
            F.count("*").alias("file_count"),
            (
                F.count(inferred_type) - file_counts_by_type[widest_type(inferred_type)]
            ).alias("widened_files"),
        )
    )
    return columns.select(
        "ds",
        "column_name",
        F.row_number()
        .over(Window.partitionBy("ds").orderBy("first"))
        .alias("column_no"),
        "column_type",
        "file_count",
        "widened_files",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return columns added, removed or retyped since the previous day with a valid file."""
    column_types = materialize(
        _valid_file_columns(files)
        .groupBy("ds", "column_name")
        .agg(widest_type(F.col("own_type")).alias("column_type"))
    )
    day_pairs = (
        column_types.select("ds")
        .distinct()
        .withColumn("previous_ds", F.lag("ds").over(Window.orderBy("ds")))
        .where(F.isnotnull("previous_ds"))
    )
    old_types = column_types.toDF("previous_ds", "column_name", "old_type").join(
        day_pairs, "previous_ds"
    )
    new_types = column_types.toDF("ds", "column_name", "new_type").join(day_pairs, "ds")
    change_kind = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    join_keys = ["ds", "previous_ds", "column_name"]
    return (
        old_types.join(new_types, join_keys, "full")
        .select(*join_keys, change_kind.alias("change_kind"), "old_type", "new_type")
        .where(F.isnotnull("change_kind"))
    )
