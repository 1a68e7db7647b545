"""Merge compacted daily partitions with differing schemas into a single table."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flightloom.errors import NoDataFilesError
from flightloom.functions.values import convert
from flightloom.operators.relational import (
    to_struct_type,
    common_type,
    create_empty_df,
    small_frame,
    union_all,
)
from flightloom.plans.feed.compaction import compacted_folders, read_with_schema
from flightloom.plans.feed.conversion import get_header_name, select_with_feed_columns
from flightloom.session import has_case_collision, case_sensitive
from flightloom.sinks.day_table import DayTable
from flightloom.sources.tables import scan_day_partitions, read_partition_schemas

_DESCRIPTION_SCHEMA = (
    "ds date, column_name string, day_type string, column_type string, row_count bigint, "
    "filled_count bigint, number_sum double"
)


@dataclass(frozen=True)
class MergedHistory:
    """The merged table's location and feed columns, and each day's original schema."""

    root: str
    columns: StructType
    day_schemas: Mapping[date, StructType]


def _types_with_values(
    spark: SparkSession,
    partition_paths: Mapping[date, str],
    schemas: Mapping[date, StructType],
    column_names: Collection[str],
) -> set[tuple[str, str]]:
    """Return the (name, type) pairs for ``column_names`` that have a non-null value on any day."""

    def find_populated_types(df: DataFrame, schema: StructType) -> DataFrame:
        pairs = [
            F.when(
                F.count(f"_{index}") > 0,
                F.lit([get_header_name(c), c.dataType.simpleString()]),
            )
            for index, c in enumerate(schema)
            if get_header_name(c) in column_names
        ]
        return df.agg(F.array_compact(F.array(*pairs)).alias("pairs"))

    schemas_to_scan = {
        day: s
        for day, s in schemas.items()
        if any(get_header_name(c) in column_names for c in s)
    }
    rows = (
        union_all(
            scan_day_partitions(
                spark, partition_paths, schemas_to_scan, find_populated_types
            )
        ).collect()
        if schemas_to_scan
        else []
    )
    return {tuple(pair) for row in rows for pair in row.pairs}


def _merge_schemas(
    spark: SparkSession,
    partition_paths: Mapping[date, str],
    schemas: Mapping[date, StructType],
) -> StructType:
    """Merge columns in order of first appearance, scanning only those with conflicting types."""
    types_by_name = defaultdict(set)
    for schema in schemas.values():
        for field in schema:
            types_by_name[get_header_name(field)].add(field.dataType)
    conflicting_columns = {
        name for name, types in types_by_name.items() if len(types) > 1
    }
    populated_types = _types_with_values(
        spark, partition_paths, schemas, conflicting_columns
    )
    for name in conflicting_columns:
        types_by_name[name] = {
            data_type
            for data_type in types_by_name[name]
            if (name, data_type.simpleString()) in populated_types
        }
    return StructType(
        [StructField(name, common_type(types)) for name, types in types_by_name.items()]
    )


def merge_days(spark: SparkSession, daily_root: str, destination: str) -> MergedHistory:
    """Overwrite ``destination`` with all records written by `compact_days`, under a merged schema.

    Columns align by exact name and are null on days that lack them. A column's type is resolved
    from the days on which it has non-null values: a mix of integers and doubles widens to double,
    and any other mix to string. The daily datasets are not modified.
    """
    partition_paths = compacted_folders(spark, daily_root)
    schemas = read_partition_schemas(spark, partition_paths)
    merged_schema = _merge_schemas(spark, partition_paths, schemas)
    table = DayTable(spark, destination, "ds")
    if not partition_paths and table.days():
        raise NoDataFilesError(
            f"{daily_root} has no compacted day to replace {destination} with"
        )
    if partition_paths:
        feed_columns = {
            name: F.col(f"_{index}") for index, name in enumerate(merged_schema.names)
        }
        merged_df = select_with_feed_columns(
            read_with_schema(spark, partition_paths, schemas, merged_schema),
            {"ds": F.col("ds")},
            feed_columns,
        )
        with case_sensitive(spark, has_case_collision(merged_df.columns)):
            table.replace_all(merged_df)
    return MergedHistory(destination, merged_schema, schemas)


def describe_history(spark: SparkSession, history: MergedHistory) -> DataFrame:
    """Profile the written table by day and column: types, row and non-null counts, numeric sum."""
    if not history.columns:
        return create_empty_df(spark, _DESCRIPTION_SCHEMA)

    def build_cell(index: int, field: StructField) -> Column:
        value = F.col(f"_{index}")
        numeric_value = convert(value, field.dataType, DoubleType())
        return F.struct(
            value.isNotNull().alias("is_filled"), numeric_value.alias("number")
        )

    partition_paths = compacted_folders(spark, history.root)
    cells = F.array(
        *(build_cell(index, field) for index, field in enumerate(history.columns))
    )
    stats_df = (
        read_with_schema(
            spark,
            partition_paths,
            read_partition_schemas(spark, partition_paths),
            history.columns,
        )
        .select("ds", F.posexplode(cells).alias("place", "cell"))
        .groupBy("ds", "place")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("cell.is_filled").alias("filled_count"),
            F.sum("cell.number").alias("number_sum"),
        )
    )
    type_names = [field.dataType.simpleString() for field in history.columns]
    metadata_columns = {
        "column_name": F.get(F.lit(history.columns.names), "place"),
        "column_type": F.get(F.lit(type_names), "place"),
    }
    day_type_rows = [
        (day, get_header_name(field), field.dataType.simpleString())
        for day, schema in history.day_schemas.items()
        for field in schema
    ]
    day_types_df = small_frame(
        spark, "ds date, column_name string, day_type string", day_type_rows
    )
    profile_df = stats_df.withColumns(metadata_columns).join(
        day_types_df, ["ds", "column_name"], "left"
    )
    return profile_df.select(to_struct_type(_DESCRIPTION_SCHEMA).names)
