"""Filter, count, sort and union helpers with the null semantics that the jobs rely on."""

import operator
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from flightloom.functions.times import (
    ONE_DAY,
    DayValue,
    parse_day,
    as_utc,
    timestamp_ntz_literal,
)

Item = TypeVar("Item")


def _tree_reduce(items: Sequence[Item], combine: Callable[[Item, Item], Item]) -> Item:
    """Reduce as a balanced tree to limit plan depth, because Spark traverses plans recursively."""
    if len(items) == 1:
        return items[0]
    midpoint = len(items) // 2
    return combine(
        _tree_reduce(items[:midpoint], combine), _tree_reduce(items[midpoint:], combine)
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with logical OR. An empty sequence evaluates to false."""
    return _tree_reduce(conditions or [F.lit(False)], operator.or_)


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap columns for a ``select`` so that downstream filters do not recompute them.

    Spark inlines a column's expression into each filter it pushes down. A generator blocks that
    predicate pushdown.
    """
    return F.inline(F.array(F.struct(*columns)))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A DataFrame without rows. Unlike ``createDataFrame``, it starts no Python worker."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(to_struct_type(schema)).alias("row"))
        .select("row.*")
    )


def small_frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """A DataFrame of rows that are at hand, such as one per day. It starts no Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _make_bound_literal(
    rows: DataFrame, time_col: str, bound: date | datetime
) -> Column:
    """Build a literal matching the column's timestamp type, so the filter is pushed to the scan."""
    is_ntz = isinstance(rows.schema[time_col].dataType, TimestampNTZType)
    return timestamp_ntz_literal(bound) if is_ntz else F.lit(as_utc(bound))


def filter_interval(
    rows: DataFrame,
    time_col: str,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Filter to ``start <= time_col < end``, ignoring omitted bounds and dropping null times."""
    timestamp = F.col(time_col)
    in_range = timestamp.isNotNull()
    if start is not None:
        in_range &= timestamp >= _make_bound_literal(rows, time_col, start)
    if end is not None:
        in_range &= timestamp < _make_bound_literal(rows, time_col, end)
    return rows.where(in_range)


def filter_days(rows: DataFrame, time_col: str, days: Iterable[date]) -> DataFrame:
    """Filter to the given UTC dates, merging consecutive dates into a single range predicate."""
    days = set(days)
    starts = sorted(day for day in days if day - ONE_DAY not in days)
    ends = sorted(day + ONE_DAY for day in days if day + ONE_DAY not in days)
    timestamp = F.col(time_col)
    predicates = [
        (timestamp >= _make_bound_literal(rows, time_col, start))
        & (timestamp < _make_bound_literal(rows, time_col, end))
        for start, end in zip(starts, ends)
    ]
    return rows.where(any_of(predicates))


def collect_distinct_days(rows: DataFrame, date_col: Column | str) -> list[DayValue]:
    """Collect distinct dates in ascending order, nulls last.

    The result size is bounded by the date range, not the row count.
    """
    days_df = rows.select(date_col).toDF("day").distinct()
    day_rows = days_df.select(
        F.isnull("day"), F.unix_date("day"), F.col("day").cast("string")
    ).collect()
    return [parse_day(date_str) for *_, date_str in sorted(day_rows)]


def count_by(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count rows per group as ``cnt``, including groups with null keys."""
    return rows.groupBy(*keys).agg(F.count("*").alias("cnt"))


def ascending_nulls_last(keys: Iterable[Column | str]) -> list[Column]:
    """Build sort expressions for ascending binary order with nulls last.

    This matches many SQL databases, whereas Spark defaults to nulls first.
    """
    return [F.asc_nulls_last(key) for key in keys]


def sort_by(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort ascending, nulls last."""
    return rows.orderBy(*ascending_nulls_last(keys))


def preview(
    rows: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or arbitrary rows if no ordering is given."""
    return (sort_by(rows, order_by) if order_by else rows).limit(n)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked_df = rows.withColumn(rank_col, F.row_number().over(window))
    return ranked_df.where(F.col(rank_col) <= n)


def common_type(types: set[DataType]) -> DataType:
    """Return a common type, widening numeric types and using string for other mixes or no types."""
    if len(types) <= 1:
        return next(iter(types), StringType())
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    if all(isinstance(data_type, NumericType) for data_type in types):
        return DoubleType()
    return StringType()


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    Columns are ordered by first appearance, and missing columns are filled with nulls. Where
    types differ, numeric types are widened and any other combination is cast to string.
    """
    if not dfs:
        raise ValueError("there are no frames to stack")
    types_by_column: dict[str, set[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            types_by_column.setdefault(field.name, set()).add(field.dataType)
    target_schema = [
        (name, common_type(types)) for name, types in types_by_column.items()
    ]

    def align_schema(df: DataFrame) -> DataFrame:
        if [(field.name, field.dataType) for field in df.schema] == target_schema:
            return df
        columns = {name: named(name) for name in df.columns}
        return df.select(
            *(
                columns.get(name, F.lit(None)).cast(data_type).alias(name)
                for name, data_type in target_schema
            )
        )

    return _tree_reduce(
        [align_schema(df) for df in dfs], lambda left, right: left.union(right)
    )
