"""Datasets partitioned by UTC day, with support for overwriting individual partitions."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightloom.functions.times import DayValue, parse_day, day_key, month_key
from flightloom.operators.relational import (
    to_struct_type,
    ascending_nulls_last,
    create_empty_df,
    filter_days,
    named,
)
from flightloom.session import run_concurrently, use_performance_settings
from flightloom.storage import HadoopFileSystem, escape_glob, join_path

MONTH_KEYS = ("month_key", "day_key")

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DayTable:
    """A dataset under ``root``, partitioned by the date in ``day_column``.

    Partitions are replaced only after the whole write succeeds. The swap itself is not atomic,
    so each partition should have one writer at a time, and an interrupted job must be rerun.
    """

    spark: SparkSession
    root: str
    day_column: str

    schema: StructType | str | None = None
    """The columns, including the day. Reading needs them, and writing casts to them."""

    by_month: bool = False
    """Use ``month_key=yyyyMM/day_key=yyyyMMdd`` folders instead of ``<day_column>=<day>``."""

    sort_keys: Sequence[str] = ()
    """The order of rows within each file, nulls last."""

    file_format: str = "parquet"
    options: Mapping[str, str] = field(
        default_factory=lambda: {"compression": "snappy"}
    )

    def folder(self, day: DayValue) -> str:
        """Return the partition path for ``day``. A null day maps to the Hive default partition."""
        if not self.by_month:
            return join_path(self.root, f"{self.day_column}={day or _NULL_PARTITION}")
        key = re.sub("(?<=.)-", "", str(day)) if day else _NULL_PARTITION
        return join_path(
            self.root, f"month_key={key[:-2] if day else key}", f"day_key={key}"
        )

    def days(self) -> list[DayValue]:
        """List the days that have a partition directory, including empty partitions."""
        fs = HadoopFileSystem(self.spark)

        def list_partition_values(path: str, key: str) -> list[str]:
            entries = (name.partition("=") for name in fs.names(path))
            return [value for entry_key, _, value in entries if entry_key == key]

        if self.by_month:
            months = (
                f"month_key={month}"
                for month in list_partition_values(self.root, "month_key")
            )
            month_paths = (join_path(self.root, month) for month in months)
            day_keys = (
                key
                for path in month_paths
                for key in list_partition_values(path, "day_key")
            )
            values = [
                re.sub("([0-9]{2})([0-9]{2})$", r"-\1-\2", key) for key in day_keys
            ]
        else:
            values = list_partition_values(self.root, self.day_column)
        return [
            None if value == _NULL_PARTITION else parse_day(value)
            for value in sorted(values)
        ]

    def read(
        self, days: Iterable[DayValue] | None = None, with_keys: bool = False
    ) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions.

        For ``by_month`` tables, ``with_keys`` prepends the partition columns.
        """
        existing_days = self.days()
        requested_days = set(existing_days if days is None else days)
        paths = [
            escape_glob(self.folder(day))
            for day in existing_days
            if day in requested_days
        ]
        key_fields = [
            StructField(key, StringType()) for key in MONTH_KEYS if self.by_month
        ]
        schema = StructType([*key_fields, *self._columns])
        if paths:
            reader = self.spark.read.format(self.file_format).schema(schema)
            with use_performance_settings(self.spark):
                df = reader.options(basePath=self.root, **self.options).load(paths)
        else:
            df = create_empty_df(self.spark, schema)
        return df.select(*map(named, (schema if with_keys else self._columns).names))

    def scope(
        self, source_df: DataFrame, time_column: str, days: Iterable[date] | None
    ) -> tuple[DataFrame, list[DayValue]]:
        """Return the source rows and target partitions for ``days``, or all of them if None."""
        if days is None:
            return source_df, self.days()
        days = list(days)
        return filter_days(source_df, time_column, days), days

    def replace(self, df: DataFrame, days: Iterable[DayValue] = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any of ``days`` that get no new rows."""
        df = self._conform(df)
        with self._emptying_unwritten(days, df.schema):
            self._write(df)

    def part(self, key: str, value: str, schema: StructType | str) -> "DayTable":
        """Return the sub-table under ``<key>=<value>``, as written by `replace_parts`."""
        return replace(self, root=join_path(self.root, f"{key}={value}"), schema=schema)

    def replace_parts(
        self, df: DataFrame, key: str, values: Iterable[str], days: Sequence[DayValue]
    ) -> None:
        """Like `replace`, but write several `part` tables in one pass, partitioned by ``key``."""
        with ExitStack() as stack:
            for value in values:
                subtable = self.part(key, value, df.drop(key).schema)
                stack.enter_context(subtable._emptying_unwritten(days, subtable.schema))
            self._write(df, outer_keys=[key])

    def empty(self, days: Iterable[DayValue], schema: StructType) -> None:
        """Truncate each day's partition to a single zero-row file with the given schema."""
        empty_df = (
            create_empty_df(self.spark, schema).drop(*self._folder_keys).coalesce(1)
        )
        run_concurrently(
            self.spark, lambda day: self._writer(empty_df).save(self.folder(day)), days
        )

    @contextmanager
    def _emptying_unwritten(
        self, days: Iterable[DayValue], schema: StructType
    ) -> Iterator[None]:
        """Truncate the partitions in ``days`` that the enclosed write did not overwrite.

        Dynamic partition overwrite leaves stale rows in partitions that receive no new data. These
        are detected by checking whether an old file still exists, which avoids an extra scan.
        """
        fs = HadoopFileSystem(self.spark)
        target_days = set(days)
        existing_days = target_days.intersection(self.days()) if target_days else ()
        old_files = {day: fs.first_data_file(self.folder(day)) for day in existing_days}
        yield
        if stale_days := [
            day for day, path in old_files.items() if path and fs.exists(path)
        ]:
            self.empty(stale_days, schema)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, preserving unrelated files under the root."""
        self.replace(df, self.days())

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a replayed batch overwrites its earlier output."""
        batch_df = self._conform(df).withColumn("batch_id", F.lit(batch_id))
        self._write(batch_df, inner_keys=["batch_id"])

    @cached_property
    def _columns(self) -> StructType:
        if self.schema is None:
            raise ValueError(f"the table at {self.root} was opened without a schema")
        return to_struct_type(self.schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema so the output can be read back."""
        if self.schema is None:
            return df
        return df.select(*(named(c.name).cast(c.dataType) for c in self._columns))

    @property
    def _folder_keys(self) -> Sequence[str]:
        return MONTH_KEYS if self.by_month else (self.day_column,)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format).options(**self.options).mode("overwrite")
        )

    def _write(
        self,
        df: DataFrame,
        outer_keys: Sequence[str] = (),
        inner_keys: Sequence[str] = (),
    ) -> None:
        day = self.day_column
        # Rebalance so AQE writes a small day as one file and splits a large one across tasks.
        df = df.hint("rebalance", day)
        if self.by_month:
            df = df.withColumns({"month_key": month_key(day), "day_key": day_key(day)})
        partition_keys = [*outer_keys, *self._folder_keys, *inner_keys]
        sorted_df = df.sortWithinPartitions(
            *partition_keys, *ascending_nulls_last(self.sort_keys)
        )
        writer = self._writer(sorted_df).option("partitionOverwriteMode", "dynamic")
        with use_performance_settings(self.spark):
            writer.partitionBy(*partition_keys).save(self.root)
