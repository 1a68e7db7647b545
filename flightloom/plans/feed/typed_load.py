"""Load the feed with a declared schema, quarantining invalid records and malformed files."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.operators.relational import to_struct_type, union_all
from flightloom.plans.feed.reports import QUARANTINE_SCHEMA
from flightloom.sinks.day_table import DayTable
from flightloom.sources.feed import days_to_load
from flightloom.sources.pieces import read_file_splits
from flightloom.sources.records import (
    align_records,
    get_aligned_value,
    cast_aligned_fields,
)

logger = logging.getLogger(__name__)

MESSAGE_SCHEMA = (
    "message_id bigint, reported_at timestamp, flight_number string, departure_time timestamp, "
    "departure_airport string, status string, delay_minutes bigint, load_factor double, "
    "charter boolean"
)


@dataclass(frozen=True)
class TypedLoad:
    """The three tables that `load_typed` writes."""

    records: DayTable
    """Records that conform to the schema, with ``ds``, ``file_key`` and ``record_no``."""

    rejected: DayTable
    """Records that failed a cast: the same columns, ``bad_column`` and raw ``original`` fields."""

    broken_files: DayTable

    def all_records(self) -> DataFrame:
        """Union the accepted and rejected records. Only rejected ones have ``bad_column`` set."""
        return union_all([self.records.read(), self.rejected.read().drop("original")])


def check_records(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Cast each record into the ``typed`` struct and flag the first column that fails to cast.

    Missing values are always valid. Files without records are kept, as in `explode_records`.
    """
    records = align_records(parsed, schema.names, keep_files=True)
    typed = F.col("typed")
    cast_failures = [
        F.when(get_aligned_value(index).isNotNull() & typed[name].isNull(), name)
        for index, name in enumerate(schema.names)
    ]
    raw_fields = F.map_from_entries(F.arrays_zip("header", "fields"))
    return (
        records.withColumn("typed", F.struct(*cast_aligned_fields(schema)))
        .withColumn("bad_column", F.coalesce(*cast_failures))
        .withColumn("original", F.when(F.isnotnull("bad_column"), raw_fields))
        .select(
            "ds", "file_key", "fault", "record_no", "typed", "bad_column", "original"
        )
    )


def load_typed(
    spark: SparkSession,
    source: str,
    destination: str,
    schema: StructType | str = MESSAGE_SCHEMA,
    days: Iterable[date] | None = None,
) -> TypedLoad:
    """Load some or all days, in one pass, into ``table=records``, ``rejected`` and ``broken``.

    Declared columns are matched to each header by exact name, and others are ignored. Unlike in
    compaction, a malformed file does not fail the whole day. A rerun overwrites the same days.
    """
    days = days_to_load(spark, source, days)
    validated = check_records(
        read_file_splits(spark, source, days), to_struct_type(schema)
    )
    target_table = F.when(F.isnotnull("fault"), "broken").when(
        F.isnotnull("bad_column"), "rejected"
    )
    columns = ["ds", "file_key", "record_no", "typed.*"]
    error_columns = ["bad_column", "original"]
    rows = validated.where(F.isnotnull("record_no") | F.isnotnull("fault")).select(
        *columns,
        *error_columns,
        F.col("fault").alias("reason"),
        target_table.otherwise("records").alias("table")
    )
    root_table = DayTable(spark, destination, "ds")
    root_table.replace_parts(rows, "table", ["records", "rejected", "broken"], days)
    result = TypedLoad(
        root_table.part("table", "records", validated.select(*columns).schema),
        root_table.part(
            "table", "rejected", validated.select(*columns, *error_columns).schema
        ),
        root_table.part("table", "broken", QUARANTINE_SCHEMA),
    )
    rejected_count, malformed_count = (
        table.read(days).count() for table in (result.rejected, result.broken_files)
    )
    if rejected_count or malformed_count:
        logger.warning(
            "%d records and %d files quarantined in %s",
            rejected_count,
            malformed_count,
            destination,
        )
    return result
