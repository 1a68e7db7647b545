"""Feed data quality checks: file validation, column profiling and warehouse reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.keys import is_hidden, key_day
from flightloom.functions.times import ONE_DAY
from flightloom.operators.joins import salted_join
from flightloom.operators.relational import (
    to_struct_type,
    with_pushdown_barrier,
    filter_interval,
)
from flightloom.plans.feed.reports import broken_files, quarantine_table
from flightloom.sources.records import (
    align_records,
    explode_cells,
    explode_records,
    parse_files,
    cast_aligned_fields,
)
from flightloom.storage import materialize


def validate_objects(objects: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify each object and list malformed files, with a reason, in ``quarantine_path``.

    The verdict is ``stray`` outside a date partition, otherwise ``hidden``, ``empty``, ``broken``
    or ``sound``. Valid files also get counts of columns, records and records with too few fields.
    """
    key = F.col("file_key")
    skip_reason = (
        F.when(F.isnull("ds"), "stray")
        .when(is_hidden(key), "hidden")
        .when(F.col("body") == "", "empty")
    )
    parsed = parse_files(
        objects.withColumn("ds", key_day(key)).withColumn("skipped", skip_reason)
    )
    is_data_file = F.isnull("skipped")
    verdict = F.when(F.isnull("fault"), "sound").otherwise("broken")
    column_count = F.array_size("header")
    short_records = F.filter("records", lambda fields: F.size(fields) < column_count)
    results = materialize(
        parsed.select(
            "ds",
            F.when(is_data_file, F.col("fault")).alias("fault"),
            "file_key",
            F.coalesce("skipped", verdict).alias("verdict"),
            F.when(is_data_file, column_count).alias("column_count"),
            F.when(is_data_file, F.col("record_count")).alias("row_count"),
            F.when(is_data_file, F.array_size(short_records))
            .cast("bigint")
            .alias("short_count"),
        )
    )
    quarantine_table(objects.sparkSession, quarantine_path).replace_all(
        broken_files(results)
    )
    return results.drop("ds", "fault")


def profile_columns(parsed: DataFrame) -> DataFrame:
    """Compute non-null and distinct counts, maximum length and mode for each day and column."""
    value = F.col("value")
    frequency = F.col("frequency")
    # Every record has a first column, so counting those cells gives the day's record count.
    is_first_cell = (F.col("column_no") == 1) & F.isnotnull("record_no")
    value_counts = (
        explode_cells(explode_records(parsed, keep_files=True))
        .where(F.isnotnull("column_no"))
        .groupBy("ds", "column_name", "value")
        .agg(
            F.count(value).alias("frequency"),
            F.count_if(is_first_cell).alias("records"),
        )
    )
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))
    column_stats = value_counts.groupBy("ds", "column_name").agg(
        F.sum("records").alias("record_count"),
        F.sum(frequency).alias("filled_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(frequency).alias("top_count"),
    )
    return column_stats.withColumn(
        "record_count", F.sum("record_count").over(Window.partitionBy("ds"))
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose content already arrived under another key, with the original's key.

    File contents are read once and compared by SHA-256, so only digests are shuffled.
    """
    digests = materialize(
        files.select(
            "file_key",
            "ds",
            "modified_at",
            F.unhex(F.sha2("body", 256)).alias("digest"),
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("modified_at", "file_key", "ds")).alias("original"),
            F.count("*").alias("copy_count"),
        )
        .where(F.col("copy_count") > 1)
    )
    return (
        salted_join(digests, originals, ["digest"])
        .where(F.col("file_key") != F.col("original.file_key"))
        .select(
            "file_key",
            F.col("original.file_key").alias("original_key"),
            "copy_count",
            (F.col("ds") == F.col("original.ds")).alias("same_day"),
        )
    )


def reconcile_flights(files: DataFrame, flights: DataFrame) -> DataFrame:
    """Reconcile the feed with the warehouse for flights departing within the feed's date range.

    Flights are keyed by flight number and departure time. The verdict is ``feed_only``,
    ``warehouse_only``, ``agree`` if the sources share a status, or ``differ``. The sources are
    unioned and aggregated instead of joined, so duplicate rows cannot cause join fan-out.
    """
    schema = to_struct_type(
        "flight_number string, departure_time timestamp, status string"
    )
    typed_fields = with_pushdown_barrier(*cast_aligned_fields(schema))
    feed_records = align_records(parse_files(files), schema.names).select(typed_fields)
    combined = feed_records.withColumn("in_feed", F.lit(True)).unionByName(
        flights.select(*schema.names, F.lit(False).alias("in_feed"))
    )
    first_day, last_day = files.agg(F.min("ds"), F.max("ds")).first()
    if first_day is None:
        in_range = combined.where(F.lit(False))
    else:
        in_range = filter_interval(
            combined, "departure_time", first_day, last_day + ONE_DAY
        )

    in_feed = F.col("in_feed")
    feed_count = F.col("feed_records")
    warehouse_count = F.col("warehouse_rows")
    status_counts = (
        in_range.where(F.isnotnull("flight_number"))
        .groupBy(*schema.names)
        .agg(
            F.count_if(in_feed).alias("feed_records"),
            F.count_if(~in_feed).alias("warehouse_rows"),
        )
    )
    verdict = (
        F.when(F.sum(warehouse_count) == 0, "feed_only")
        .when(F.sum(feed_count) == 0, "warehouse_only")
        .when(
            F.bool_or(F.isnotnull("status") & (feed_count > 0) & (warehouse_count > 0)),
            "agree",
        )
        .otherwise("differ")
    )
    return status_counts.groupBy("flight_number", "departure_time").agg(
        F.sum(feed_count).alias("feed_records"),
        F.sum(warehouse_count).alias("warehouse_rows"),
        verdict.alias("verdict"),
    )
