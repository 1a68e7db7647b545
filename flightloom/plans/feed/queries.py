"""Feed reports over a data directory whose ``feed_files`` table contains the feed objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.plans.feed import (
    arrivals,
    folding,
    matching,
    quality,
    rewrites,
    schemas,
)
from flightloom.sources.feed import data_files
from flightloom.sources.records import parse_files
from flightloom.sources.tables import load_repartitioned, load_table
from flightloom.storage import create_scratch_dir


def _load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_files(load_table(spark, data_dir, "feed_files")).drop("body")


def _load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_files(load_repartitioned(spark, data_dir, "feed_files"))


def _load_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(_load_files(spark, data_dir))


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objects that a load would skip, malformed files, and statistics for valid files."""
    objects = load_repartitioned(spark, data_dir, "feed_files")
    return quality.validate_objects(objects, create_scratch_dir(spark, "broken-files"))


def feed_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and inferred types of each valid file."""
    return schemas.file_schemas(_load_files(spark, data_dir))


def feed_day_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's merged schema with widened types."""
    return schemas.day_schemas(_load_files(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that were added, removed or changed type from one day to the next."""
    return schemas.detect_schema_drift(_load_files(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, distinct count, maximum length and mode per day and column."""
    return quality.profile_columns(_load_parsed_files(spark, data_dir))


def feed_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each renamed or unnamed column to a standard column where possible."""
    return matching.match_columns(_load_parsed_files(spark, data_dir))


def feed_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under another key."""
    return quality.find_duplicate_files(_load_files(spark, data_dir))


def feed_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest record of each message, partitioned by day, and return those records."""
    table = rewrites.deduplicate(
        _load_parsed_files(spark, data_dir), create_scratch_dir(spark, "messages")
    )
    return table.read().select(
        F.col("message_no").alias("message_id"),
        "ds",
        "file_key",
        "flight_number",
        "departure_airport",
        "status",
        "copy_count",
    )


def feed_repartition_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records partitioned by departure date and summarize their source feed dates."""
    table = rewrites.refile_by_departure(
        _load_parsed_files(spark, data_dir), create_scratch_dir(spark, "refiled")
    )
    return rewrites.summarize_repartitioning(table.read())


def feed_flight_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each flight's latest details and the time it first reached each milestone."""
    output_dirs = create_scratch_dir(spark, "milestones"), create_scratch_dir(
        spark, "broken-files"
    )
    result = folding.store_milestones(_load_parsed_files(spark, data_dir), *output_dirs)
    return result.table.read().drop("departure_dt")


def feed_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which no data file arrived for more than 15 minutes."""
    return arrivals.find_arrival_gaps(_load_listing(spark, data_dir))


def feed_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each day's messages took to land in the feed."""
    return arrivals.compute_landing_lag(_load_parsed_files(spark, data_dir))


def feed_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files the copy runs selected, skipped or never saw."""
    runs = load_table(spark, data_dir, "schedule_runs")
    return arrivals.audit_polls(_load_listing(spark, data_dir), runs)


def feed_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data missed by each day's last compaction."""
    runs = load_table(spark, data_dir, "schedule_runs")
    return arrivals.find_missed_files(_load_parsed_files(spark, data_dir), runs)


def feed_flights_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the warehouse for each flight."""
    flights = load_table(spark, data_dir, "flights")
    return quality.reconcile_flights(_load_files(spark, data_dir), flights)
