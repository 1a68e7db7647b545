"""Mart queries over a directory of tables. Queries that write use a new scratch directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.functions.times import get_days_in_interval
from flightloom.plans.mart import (
    audits,
    late_rows,
    local_days,
    regions,
    restatement,
    status,
)
from flightloom.sources.tables import load_table, load_tables
from flightloom.storage import create_scratch_dir

# Fixed load timestamps make the results reproducible. Pass ``None`` to use the current time.
LOADED_AT = datetime(2026, 2, 1, 0, 5, tzinfo=UTC)
BACKFILLED_AT = datetime(2026, 2, 16, 0, 5, tzinfo=UTC)


def flight_status_counts(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = LOADED_AT
) -> DataFrame:
    """Count all flights by UTC day, airport and status."""
    return status.status_counts(
        load_table(spark, data_dir, "flights"), loaded_at=loaded_at
    )


def flight_status_mart(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = LOADED_AT
) -> DataFrame:
    """Return status counts for all days, enriched with airport type, name and region."""
    flights, airports = load_tables(spark, data_dir, "flights", "airports")
    return status.status_mart(flights, airports, loaded_at=loaded_at)


def status_counts_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten status counts per day, ordered by airport and status."""
    return status.first_counts_per_day(load_table(spark, data_dir, "flights"))


def status_counts_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts by each airport's local day."""
    return local_days.local_day_counts(
        *load_tables(spark, data_dir, "flights", "airports")
    )


def mart_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the published mart from the scheduler's run history."""
    tables = load_tables(spark, data_dir, "flights", "airports", "schedule_runs")
    return late_rows.reconstruct_published_mart(*tables)


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's cumulative completeness as late rows arrive."""
    return late_rows.lateness_profile(load_table(spark, data_dir, "flights"))


def mart_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily counts, apply late-arriving updates, and return the counts that changed."""
    flights, updates = load_tables(spark, data_dir, "flights", "flight_updates")
    table = restatement.store_counts(flights, create_scratch_dir(spark, "counts"))
    return restatement.restate_counts(flights, updates, table.root)


def mart_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's mart total with its flight count."""
    return audits.audit_airport_join(
        *load_tables(spark, data_dir, "flights", "airports")
    )


def airport_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown, ambiguous and unused airport codes."""
    return audits.audit_airport_codes(
        *load_tables(spark, data_dir, "flights", "airports")
    )


def mart_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart whose totals match the source flight counts."""
    return audits.build_lossless_mart(
        *load_tables(spark, data_dir, "flights", "airports")
    )


def mart_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics by region and airport type, with subtotals."""
    return regions.region_rollup(*load_tables(spark, data_dir, "flights", "airports"))


def region_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most disrupted airports per region and month."""
    return regions.most_disrupted_airports(
        *load_tables(spark, data_dir, "flights", "airports")
    )
