"""Store daily status counts and restate them for late-arriving flight updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.operators.joins import lookup_join
from flightloom.operators.relational import count_by, collect_distinct_days, filter_days
from flightloom.plans.flights.changes import get_latest_updates
from flightloom.plans.mart.status import (
    COUNT_KEYS,
    COUNT_SCHEMA,
    MART_ORDER,
    count_statuses,
    filter_departures,
)
from flightloom.sinks.day_table import DayTable
from flightloom.storage import materialize


def counts_table(spark: SparkSession, root: str) -> DayTable:
    """Return the status counts table, stored as one file per day."""
    return DayTable(spark, root, "observation_dt", COUNT_SCHEMA, sort_keys=MART_ORDER)


def store_counts(flights: DataFrame, root: str) -> DayTable:
    """Overwrite the counts table with the status counts of ``flights``."""
    table = counts_table(flights.sparkSession, root)
    table.replace_all(count_statuses(flights))
    return table


def compute_count_deltas(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the delta (``cnt``) for each count affected by the flights' latest updates.

    Each row of an updated flight decrements its old group and, unless the flight is deleted,
    increments its new group. A newly inserted flight counts once.
    """
    latest_updates = materialize(get_latest_updates(updates))
    columns = ["departure_time", "departure_airport", "status"]
    flights = flights.select("flight_id", *columns)
    changed_ids = latest_updates.select("flight_id")
    retractions = materialize(lookup_join(flights, changed_ids, ["flight_id"]))
    additions = (
        latest_updates.where(~F.col("change.is_deleted"))
        .join(count_by(retractions, ["flight_id"]), "flight_id", "left")
        .select(
            *(f"change.{name}" for name in columns),
            F.coalesce("cnt", F.lit(1)).alias("cnt"),
        )
    )
    deltas = additions.union(retractions.select(*columns, F.lit(-1)))
    return filter_departures(deltas).groupBy(*COUNT_KEYS).agg(F.sum("cnt").alias("cnt"))


def restate_counts(flights: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Restate the stored counts of ``flights`` using the full change log.

    Returns every changed count as ``old_cnt`` and ``new_cnt``. Deltas are applied to a recount of
    the affected days rather than to the stored values, so the operation is idempotent and safe to
    retry after an interruption. Only days with a changed count are rewritten.
    """
    table = counts_table(flights.sparkSession, root)
    deltas = materialize(compute_count_deltas(flights, updates))
    # An earlier run may have moved a flight to the day of an update that is now superseded.
    update_days = filter_departures(updates).select("observation_dt")
    candidate_days = deltas.select("observation_dt").union(update_days)
    affected_days = collect_distinct_days(candidate_days, "observation_dt")

    old_counts = table.read(affected_days).withColumnRenamed("cnt", "old_cnt")
    base_counts = count_statuses(filter_days(flights, "departure_time", affected_days))
    new_counts = base_counts.union(deltas).withColumnRenamed("cnt", "new_cnt")
    comparison = materialize(
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy(*COUNT_KEYS)
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("old_cnt", "new_cnt"))
        )
    )
    changed_counts = comparison.where(F.col("old_cnt") != F.col("new_cnt"))
    changed_days = collect_distinct_days(changed_counts, "observation_dt")
    restated_counts = comparison.where(
        F.col("observation_dt").isin(changed_days) & (F.col("new_cnt") > 0)
    )
    table.replace(restated_counts.withColumnRenamed("new_cnt", "cnt"), changed_days)
    return changed_counts
