"""Status periods and transitions derived from each flight's ordered updates."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.times import as_utc, utc_date
from flightloom.operators.quantiles import compute_exact_medians
from flightloom.operators.relational import count_by
from flightloom.operators.sequences import Sequences, lead, lag, running_sum
from flightloom.plans.flights.changes import CHANGE_ORDER


def _updates_in_order(updates: DataFrame) -> Sequences:
    """Order each flight's updates. Redeliveries are exact copies, so ``distinct`` removes them."""
    changes = updates.select("flight_id", *CHANGE_ORDER, "is_deleted", "status")
    return Sequences.of(changes, ["flight_id"], CHANGE_ORDER, lambda df: df.distinct())


def status_periods(updates: DataFrame) -> DataFrame:
    """Collapse a flight's consecutive updates with the same status into one validity period.

    A deletion ends a period without starting a new one. The current period is open-ended, with a
    null ``valid_to``.
    """
    is_active = ~F.col("is_deleted")
    previous = F.col("before")
    continues_period = ~previous["is_deleted"] & previous["status"].eqNullSafe(
        F.col("status")
    )
    starts_period = is_active & ~F.coalesce(continues_period, F.lit(False))
    updates_with_period = (
        _updates_in_order(updates)
        .add(
            before=lag(F.struct("is_deleted", "status")),
            until=lead(F.col("changed_at")),
        )
        .add(period_no=running_sum(starts_period.cast("int")))
        .rows
    )
    is_closed = F.count("until") == F.count("*")
    return (
        updates_with_period.where(is_active)
        .groupBy(
            "flight_id", F.col("period_no").cast("int").alias("period_no"), "status"
        )
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.when(is_closed, F.max("until")).alias("valid_to"),
            F.count("*").alias("update_count"),
        )
    )


def count_statuses_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Count flights (``cnt``) in each status at ``as_of``, using `status_periods` output."""
    as_of_utc = F.lit(as_utc(as_of))
    is_effective = (F.col("valid_from") <= as_of_utc) & (
        F.isnull("valid_to") | (as_of_utc < F.col("valid_to"))
    )
    return count_by(periods.where(is_effective), ["status"])


def count_day_end_statuses(updates: DataFrame) -> DataFrame:
    """Count the flights that entered, left and ended the day in each status, per UTC day.

    A status has a row for every day, up to the last in the log, on which it had flights, entries
    or exits. Each period adds 1 on its start date and subtracts 1 on its end date, so cost is
    independent of period length and the running total processes one row per status and day.
    """
    day = F.col("observation_dt")
    status_window = Window.partitionBy("status").orderBy("moved_dt")
    last_day = updates.agg(F.unix_date(utc_date(F.max("changed_at")))).first()[0]
    period_bounds = F.posexplode(F.array("valid_from", "valid_to")).alias(
        "closes", "at"
    )
    daily_deltas = (
        status_periods(updates)
        .select("status", period_bounds)
        .where(F.isnotnull("at"))
        .groupBy(utc_date("at").alias("moved_dt"), "status")
        .agg(
            F.sum(1 - F.col("closes")).alias("entered_count"),
            F.sum("closes").alias("left_count"),
        )
    )
    day_before_next_change = F.date_sub(F.lead("moved_dt").over(status_window), 1)
    running_count = F.sum(F.col("entered_count") - F.col("left_count")).over(
        status_window
    )
    fill_end_date = F.coalesce(
        day_before_next_change, F.date_from_unix_date(F.lit(last_day))
    )
    days = F.sequence(
        "moved_dt",
        F.when(running_count > 0, fill_end_date).otherwise(F.col("moved_dt")),
    )
    delta_columns = [
        F.when(day == F.col("moved_dt"), F.col(name)).otherwise(0).alias(name)
        for name in ("entered_count", "left_count")
    ]
    return (
        daily_deltas.withColumns({"flight_count": running_count, "days": days})
        .withColumn("observation_dt", F.explode("days"))
        .select(day, "status", *delta_columns, "flight_count")
    )


def summarize_status_transitions(updates: DataFrame) -> DataFrame:
    """Compute the frequency and the median and maximum duration of each status transition."""
    previous = F.col("before")
    lagged_updates = _updates_in_order(updates).add(
        before=lag(F.struct("is_deleted", "status", "changed_at"))
    )
    transitions = lagged_updates.rows.where(
        ~F.col("is_deleted") & ~previous["is_deleted"]
    ).select(
        previous["status"].alias("from_status"),
        F.col("status").alias("to_status"),
        (F.unix_micros("changed_at") - F.unix_micros(previous["changed_at"])).alias(
            "micros"
        ),
    )
    transition_stats = compute_exact_medians(
        transitions, ["from_status", "to_status"], "micros"
    )
    outgoing_count = F.sum("row_count").over(Window.partitionBy("from_status"))
    return transition_stats.select(
        "from_status",
        "to_status",
        F.col("row_count").alias("move_count"),
        (F.col("row_count") / outgoing_count).alias("move_share"),
        (F.col("median") / 1e6).alias("median_seconds"),
        (F.col("greatest") / 1e6).alias("max_seconds"),
    )
