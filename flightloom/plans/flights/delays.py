"""Delay propagation across an aircraft's flights, and follow-up updates to delay notices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.times import to_microseconds
from flightloom.operators.sequences import (
    Sequences,
    lag,
    running_max,
    running_min,
    running_sum,
)

LATE_MINUTES = 15
KNOCK_ON_WINDOW = timedelta(hours=6)
FOLLOW_UP_WINDOW = timedelta(hours=2)


def find_knock_on_chains(flights: DataFrame) -> DataFrame:
    """Return each late leg's root flight, depth and cumulative delay within its delay chain.

    A late leg continues the chain of the aircraft's previous leg if that leg was also late and
    departed at most `KNOCK_ON_WINDOW` earlier. Metrics are running totals minus the totals at the
    chain's root, so chains of any length need one ordered pass and no iteration.
    """
    valid_flights = flights.dropna(subset=["tail_number", "departure_time"])
    order_by = ["departure_time", "flight_id"]

    def deduplicate_legs(df: DataFrame) -> DataFrame:
        return df.groupBy("tail_number", *order_by).agg(
            F.max("delay_minutes").alias("delay")
        )

    delay = F.col("delay")
    departure_micros = F.unix_micros("departure_time")
    is_late = delay >= LATE_MINUTES
    continues_chain = F.coalesce(
        departure_micros - F.col("late_before") <= to_microseconds(KNOCK_ON_WINDOW),
        F.lit(False),
    )
    root_candidate = F.struct(
        "leg_no", "flight_id", (F.col("minutes") - delay).alias("minutes_before")
    )
    legs_with_root = (
        Sequences.of(valid_flights, ["tail_number"], order_by, deduplicate_legs)
        .add(
            late_before=lag(F.when(is_late, departure_micros)),
            leg_no=running_sum(F.lit(1)),
            minutes=running_sum(delay),
        )
        .add(root=running_max(F.when(is_late & ~continues_chain, root_candidate)))
        .rows
    )
    return legs_with_root.where(is_late).select(
        "tail_number",
        *order_by,
        F.col("root.flight_id").alias("root_flight_id"),
        (F.col("leg_no") - F.col("root.leg_no")).cast("int").alias("depth"),
        (F.col("minutes") - F.col("root.minutes_before")).alias("chain_minutes"),
    )


def delay_events(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Union delay notices and updates into one event timeline, for batch or streaming input.

    A notice is a flight recorded as ``delayed``. Notices are identified by a null ``update_id``.
    """
    notices = flights.where((F.col("status") == "delayed") & F.isnotnull("recorded_at"))
    changes = updates.select(
        "flight_id", F.col("changed_at").alias("at"), "update_id", "status"
    )
    return changes.unionByName(
        notices.select("flight_id", F.col("recorded_at").alias("at")),
        allowMissingColumns=True,
    )


def summarize_follow_ups(events: DataFrame) -> DataFrame:
    """Return the update count and first update within `FOLLOW_UP_WINDOW` of each delay notice.

    ``events`` comes from `delay_events`. To avoid joining notices to updates, each flight's
    timeline is scanned in reverse with a running update count. A notice's count is the
    difference between the running counts at its two window boundaries.
    """
    event_micros = F.unix_micros("at")
    is_notice = F.isnull("update_id")

    def build_sweep_point(micros: Column, sign: int) -> Column:
        return F.struct((-micros).alias("backwards"), F.lit(sign).alias("sign"))

    # Breaking ties by sign makes both window boundaries inclusive.
    window_bounds = F.array(
        build_sweep_point(event_micros + to_microseconds(FOLLOW_UP_WINDOW), -1),
        build_sweep_point(event_micros, 1),
    )

    def explode_sweep_points(df: DataFrame) -> DataFrame:
        deduplicated = df.select("flight_id", "at", "update_id", "status").distinct()
        return deduplicated.select(
            "*",
            F.inline(
                F.when(is_notice, window_bounds).otherwise(
                    F.array(build_sweep_point(event_micros, 0))
                )
            ),
        )

    sweep = Sequences.of(
        events, ["flight_id"], ["backwards", "sign", "update_id"], explode_sweep_points
    ).add(
        passed=running_sum((~is_notice).cast("int")),
        upcoming=running_min(F.when(~is_notice, F.struct("at", "update_id", "status"))),
    )
    update_count = F.sum(F.col("sign") * F.col("passed"))
    first_update = F.when(update_count > 0, F.min("upcoming"))
    return (
        sweep.rows.where(is_notice)
        .groupBy("flight_id", F.col("at").alias("recorded_at"))
        .agg(
            update_count.alias("update_count"),
            first_update["at"].alias("first_changed_at"),
            first_update["status"].alias("first_status"),
        )
    )
