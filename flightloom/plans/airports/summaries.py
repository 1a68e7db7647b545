"""Compact daily summaries that can be rolled up over any period without rescanning flights."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.functions.times import month_key, utc_date
from flightloom.operators.joins import equi_join
from flightloom.operators.relational import count_by
from flightloom.plans.mart.status import filter_departures
from flightloom.sinks.day_table import DayTable

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB and has about 0.8% relative error.
_SKETCH_BITS = 14

# A daily summary keeps routes with more than 1 / ROUTES_PER_DAY of that day's flights.
ROUTES_PER_DAY = 2_000

_ROUTE = ("departure_airport", "arrival_airport")


def aircraft_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of tail number sketches, with one row per airport and day."""
    schema = "observation_dt date, departure_airport string, flight_count bigint, aircraft binary"
    return DayTable(spark, root, "observation_dt", schema)


def summarize_aircraft(
    flights: DataFrame, root: str, days: Iterable[date] | None = None
) -> DayTable:
    """Overwrite the aircraft sketches for the given days (default: all days)."""
    table = aircraft_table(flights.sparkSession, root)
    flights, days = table.scope(flights, "departure_time", days)
    # Hash first: the sketch ignores empty strings, which must still count as a tail number.
    sketch = F.hll_sketch_agg(F.xxhash64("tail_number"), _SKETCH_BITS)
    sketches = (
        filter_departures(flights)
        .where(F.isnotnull("tail_number"))
        .groupBy("observation_dt", "departure_airport")
        .agg(F.count("*").alias("flight_count"), sketch.alias("aircraft"))
    )
    table.replace(sketches, days)
    return table


def aircraft_by_period(sketches: DataFrame) -> DataFrame:
    """Count flights and estimate distinct aircraft per airport, by month and overall (``all``)."""
    period = F.explode(F.array(month_key("observation_dt"), F.lit("all")))
    # Union the sketch with itself so that the estimate does not depend on insertion order.
    merged_sketch = F.hll_union(
        F.hll_union_agg("aircraft"), F.hll_union_agg("aircraft")
    )
    return (
        sketches.withColumn("period_key", period)
        .groupBy("departure_airport", "period_key")
        .agg(
            F.sum("flight_count").alias("flight_count"),
            F.hll_sketch_estimate(merged_sketch).alias("aircraft_estimate"),
        )
    )


def route_table(spark: SparkSession, root: str) -> DayTable:
    """Return the route summary table: one row per day with its flight count and frequent routes."""
    routes_type = (
        "array<struct<departure_airport: string, arrival_airport: string, cnt: bigint>>"
    )
    schema = f"observation_dt date, flight_count bigint, routes {routes_type}"
    return DayTable(spark, root, "observation_dt", schema)


def summarize_routes(
    flights: DataFrame, root: str, days: Iterable[date] | None = None
) -> DayTable:
    """Overwrite the route summaries for the given days (default: all, including undated flights).

    A route is stored with its exact count if it exceeds 1 / `ROUTES_PER_DAY` of the day's
    flights. Each summary therefore has fewer than `ROUTES_PER_DAY` entries, and over any period a
    route is undercounted by at most that fraction of all flights.
    """
    table = route_table(flights.sparkSession, root)
    flights, days = table.scope(flights, "departure_time", days)
    day = utc_date("departure_time").alias("observation_dt")
    route_counts = count_by(flights.dropna(subset=list(_ROUTE)), [day, *_ROUTE])
    daily_totals = route_counts.groupBy("observation_dt").agg(
        F.sum("cnt").alias("flight_count")
    )
    is_frequent = F.col("cnt") * ROUTES_PER_DAY > F.col("flight_count")
    frequent_route = F.when(is_frequent, F.struct(*_ROUTE, "cnt"))
    summaries = (
        # The totals are safe to broadcast: one row per calendar day.
        equi_join(
            route_counts,
            F.broadcast(daily_totals),
            ["observation_dt"],
            match_nulls=True,
        )
        .groupBy("observation_dt", "flight_count")
        .agg(F.collect_list(frequent_route).alias("routes"))
    )
    table.replace(summaries, days)
    return table


def busy_routes(summaries: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return routes whose summarized flight count is at least ``min_share`` of all flights."""
    total_count = summaries.agg(F.sum("flight_count")).scalar()
    return (
        summaries.select(F.inline("routes"))
        .groupBy(*_ROUTE)
        .agg(F.sum("cnt").alias("flight_estimate"))
        .withColumn("total_count", total_count)
        .where(F.col("flight_estimate") >= min_share * F.col("total_count"))
    )


def delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delays per month and airport, with at most 0.1% rank error."""
    quantiles = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy=1_000)
    return (
        filter_departures(flights)
        .where(F.isnotnull("delay_minutes"))
        .groupBy(F.trunc("observation_dt", "month").alias("month"), "departure_airport")
        .agg(F.count("*").alias("delay_count"), quantiles.alias("quantiles"))
        .select(
            month_key("month").alias("month_key"),
            "departure_airport",
            "delay_count",
            *(
                F.get("quantiles", i).alias(name)
                for i, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
