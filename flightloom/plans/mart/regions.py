"""Monthly metrics by region, computed from flights pre-aggregated by airport and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.flights import count_status
from flightloom.functions.times import month_key
from flightloom.operators.relational import top_n_per_group
from flightloom.plans.directory import primary_airports
from flightloom.plans.mart.status import filter_departures

_METRICS = ("flight_count", "delayed_count", "cancelled_count")


def _aggregate_airport_months(flights: DataFrame) -> DataFrame:
    return (
        filter_departures(flights)
        .groupBy(F.trunc("observation_dt", "month").alias("month"), "departure_airport")
        .agg(
            F.count("*").alias("flight_count"),
            count_status("delayed"),
            count_status("cancelled"),
        )
        .select(month_key("month").alias("month_key"), "departure_airport", *_METRICS)
    )


def region_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up flights by month, region and airport type. ``grain`` labels the aggregation level."""
    airport_dim = primary_airports(airports, "iso_region", "type")
    grain = F.get(
        F.lit(["type", "region", "month", "total"]), F.bit_count(F.grouping_id())
    )
    group_keys = ["month_key", "iso_region", "type"]
    return (
        _aggregate_airport_months(flights)
        .join(airport_dim, "departure_airport", "left")
        .rollup(*group_keys)
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in _METRICS),
            F.count_distinct("departure_airport").alias("airport_count"),
        )
        .select("grain", *group_keys, *_METRICS, "airport_count")
    )


def most_disrupted_airports(
    flights: DataFrame, airports: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` airports by delayed or cancelled flights per region and month."""
    group_keys = ["month_key", "iso_region"]
    disrupted_count = F.col("disrupted_count")
    shares = (
        _aggregate_airport_months(flights)
        .withColumn(
            "disrupted_count", F.col("delayed_count") + F.col("cancelled_count")
        )
        .where(disrupted_count > 0)
        .join(primary_airports(airports, "name", "iso_region"), "departure_airport")
        .withColumn(
            "region_share",
            disrupted_count
            / F.sum(disrupted_count).over(Window.partitionBy(*group_keys)),
        )
    )
    order_by = [disrupted_count.desc(), F.col("departure_airport")]
    return top_n_per_group(shares, group_keys, order_by, n, "rank_no").select(
        *group_keys,
        "rank_no",
        "departure_airport",
        "name",
        "disrupted_count",
        "region_share",
    )
