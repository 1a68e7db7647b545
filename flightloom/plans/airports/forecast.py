"""Daily flight volume forecasts per airport.

The baseline is the airport's share of total traffic multiplied by the network's average volume
for that weekday. It is adjusted by a per-airport weekday seasonality factor, which is shrunk
towards 1 when data is sparse. All history is exponentially weighted to favour recent days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.plans.airports.traffic import AIRPORT_DAY, daily_traffic
from flightloom.storage import materialize

HALF_LIFE_DAYS = 42

# Smoothing prior: at this many weighted flights on a weekday, airport seasonality gets 50% weight.
_WEEKDAY_PRIOR_FLIGHTS = 200.0


def _weekday_volumes(history: DataFrame) -> DataFrame:
    """Return network-wide weighted day and flight counts per weekday (at most seven rows)."""
    by_day = history.groupBy("observation_dt", "weekday", "weight")
    daily_totals = by_day.agg(F.sum("flights").alias("flights"))
    return daily_totals.groupBy("weekday").agg(
        F.sum("weight").alias("network_days"), F.sum("flights").alias("network_flights")
    )


def forecast_volume(
    traffic: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Compute daily ``forecast_count`` per airport using `daily_traffic` before ``first_day``."""
    day = F.col("observation_dt")
    weight = F.pow(0.5, F.datediff(F.lit(first_day), day) / HALF_LIFE_DAYS)
    history = traffic.where(day < first_day).withColumns(
        {
            "weekday": F.weekday(day),
            "weight": weight,
            "flights": weight * F.col("flight_count"),
        }
    )
    weekday_sums = [
        F.sum(F.when(F.col("weekday") == n, F.col("flights"))) for n in range(7)
    ]
    airport_totals = history.groupBy("departure_airport").agg(
        F.sum("flights").alias("flights"), F.array(*weekday_sums).alias("by_weekday")
    )
    horizon = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1))
    )
    share = F.try_divide("flights", history.agg(F.sum("flights")).scalar())
    expected = F.col("share") * F.col("network_flights")
    observed = F.zeroifnull(F.get("by_weekday", "weekday"))
    seasonality = (observed + _WEEKDAY_PRIOR_FLIGHTS) / (
        expected + _WEEKDAY_PRIOR_FLIGHTS
    )
    forecast = F.zeroifnull(F.try_divide(expected * seasonality, "network_days"))
    return (
        airport_totals.withColumn("share", share)
        .withColumn("observation_dt", F.explode(horizon))
        .withColumn("weekday", F.weekday(day))
        .join(F.broadcast(_weekday_volumes(history)), "weekday", "left")
        .select(*AIRPORT_DAY, F.round(forecast, 6).alias("forecast_count"))
    )


def backtest_volume(
    flights: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Compare the forecast with actuals and with the same weekday of the last training week."""
    traffic = materialize(daily_traffic(flights).select(*AIRPORT_DAY, "flight_count"))
    days_ahead = F.datediff("observation_dt", F.lit(first_day))
    last_week_dt = F.date_add(F.lit(first_day - timedelta(weeks=1)), days_ahead % 7)
    actual = traffic.toDF(*AIRPORT_DAY, "actual_count")
    last_week = traffic.toDF("departure_airport", "last_week_dt", "last_week_count")
    return (
        forecast_volume(traffic, first_day, horizon_days)
        .withColumn("last_week_dt", last_week_dt)
        .join(actual, list(AIRPORT_DAY), "left")
        .join(last_week, ["departure_airport", "last_week_dt"], "left")
        .select(*AIRPORT_DAY, "forecast_count", "actual_count", "last_week_count")
        .fillna(0)
    )
