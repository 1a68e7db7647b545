"""Traffic time series per airport.

Flights are aggregated to one row per airport and day before any window function runs. Each
airport's window partition then has one row per calendar day, so large hubs cause no skew.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.flights import STATUSES, count_status, is_disrupted
from flightloom.functions.times import ONE_HOUR, to_microseconds, time_bucket, utc_date
from flightloom.operators.relational import count_by
from flightloom.plans.mart.status import filter_departures

AIRPORT_DAY = ("departure_airport", "observation_dt")

_METRICS = ("flight_count", "disrupted_count")


def daily_traffic(flights: DataFrame) -> DataFrame:
    """Count total and disrupted flights per non-null airport and UTC day with departures."""
    return (
        filter_departures(flights)
        .where(F.isnotnull("departure_airport"))
        .groupBy(*AIRPORT_DAY)
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_disrupted()).alias("disrupted_count"),
        )
    )


def densify_daily_traffic(
    flights: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return `daily_traffic` for every airport and day in the date range, zero-filling gaps."""
    day = F.col("observation_dt")
    start = F.lit(first_day)
    end = F.lit(last_day)
    in_range = day.between(start, end)
    # Clamp out-of-range dates and exclude their counts, so that their airports are still included.
    observed = (
        daily_traffic(flights)
        .groupBy(
            "departure_airport", F.least(F.greatest(day, start), end).alias("known_dt")
        )
        .agg(*(F.sum(F.when(in_range, F.col(name))).alias(name) for name in _METRICS))
    )
    # Each row generates the missing dates before it; the last row also covers the remaining range.
    window = Window.partitionBy("departure_airport").orderBy("known_dt")
    fill_start = F.coalesce(F.date_add(F.lag("known_dt").over(window), 1), start)
    fill_end = F.nvl2(F.lead("known_dt").over(window), F.col("known_dt"), end)
    is_observed = day == F.col("known_dt")
    metrics = [
        F.zeroifnull(F.when(is_observed, F.col(name))).alias(name) for name in _METRICS
    ]
    return (
        observed.withColumn("days", F.sequence(fill_start, fill_end))
        .withColumn("observation_dt", F.explode("days"))
        .select(*AIRPORT_DAY, *metrics)
    )


def status_shares(flights: DataFrame) -> DataFrame:
    """Return one row per day and airport, with a count per status and the disrupted share."""
    is_other_status = ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    return (
        filter_departures(flights)
        .groupBy("observation_dt", "departure_airport")
        .agg(
            F.count("*").alias("flight_count"),
            *map(count_status, STATUSES),
            F.count_if(is_other_status).alias("other_count"),
            (F.count_if(is_disrupted()) / F.count("*")).alias("disrupted_share"),
        )
    )


def rolling_week(flights: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute rolling seven-day volume, disrupted share and week-over-week change per airport."""
    series = densify_daily_traffic(flights, first_day - timedelta(days=13), last_day)
    window = Window.partitionBy("departure_airport").orderBy("observation_dt")
    current_week = window.rowsBetween(-6, 0)
    previous_week = window.rowsBetween(-13, -7)
    week_count = F.sum("flight_count").over(current_week)
    disrupted_count = F.sum("disrupted_count").over(current_week)
    return series.select(
        *AIRPORT_DAY,
        "flight_count",
        week_count.alias("week_count"),
        F.try_divide(disrupted_count, week_count).alias("week_disrupted_share"),
        (week_count - F.sum("flight_count").over(previous_week)).alias("week_change"),
    ).where(F.col("observation_dt") >= first_day)


def find_volume_outliers(
    flights: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find days whose flight count is an outlier against the airport's median for that weekday.

    An outlier deviates by more than three times the median absolute deviation (floored at 1). It
    often indicates a missing or duplicated load.
    """
    weekday_window = Window.partitionBy(
        "departure_airport", F.dayofweek("observation_dt")
    )
    abs_deviation = F.abs(F.col("flight_count") - F.col("usual_count"))
    return (
        densify_daily_traffic(flights, first_day, last_day)
        .select(*AIRPORT_DAY, "flight_count")
        .withColumn("usual_count", F.median("flight_count").over(weekday_window))
        .withColumn("spread", F.median(abs_deviation).over(weekday_window))
        .where(abs_deviation > 3 * F.greatest("spread", F.lit(1.0)))
    )


def find_disruption_streaks(flights: DataFrame) -> DataFrame:
    """Find streaks of two or more days with at least a third of an airport's flights disrupted."""
    disrupted = daily_traffic(flights).where(
        3 * F.col("disrupted_count") >= F.col("flight_count")
    )
    row_num = F.row_number().over(
        Window.partitionBy("departure_airport").orderBy("observation_dt")
    )
    return (
        # Gaps and islands: date minus row number is constant across consecutive days.
        disrupted.withColumn("spell", F.date_sub("observation_dt", row_num))
        .groupBy("departure_airport", "spell")
        .agg(
            F.min("observation_dt").alias("first_dt"),
            F.max("observation_dt").alias("last_dt"),
            F.count("*").cast("int").alias("day_count"),
            *(F.sum(name).alias(name) for name in _METRICS),
        )
        .where(F.col("day_count") >= 2)
        .drop("spell")
    )


def find_peak_hours(flights: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window starting at a departure, per airport and day.

    A window spans at most two hourly buckets. Departures are counted once per timestamp and
    replicated to the previous bucket, so no task needs more than two hours of one airport's data.
    """
    keys = ["departure_airport", "departure_time"]
    departure_counts = count_by(flights.dropna(subset=keys), keys).withColumns(
        {
            "own_hour": time_bucket("departure_time", ONE_HOUR),
            "at": F.unix_micros("departure_time"),
        }
    )
    hour_bucket = F.col("own_hour")
    window = Window.partitionBy("departure_airport", "hour").orderBy("at")

    def count_departures_before(offset: timedelta) -> Column:
        """Return a running total. A sliding frame would be re-aggregated for every row."""
        frame = window.rangeBetween(
            Window.unboundedPreceding, to_microseconds(offset) - 1
        )
        return F.zeroifnull(F.sum("cnt").over(frame))

    window_counts = (
        departure_counts.withColumn(
            "hour", F.explode(F.array(hour_bucket, hour_bucket - 1))
        )
        .withColumn(
            "inside",
            count_departures_before(ONE_HOUR) - count_departures_before(timedelta(0)),
        )
        .where(F.col("hour") == hour_bucket)
    )
    day = utc_date("departure_time").alias("observation_dt")
    return window_counts.groupBy("departure_airport", day).agg(
        F.min_by("departure_time", F.struct(-F.col("inside"), "at")).alias(
            "peak_start"
        ),
        F.max("inside").alias("peak_count"),
        F.sum("cnt").alias("flight_count"),
    )
