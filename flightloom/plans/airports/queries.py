"""Airport reports over a directory of tables. Summaries are written to a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightloom.plans.airports import forecast, network, peers, summaries, traffic
from flightloom.sources.tables import load_table
from flightloom.storage import create_scratch_dir

# Default report date range (inclusive).
FIRST_DAY = date(2025, 11, 1)
LAST_DAY = date(2026, 1, 31)


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flights")


def airport_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per airport and day, with a column per status."""
    return traffic.status_shares(_flights(spark, data_dir))


def airport_rolling_week(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return a dense daily series per airport with rolling seven-day metrics."""
    return traffic.rolling_week(_flights(spark, data_dir), first_day, last_day)


def airport_volume_outliers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Find days on which an airport's flight count is an outlier for that weekday."""
    return traffic.find_volume_outliers(_flights(spark, data_dir), first_day, last_day)


def airport_disruption_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive heavily disrupted days."""
    return traffic.find_disruption_streaks(_flights(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window per airport and day."""
    return traffic.find_peak_hours(_flights(spark, data_dir))


def airport_route_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank over the route network."""
    return network.compute_pagerank(_flights(spark, data_dir))


def route_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route network's connected components and each airport's hop count from its hub."""
    return network.find_connected_components(_flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest hub, per departure day."""
    return network.earliest_from_hub(_flights(spark, data_dir))


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily aircraft sketches, and estimate each airport's distinct aircraft from them."""
    root = create_scratch_dir(spark, "aircraft")
    table = summaries.summarize_aircraft(_flights(spark, data_dir), root)
    return summaries.aircraft_by_period(table.read())


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route summaries, and find the busiest routes from them."""
    table = summaries.summarize_routes(
        _flights(spark, data_dir), create_scratch_dir(spark, "routes")
    )
    return summaries.busy_routes(table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delays per airport and month."""
    return summaries.delay_quantiles(_flights(spark, data_dir))


def airport_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 18)
) -> DataFrame:
    """Backtest a two-week flight volume forecast starting at ``first_day`` against actuals."""
    return forecast.backtest_volume(_flights(spark, data_dir), first_day)


def airport_profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four groups by disruption profile."""
    return peers.cluster_airports(_flights(spark, data_dir))
