"""Daily status counts and the mart that enriches them with airport attributes.

Flights are aggregated before the join to the airport dimension, so the only significant shuffle
contains partial counts and hub airports do not cause data skew.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame

from flightloom.functions.times import load_timestamp, utc_date
from flightloom.operators.joins import equi_join
from flightloom.operators.relational import (
    ascending_nulls_last,
    count_by,
    filter_interval,
    sort_by,
    top_n_per_group,
)
from flightloom.plans.directory import MART_ATTRIBUTES

COUNT_KEYS = ("observation_dt", "departure_airport", "status")
COUNT_SCHEMA = (
    "observation_dt date, departure_airport string, status string, cnt bigint"
)

MART_ORDER = ("departure_airport", "status")
MART_COLUMNS = (
    "observation_dt",
    "departure_airport",
    *MART_ATTRIBUTES,
    "status",
    "cnt",
)
MART_SCHEMA = (
    "observation_dt date, departure_airport string, type string, name string, iso_region string, "
    "status string, cnt bigint, loaded_dttm timestamp_ntz"
)


def filter_departures(
    flights: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Filter to departures in ``[start, end)`` and add their UTC date as ``observation_dt``."""
    departures = filter_interval(flights, "departure_time", start, end)
    return departures.withColumn("observation_dt", utc_date("departure_time"))


def count_statuses(
    flights: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Return unsorted flight counts (``cnt``) by UTC day, airport and status, duplicates included."""
    return count_by(filter_departures(flights, start, end), COUNT_KEYS)


def join_airports(
    counts: DataFrame, airports: DataFrame, match_nulls: bool = True
) -> DataFrame:
    """Join counts to airports by code, returning `MART_COLUMNS` followed by any extra columns.

    Unmatched counts are dropped and duplicate codes fan out, so ``cnt`` may not sum to the number
    of flights. With ``match_nulls``, the join is null-safe: counts with a null airport match every
    airport with a null code. Spark broadcasts the airport dimension if it is small enough.
    """
    airport_dim = airports.select(
        airports.iata_code.alias("departure_airport"), *MART_ATTRIBUTES
    )
    extra_columns = [name for name in counts.columns if name not in MART_COLUMNS]
    joined = equi_join(
        counts, airport_dim, ["departure_airport"], match_nulls=match_nulls
    )
    return joined.select(*MART_COLUMNS, *extra_columns)


def build_mart_rows(
    counts: DataFrame,
    airports: DataFrame,
    loaded_at: datetime | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Build unsorted mart rows by adding a load timestamp and airport attributes to ``counts``."""
    with_load_time = counts.withColumn("loaded_dttm", load_timestamp(loaded_at))
    return join_airports(with_load_time, airports, match_nulls)


def status_counts(
    flights: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Return the counts for a run interval, sorted by airport, status and day.

    The load timestamp is ``loaded_at``, which defaults to the current time.
    """
    with_load_time = count_statuses(flights, start, end).withColumn(
        "loaded_dttm", load_timestamp(loaded_at)
    )
    return sort_by(with_load_time, [*MART_ORDER, "observation_dt"])


def status_mart(
    flights: DataFrame,
    airports: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    loaded_at: datetime | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Return `status_counts` enriched with airport type, name and region; see `join_airports`."""
    mart_rows = build_mart_rows(
        count_statuses(flights, start, end), airports, loaded_at, match_nulls
    )
    return sort_by(mart_rows, [*MART_ORDER, "observation_dt"])


def first_counts_per_day(flights: DataFrame, n: int = 10) -> DataFrame:
    """Preview each daily run by returning its first ``n`` counts, ordered by airport and status."""
    order_by = ascending_nulls_last(MART_ORDER)
    preview = top_n_per_group(
        count_statuses(flights), ["observation_dt"], order_by, n, "row_no"
    )
    return preview.select("observation_dt", "row_no", *MART_ORDER, "cnt")
