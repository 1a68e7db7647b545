"""Tests for the status mart's rows, ordering and physical plan on a small dataset."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from flightloom.plans.mart import status
from flightloom.sources.tables import load_tables
from tests.helpers import (
    AIRPORT_SCHEMA,
    FLIGHT_SCHEMA,
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    to_normalized_tuples,
)

SUNDAY, MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (14, 15, 16, 17))
LOAD_TIMESTAMP = datetime(2024, 1, 16, 0, 5)
MONDAY_PARTITION_PATH = "month_key=202401/day_key=20240115"

FLIGHTS = [
    (at("2024-01-14 23:59:59.999999"), "AAA", "departed"),
    (at("2024-01-15 00:00:00"), "AAA", "departed"),
    (at("2024-01-15 23:59:59.999999"), "AAA", "departed"),
    (at("2024-01-16 00:00:00"), "AAA", "departed"),
    (at("2024-01-14 20:00:00-05:00"), "AAA", "delayed"),
    (at("2024-01-15 20:00:00-05:00"), "AAA", "delayed"),
    (at("2024-01-15 09:00:00"), "AAA", None),
    (at("2024-01-15 10:00:00"), "BBB", "cancelled"),
    (at("2024-01-15 11:00:00"), "CCC", "departed"),
    (at("2024-01-15 11:30:00"), "aaa", "departed"),
    (at("2024-01-15 12:00:00"), None, "departed"),
    (None, "AAA", "departed"),
]
AIRPORTS = [
    ("large", "Alpha", "R-1", "AAA"),
    ("medium", "Beta", "R-2", "BBB"),
    ("closed", "Beta Old", "R-2", "BBB"),
    ("small", "Delta", "R-3", "DDD"),
    ("heliport", "Pad One", "R-4", None),
    ("heliport", "Pad Two", "R-4", None),
]
MONDAY_MART = [
    (MONDAY, "AAA", "large", "Alpha", "R-1", "delayed", 1, LOAD_TIMESTAMP),
    (MONDAY, "AAA", "large", "Alpha", "R-1", "departed", 2, LOAD_TIMESTAMP),
    (MONDAY, "AAA", "large", "Alpha", "R-1", None, 1, LOAD_TIMESTAMP),
    (MONDAY, "BBB", "medium", "Beta", "R-2", "cancelled", 1, LOAD_TIMESTAMP),
    (MONDAY, "BBB", "closed", "Beta Old", "R-2", "cancelled", 1, LOAD_TIMESTAMP),
    (MONDAY, None, "heliport", "Pad One", "R-4", "departed", 1, LOAD_TIMESTAMP),
    (MONDAY, None, "heliport", "Pad Two", "R-4", "departed", 1, LOAD_TIMESTAMP),
]


@pytest.fixture
def flights(spark):
    return create_df(spark, FLIGHT_SCHEMA, FLIGHTS)


@pytest.fixture
def airports(spark):
    return create_df(spark, AIRPORT_SCHEMA, AIRPORTS)


def get_sort_keys(rows):
    return [(row[1], row[5]) for row in rows]


@pytest.mark.usefixtures("new_york", "any_size")
def test_builds_mart_for_single_day(flights, airports):
    mart_df = status.status_mart(flights, airports, MONDAY, TUESDAY, LOAD_TIMESTAMP)
    assert ", ".join(map(" ".join, mart_df.dtypes)) == status.MART_SCHEMA
    assert_rows_equal(mart_df, MONDAY_MART)
    assert get_sort_keys(to_normalized_tuples(mart_df)) == get_sort_keys(MONDAY_MART)


def test_null_safe_join_can_be_disabled(flights, airports):
    mart_df = status.status_mart(
        flights, airports, MONDAY, TUESDAY, LOAD_TIMESTAMP, match_nulls=False
    )
    assert_rows_equal(mart_df, MONDAY_MART[:5])


def test_counts_are_ordered_by_airport_and_status_with_nulls_last(flights):
    counts_df = status.status_counts(flights, MONDAY, TUESDAY).select(
        *status.MART_ORDER
    )
    leading_keys = [
        ("AAA", "delayed"),
        ("AAA", "departed"),
        ("AAA", None),
        ("BBB", "cancelled"),
    ]
    assert to_normalized_tuples(counts_df) == leading_keys + [
        (code, "departed") for code in ("CCC", "aaa", None)
    ]


def test_plan_pushes_down_filters_and_aggregates_before_join(spark, data_root, capsys):
    tables = load_tables(spark, str(data_root / "sf0.001"), "flights", "airports")
    plan = get_physical_plan(status.status_mart(*tables, MONDAY, TUESDAY), capsys)
    assert (
        "GreaterThanOrEqual(departure_time" in plan
        and "LessThan(departure_time" in plan
    )
    assert (
        "struct<departure_time:timestamp,departure_airport:string,status:string>"
        in plan
    )
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")
