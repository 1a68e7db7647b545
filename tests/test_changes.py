"""Tests for late-arriving updates: merges, count restatement and point-in-time queries."""

from datetime import date

import pytest

from flightloom.plans.flights.history import status_periods, count_statuses_as_of
from flightloom.plans.flights.store import FlightStore
from flightloom.plans.mart.restatement import restate_counts, store_counts
from tests.helpers import (
    FLIGHT_SCHEMA,
    UPDATE_SCHEMA,
    assert_rows_equal,
    at,
    find_changed_dirs,
    create_df,
    get_file_mtimes,
)

DAY_1, DAY_2, DAY_3, DAY_4 = (at(f"2024-01-0{day} 12:00") for day in (1, 2, 3, 4))

FLIGHTS = [
    (1, DAY_1, "AAA", "scheduled", None, "F1"),
    (1, DAY_1, "AAA", "delayed", 20, "F1"),
    (2, DAY_2, "BBB", "arrived", 0, "F2"),
    (3, DAY_3, "CCC", "arrived", 0, "F3"),
    (4, None, "DDD", None, None, "F4"),
]
RESCHEDULE_UPDATE = (11, 1, DAY_2, False, DAY_4, "AAA", "departed", None)
SUPERSEDED_UPDATE = (10, 1, DAY_2, True, None, None, None, None)
DELETE = (12, 2, DAY_2, True, None, None, None, None)
INSERT = (13, 5, DAY_2, False, DAY_4, "EEE", "scheduled", 5)
DELETE_UNKNOWN = (14, 6, DAY_2, True, None, None, None, None)
UPDATES = [RESCHEDULE_UPDATE, SUPERSEDED_UPDATE, DELETE, INSERT, INSERT, DELETE_UNKNOWN]
EXPECTED_MERGED_ROWS = [
    *[(1, DAY_4, "AAA", "departed", None, "F1")] * 2,
    *FLIGHTS[3:],
    (5, DAY_4, "EEE", "scheduled", 5, None),
]


@pytest.fixture
def flights(spark):
    schema = (
        f"flight_id bigint, {FLIGHT_SCHEMA}, delay_minutes int, flight_number string"
    )
    return create_df(spark, schema, FLIGHTS)


@pytest.fixture
def updates(spark):
    return lambda *rows: create_df(spark, UPDATE_SCHEMA, rows)


@pytest.fixture
def store(spark, flights, tmp_path):
    flight_store = FlightStore(spark, str(tmp_path))
    flight_store.load(flights)
    return flight_store


def test_merge_upserts_and_deletes_idempotently(store, flights, updates, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "flights")
    store.merge(updates(*UPDATES))
    assert_rows_equal(store.read().select(flights.columns), EXPECTED_MERGED_ROWS)
    changed_partitions = {f"departure_dt=2024-01-0{day}" for day in (1, 2, 4)}
    assert find_changed_dirs(mtimes_before, tmp_path / "flights") == changed_partitions

    mtimes_after = get_file_mtimes(tmp_path)
    assert store.merge(updates(*UPDATES)) == []
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_only_newer_update_restores_deleted_flight(store, flights, updates):
    store.merge(updates(DELETE))
    store.merge(updates((20, 2, DAY_1, False, DAY_2, "BBB", "older", None)))
    assert store.read().where("flight_id = 2").isEmpty()
    store.merge(updates((21, 2, DAY_3, False, DAY_3, "BBB", "newer", None)))
    restored_df = store.read().where("flight_id = 2").select(flights.columns)
    assert_rows_equal(restored_df, [(2, DAY_3, "BBB", "newer", None, "F2")])


def test_interrupted_merge_can_be_retried(store, flights, updates, crash):
    with crash(), pytest.raises(InterruptedError):
        store.merge(updates(*UPDATES))
    store.merge(updates(*UPDATES))
    assert_rows_equal(store.read().select(flights.columns), EXPECTED_MERGED_ROWS)


def test_restatement_reports_and_rewrites_only_changed_counts(
    flights, updates, tmp_path
):
    table = store_counts(flights, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    delay_only_update = (30, 3, DAY_3, False, DAY_3, "CCC", "arrived", 99)
    changes_df = restate_counts(
        flights, updates(*UPDATES, delay_only_update), table.root
    )
    assert_rows_equal(
        changes_df,
        [
            (date(2024, 1, 1), "AAA", "scheduled", 1, 0),
            (date(2024, 1, 1), "AAA", "delayed", 1, 0),
            (date(2024, 1, 2), "BBB", "arrived", 1, 0),
            (date(2024, 1, 4), "AAA", "departed", 0, 2),
            (date(2024, 1, 4), "EEE", "scheduled", 0, 1),
        ],
    )
    stored_df = table.read().select("departure_airport", "cnt")
    assert_rows_equal(stored_df, [("AAA", 2), ("CCC", 1), ("EEE", 1)])
    assert find_changed_dirs(mtimes_before, tmp_path) == {
        f"observation_dt=2024-01-0{n}" for n in (1, 2, 4)
    }

    mtimes_after = get_file_mtimes(tmp_path)
    assert restate_counts(flights, updates(*UPDATES), table.root).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_counts_statuses_as_of_timestamp(updates):
    changes = [
        (1, DAY_1, False, "scheduled"),
        (2, DAY_2, False, "delayed"),
        (3, DAY_3, True, None),
    ]
    rows = [
        (n, 1, ts, deleted, None, None, status, None)
        for n, ts, deleted, status in changes
    ]
    periods_df = status_periods(updates(*rows))
    assert_rows_equal(count_statuses_as_of(periods_df, DAY_2), [("delayed", 1)])
    assert_rows_equal(count_statuses_as_of(periods_df, DAY_3), [])
