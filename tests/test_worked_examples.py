"""Test reports against small synthetic datasets with manually computed expected results."""

from datetime import date, datetime

import pytest

from flightloom.plans.airports.network import earliest_from_hub
from flightloom.plans.airports.traffic import find_peak_hours
from flightloom.plans.feed.arrivals import compute_landing_lag, audit_polls
from flightloom.plans.feed.quality import validate_objects
from flightloom.plans.feed.reports import quarantine_table
from flightloom.plans.flights.delays import find_knock_on_chains
from flightloom.plans.flights.history import count_day_end_statuses
from flightloom.plans.mart.late_rows import reconstruct_published_mart
from flightloom.sources import records
from flightloom.sources.feed import data_files
from tests.helpers import (
    AIRPORT_SCHEMA,
    FLIGHT_SCHEMA,
    assert_rows_equal,
    at,
    create_df,
)

pytestmark = pytest.mark.usefixtures("new_york")

OBJECT_SCHEMA = "file_key string, modified_at timestamp, body string"
JOB_RUN_SCHEMA = (
    "job_name string, interval_start timestamp, interval_end timestamp, started_at timestamp, "
    "outcome string"
)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def on(text: str) -> datetime:
    """Parse a day and time, such as ``15 10:30``, into a January 2024 timestamp."""
    return at(f"2024-01-{text}")


def test_day_end_counts_carry_forward_on_days_without_changes(spark):
    changes = [
        (1, "15 10:00", False, "boarding"),
        (2, "15 23:59:59.999999", False, "boarding"),
        (1, "17 00:00", False, "departed"),
        (2, "17 12:00", True, None),
        (1, "19 08:00", False, "departed"),
    ]
    schema = (
        "update_id bigint, flight_id bigint, changed_at timestamp, is_deleted boolean"
    )
    rows = [
        (i, flight_id, on(time), *rest)
        for i, (flight_id, time, *rest) in enumerate(changes)
    ]
    assert_rows_equal(
        count_day_end_statuses(create_df(spark, f"{schema}, status string", rows)),
        [
            (day(15), "boarding", 2, 0, 2),
            (day(16), "boarding", 0, 0, 2),
            (day(17), "boarding", 0, 2, 0),
            (day(17), "departed", 1, 0, 1),
            (day(18), "departed", 0, 0, 1),
            (day(19), "departed", 0, 0, 1),
        ],
    )


def test_polls_select_max_key_among_landed_files(spark):
    landing_times = {"b": "15 10:00", "a": "15 10:05", "c": "15 10:30", "d": "16 00:10"}
    objects_df = create_df(
        spark,
        OBJECT_SCHEMA,
        [(f"{day(15)}/{n}", on(t), "x") for n, t in landing_times.items()],
    )
    polls = [("15 10:10", "success"), ("15 10:10", "success"), ("15 10:20", "failed")]
    polls += [("15 10:30", "success"), ("16 00:05", "success")]
    runs = [
        ("feed_copy", on("15 09:00"), on("15 09:15"), on(t), outcome)
        for t, outcome in polls
    ]
    runs.append(
        ("feed_copy", on("16 00:00"), on("16 00:15"), on("16 00:20"), "success")
    )
    assert_rows_equal(
        audit_polls(
            data_files(objects_df), create_df(spark, JOB_RUN_SCHEMA, runs)
        ).drop("ds"),
        [
            (f"{day(15)}/a", 4, 0, None, "superseded"),
            (f"{day(15)}/b", 4, 2, on("15 10:10"), "picked"),
            (f"{day(15)}/c", 2, 2, on("15 10:30"), "picked"),
            (f"{day(15)}/d", 0, 0, None, "unseen"),
        ],
    )


def test_landing_lag_ignores_records_without_valid_reported_at(spark):
    csv_body = "reported_at\n2024-01-15 09:59:50\n2024-01-15T12:59:00+03:00\nsoon\nNA"
    objects = [
        (f"{day(15)}/a", on("15 10:00"), csv_body),
        (
            f"{day(15)}/b",
            on("16 00:00"),
            "reported_at\n2024-01-15 23:00:00\n2024-01-15 23:59:40",
        ),
        (f"{day(16)}/a", on("16 10:00"), "gate\n1"),
    ]
    parsed_df = records.parse_files(
        data_files(create_df(spark, OBJECT_SCHEMA, objects))
    )
    assert_rows_equal(compute_landing_lag(parsed_df), [(day(15), 4, 40.0, 3600.0)])


def test_itineraries_require_30_minute_connections_and_end_within_two_days(spark):
    legs = [
        ("HUB", "15 08:00", "AAA", "15 09:00", None),
        ("HUB", "15 06:00", "AAA", "15 07:00", "cancelled"),
        ("HUB", "15 08:00", "BBB", "15 20:00", "delayed"),
        ("HUB", "15 23:00", "BBB", "16 01:00", None),
        ("HUB", "16 08:00", "BBB", "16 09:00", None),
        ("AAA", "15 09:30", "BBB", "15 10:30", None),
        ("AAA", "15 09:29", "CCC", "15 10:00", None),
        ("BBB", "16 22:00", "DDD", "17 00:00", None),
        ("BBB", "15 11:00", "HUB", "15 12:00", None),
    ]
    schema = (
        "departure_airport string, departure_time timestamp, arrival_airport string, "
        "arrival_time timestamp, status string"
    )
    flights_df = create_df(
        spark,
        schema,
        [(src, on(dep), dst, on(arr), status) for src, dep, dst, arr, status in legs],
    )
    assert_rows_equal(
        earliest_from_hub(flights_df),
        [
            (day(15), "AAA", on("15 09:00")),
            (day(15), "BBB", on("15 10:30")),
            (day(16), "BBB", on("16 09:00")),
            (day(16), "DDD", on("17 00:00")),
        ],
    )


def test_delay_chain_ends_at_on_time_leg_or_long_gap(spark):
    legs = [
        (1, "15 00:00", 20),
        (2, "15 06:00", 0),
        (2, "15 06:00", 15),
        (3, "15 12:00:01", 30),
    ]
    legs += [
        (4, "15 13:00", 14),
        (5, "15 14:00", 40),
        (6, "15 14:00", 50),
        (7, "15 15:00", None),
    ]
    schema = "tail_number string, departure_time timestamp, flight_id bigint, delay_minutes int"
    flights_df = create_df(
        spark,
        schema,
        [("T1", on(time), flight_id, delay) for flight_id, time, delay in legs],
    )
    assert_rows_equal(
        find_knock_on_chains(flights_df).drop("tail_number", "departure_time"),
        [(1, 1, 0, 20), (2, 1, 1, 35), (3, 3, 0, 30), (5, 5, 0, 40), (6, 5, 1, 90)],
    )


def test_peak_hour_window_is_half_open_and_can_span_midnight(spark):
    times = ["15 10:00", "15 10:30", "15 11:00", "15 23:30", "16 00:10", "16 00:10"]
    times += ["16 05:00", "16 05:59:59.999999"]
    flights_df = create_df(
        spark, FLIGHT_SCHEMA, [(on(time), "AAA", None) for time in times]
    )
    expected = [
        ("AAA", day(15), on("15 23:30"), 3, 4),
        ("AAA", day(16), on("16 00:10"), 2, 4),
    ]
    assert_rows_equal(find_peak_hours(flights_df), expected)


def test_published_mart_reflects_data_as_of_latest_successful_full_day_run(spark):
    recorded_times = [None, on("16 01:00"), on("17 01:00"), on("17 01:00:01")]
    rows = [(on("15 12:00"), "AAA", "x", time) for time in recorded_times]
    rows.append((on("16 12:00"), "AAA", "x", None))
    attempts = [
        ("15 00:00", "16 00:00", "16 01:00", "success"),
        ("14 00:00", "16 18:00", "17 01:00", "success"),
        ("15 00:00", "17 00:00", "18 01:00", "failed"),
        ("15 06:00", "16 00:00", "19 01:00", "success"),
    ]
    runs = [("status_mart", *map(on, times), outcome) for *times, outcome in attempts]
    mart_df = reconstruct_published_mart(
        create_df(spark, f"{FLIGHT_SCHEMA}, recorded_at timestamp", rows),
        create_df(spark, AIRPORT_SCHEMA, [("large", "Alpha", "R-1", "AAA")]),
        create_df(spark, JOB_RUN_SCHEMA, runs),
    )
    assert_rows_equal(
        mart_df,
        [(day(15), "AAA", "large", "Alpha", "R-1", "x", 3, datetime(2024, 1, 17, 1))],
    )


def test_validation_quarantines_malformed_files_until_fixed(spark, tmp_path):
    errors_by_body = {
        "a\n1,2": records.LONG_RECORD,
        'a\n"1': records.BAD_QUOTES,
        "\n": records.NO_HEADER,
    }
    objects = [(f"{day(15)}/{i}", None, body) for i, body in enumerate(errors_by_body)]
    objects += [(key, None, '"') for key in ("stray.csv", f"{day(15)}/_hidden")]
    quarantine = quarantine_table(spark, str(tmp_path))
    validate_objects(create_df(spark, OBJECT_SCHEMA, objects), quarantine.root)
    expected = [
        (day(15), f"{day(15)}/{i}", reason)
        for i, reason in enumerate(errors_by_body.values())
    ]
    assert_rows_equal(quarantine.read(), expected)
    validate_objects(
        create_df(spark, OBJECT_SCHEMA, [(f"{day(15)}/0", None, "a\n1")]),
        quarantine.root,
    )
    assert quarantine.read().isEmpty()
