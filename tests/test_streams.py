"""Streaming tests for late data, restarts and crashes. The malformed CSV data is synthetic."""

import json
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from flightloom.plans.feed.compaction import read_compacted
from flightloom.plans.feed.reports import Outcome, quarantine_table
from flightloom.session import session_settings
from flightloom.sources.pieces import PIECE_SETTING
from flightloom.streaming import bursts, counts, current_status, feed, follow_ups
from flightloom.streaming.intake import Intake
from flightloom.streaming.runner import await_all, start_stream, read_parquet_stream
from tests.helpers import (
    FLIGHT_SCHEMA,
    UPDATE_SCHEMA,
    assert_rows_equal,
    at,
    find_changed_dirs,
    create_df,
    get_file_mtimes,
    write_feed,
)

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)
NOON = at("2024-01-15 12:00")
NEXT_NOON = at("2024-01-16 12:00")


class StreamInputDir:
    """A Parquet streaming source directory that tests append rows to."""

    def __init__(self, spark, directory, schema):
        self._spark = spark
        self._folder = str(directory)
        self._schema = schema
        directory.mkdir()
        self.stream = read_parquet_stream(spark, self._folder, schema)

    def deliver(self, *rows):
        create_df(self._spark, self._schema, rows).write.mode("append").parquet(
            self._folder
        )


@pytest.fixture
def flights(spark, tmp_path):
    schema = f"flight_id bigint, {FLIGHT_SCHEMA}, recorded_at timestamp"
    return StreamInputDir(spark, tmp_path / "flights", schema)


@pytest.fixture
def updates(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "updates", UPDATE_SCHEMA)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(tmp_path):
    """Return a stream runner that processes all available data, reusing one checkpoint per test."""

    def run_until_caught_up(start_fn, *args, **kwargs):
        checkpoint = str(tmp_path / "checkpoint")
        queries = start_fn(*args, checkpoint=checkpoint, until_caught_up=True, **kwargs)
        await_all(queries if isinstance(queries, list) else [queries])

    return run_until_caught_up


@pytest.fixture
def run_twice(tmp_path, run):
    """Like `run`, but replay the last micro-batch to simulate a failure just before its commit."""

    def run_with_replay(*args, **kwargs):
        run(*args, **kwargs)
        for commit_dir in (tmp_path / "checkpoint").rglob("commits"):
            last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
            for path in (
                commit_dir / str(last_batch_id),
                commit_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)
        run(*args, **kwargs)

    return run_with_replay


@pytest.fixture
def run_roughly(run, run_twice, crash):
    """Like `run_twice`, but start with an attempt that crashes mid-write."""

    def run_with_crash_and_replay(*args, **kwargs):
        with crash(), pytest.raises(StreamingQueryException, match="InterruptedError"):
            run(*args, **kwargs)
        run_twice(*args, **kwargs)

    return run_with_crash_and_replay


def update(update_id, flight_id, changed_at, status, is_deleted=False):
    return update_id, flight_id, at(changed_at), is_deleted, NOON, "AAA", status, None


def test_late_file_rebuilds_partition_and_malformed_file_does_not_stop_stream(
    spark, tmp_path, out, run
):
    reports = []
    root = write_feed(
        tmp_path / "feed", {f"{MONDAY}/2": "a\n1", f"{TUESDAY}/1": "a\n2"}
    )
    job = feed.stream_compact, spark, root, out
    run(*job)
    mtimes_before = get_file_mtimes(out)
    write_feed(tmp_path / "feed", {f"{MONDAY}/1": "b,a\n0,x", f"{TUESDAY}/2": "a\n1,2"})
    for _ in range(2):
        run(*job, on_report=reports.append)
    assert [report.outcome for report in reports] == [Outcome.WRITTEN, Outcome.FAILED]
    assert find_changed_dirs(mtimes_before, out) == {f"ds={MONDAY}"}
    expected = [(MONDAY, "1"), (MONDAY, "x"), (TUESDAY, "2")]
    assert_rows_equal(read_compacted(spark, out, "a string"), expected)


def test_late_file_with_smaller_key_is_not_copied(spark, tmp_path, out, run):
    for name, body in (("2", "a\n2"), ("1", "a\n1"), ("3", 'a\n"'), ("4", "a\n4")):
        root = write_feed(tmp_path / "feed", {f"{MONDAY}/{name}": body})
        run(feed.stream_latest, spark, root, out, "team")
    assert sorted(get_file_mtimes(out)) == [
        f"users/team/avia/{MONDAY}/{name}" for name in "24"
    ]


def test_compaction_does_not_reread_processed_files(
    spark, tmp_path, out, run, run_roughly
):
    root = write_feed(tmp_path / "feed", {f"{MONDAY}/1": "a\n1"})
    run(feed.stream_compact, spark, root, out)
    # Corrupt the first file so that rereading it would fail compaction for its partition.
    write_feed(tmp_path / "feed", {f"{MONDAY}/1": '"', f"{MONDAY}/2": "a\n2.5"})
    run_roughly(feed.stream_compact, spark, root, out)
    assert_rows_equal(spark.read.parquet(out), [(1.0, MONDAY), (2.5, MONDAY)])


def test_partition_ingested_in_multiple_steps_is_rebuilt_once(
    spark, tmp_path, out, run, monkeypatch
):
    monkeypatch.setattr(feed, "Intake", partial(Intake, files_per_step=2))
    bodies = {f"{MONDAY}/{n}": f"a\n{n}" for n in range(3)} | {f"{TUESDAY}/3": "a\n3"}
    root = write_feed(tmp_path / "feed", bodies)
    reports = []
    run(feed.stream_compact, spark, root, out, on_report=reports.append)
    assert [(report.day, report.file_count) for report in reports] == [
        (MONDAY, 3),
        (TUESDAY, 1),
    ]
    assert_rows_equal(
        spark.read.parquet(out), [(0, MONDAY), (1, MONDAY), (2, MONDAY), (3, TUESDAY)]
    )


def test_unchanged_latest_file_is_not_copied_again(
    spark, tmp_path, out, run, run_twice
):
    root = write_feed(tmp_path / "feed", {f"{MONDAY}/flights_05:17:17.csv": "a\n1"})
    reports = []
    run(feed.stream_latest, spark, root, out, "team")
    mtimes_before = get_file_mtimes(out)
    write_feed(
        tmp_path / "feed",
        {f"{day}/flights_04:00:00.csv": "a" for day in (MONDAY, TUESDAY)},
    )
    run_twice(feed.stream_latest, spark, root, out, "team", on_report=reports.append)
    assert list(mtimes_before) == [f"users/team/avia/{MONDAY}/flights_05:17:17.csv"]
    assert [report.day for report in reports] == [TUESDAY]
    assert find_changed_dirs(mtimes_before, out) == {f"users/team/avia/{TUESDAY}"}


def test_stream_latest_does_not_collect_file_listing(spark, gathered_per_file):
    def copy_latest_file(root, work_dir):
        out = str(work_dir / "out")
        checkpoint = str(work_dir / "checkpoint")
        await_all(
            [
                feed.stream_latest(
                    spark, root, out, "team", checkpoint, until_caught_up=True
                )
            ]
        )
        assert list(get_file_mtimes(out)) == [
            f"users/team/avia/{max(get_file_mtimes(root))}"
        ]

    assert gathered_per_file(copy_latest_file) < 50


def test_superseded_files_do_not_add_copy_tasks(spark, gathered_per_file, monkeypatch):
    def copy_latest_file(root, work_dir):
        out = str(work_dir / "out")
        checkpoint = str(work_dir / "checkpoint")
        await_all(
            [
                feed.stream_latest(
                    spark, root, out, "team", checkpoint, until_caught_up=True
                )
            ]
        )
        assert list(get_file_mtimes(out)) == [
            f"users/team/avia/{max(get_file_mtimes(root))}"
        ]

    # Lower the task size limit so a few thousand files need as many tasks as a large feed.
    monkeypatch.setattr("flightloom.sources.feed._MOST_TASK_BYTES", 1024 * 1024)
    assert gathered_per_file(copy_latest_file) < 5


def test_file_notifications_limit_listing_to_affected_partitions(
    spark, tmp_path, out, run
):
    root = write_feed(
        tmp_path / "feed", {f"{MONDAY}/1": "a\n1", f"{TUESDAY}/1": "a\n2"}
    )
    notifications = StreamInputDir(spark, tmp_path / "notices", "file_key string")
    for day, expected in (
        (TUESDAY, [(2, TUESDAY)]),
        (MONDAY, [(1, MONDAY), (2, TUESDAY)]),
    ):
        notifications.deliver(
            (f"{day}/1",), (f"{day}/1",), ("stray.csv",), ("2020-01-01/gone",)
        )
        run(feed.stream_compact, spark, root, out, arrivals=notifications.stream)
        assert_rows_equal(spark.read.parquet(out), expected)


def test_interrupted_append_does_not_duplicate_rows(
    spark, tmp_path, out, run, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    root = write_feed(tmp_path / "feed", {f"{TUESDAY}/1": "gate\n1"})
    job = feed.stream_append, spark, root, out, str(tmp_path / "quarantine")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(feed.Intake, "record", interrupt)
        run(*job)
    write_feed(tmp_path / "feed", {f"{MONDAY}/1": "gate\n2", f"{TUESDAY}/0": "gate\n3"})
    run(*job, files_per_step=1)
    assert_rows_equal(
        feed.raw_table(spark, out).read().select("gate"), [("1",), ("2",), ("3",)]
    )


def test_stream_append_does_not_collect_file_listing(spark, gathered_per_file):
    def append_files(root, work_dir):
        paths = (str(work_dir / name) for name in ("out", "quarantine", "checkpoint"))
        await_all([feed.stream_append(spark, root, *paths, until_caught_up=True)])

    assert gathered_per_file(append_files) < 50


def test_interrupted_steps_are_retried_with_same_files(spark, tmp_path, any_store):
    root = write_feed(tmp_path / "feed", {f"{MONDAY}/{name}": "a" for name in "bcdef"})
    intake = Intake(spark, any_store(root), str(tmp_path / "state"), files_per_step=2)
    calls = []

    def process_step(files_df, days, step):
        calls.append(
            (step, "".join(sorted(row.file_key[-1] for row in files_df.collect())))
        )
        intake.record(files_df, step)
        if len(calls) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        intake.take_new([MONDAY], process_step)
    write_feed(tmp_path / "feed", {f"{MONDAY}/a": "a"})
    intake.take_new([MONDAY], process_step)
    assert calls == [(1, "bc"), (2, "de"), (2, "de"), (3, "f"), (4, "a")]


def test_resumes_pending_step_from_file_key_hashes(spark, tmp_path, out, run):
    root = write_feed(
        tmp_path / "feed", {f"{MONDAY}/1": "gate\n1", f"{MONDAY}/2": "gate\n2"}
    )
    hashes = list(spark.sql(f"SELECT xxhash64('{MONDAY}/2')").first())
    pending_step = {"number": 7, "days": [str(MONDAY)], "hashes": hashes}
    write_feed(tmp_path / "checkpoint", {"step.json": json.dumps(pending_step)})
    run(feed.stream_append, spark, root, out, str(tmp_path / "quarantine"))
    assert_rows_equal(
        spark.read.parquet(out).select("gate", "batch_id"), [("2", 7), ("1", 8)]
    )


def test_default_trigger_interval_is_15_minutes(flights, tmp_path):
    query = start_stream(
        flights.stream, lambda batch_df, batch_id: None, str(tmp_path / "checkpoint")
    )
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 15 * 60 * 1000
    finally:
        query.stop()


def test_each_file_is_appended_exactly_once_regardless_of_size(
    spark, tmp_path, out, run_twice
):
    large_body = "gate\n" + "".join(f"{n}\n" for n in range(1, 41))
    bodies = {
        f"{MONDAY}/a": "meal,gate\nsoup,007",
        f"{MONDAY}/b": '"',
        f"{TUESDAY}/c": large_body,
    }
    quarantine_dir = str(tmp_path / "quarantine")
    with session_settings(spark, {PIECE_SETTING: "50"}):
        root = write_feed(tmp_path / "feed", bodies)
        run_twice(
            feed.stream_append, spark, root, out, quarantine_dir, files_per_step=2
        )
    raw_df = feed.raw_table(spark, out).read()
    actual_df = raw_df.select("ds", "record_no", "gate", "extra_fields.meal")
    large_file_rows = [(TUESDAY, n, str(n), None) for n in range(1, 41)]
    assert_rows_equal(actual_df, [(MONDAY, 1, "007", "soup"), *large_file_rows])
    assert_rows_equal(
        quarantine_table(spark, quarantine_dir).read().select("file_key"),
        [(f"{MONDAY}/b",)],
    )


def test_flights_recorded_after_midnight_are_routed_to_late_table(
    spark, tmp_path, flights, out, run_twice
):
    late_dir = str(tmp_path / "late")
    late_flight = (3, NOON, "AAA", "x", at("2024-01-16"))
    for recorded_at in (None, at("2024-01-15 23:59:59.999999")):
        flights.deliver((1, NOON, "AAA", "x", recorded_at), late_flight)
        run_twice(counts.stream_closed_days, flights.stream, out, late_dir)
    assert_rows_equal(
        counts.closed_day_table(spark, out).read(), [(MONDAY, "AAA", "x", 2, 2)]
    )
    late_df = counts.late_flight_table(spark, late_dir, flights.stream.schema).read()
    assert_rows_equal(late_df, [(*late_flight, MONDAY)] * 2)


def test_only_newer_updates_change_current_status(
    spark, updates, out, run, run_roughly
):
    job = current_status.stream_statuses, updates.stream, out
    table = current_status.status_table(spark, out)
    updates.deliver(
        *(update(10 + n, n, "2024-01-15", "first") for n in (1, 2, 5)),
        *(update(10 + n, n, "2024-01-15", None, is_deleted=True) for n in (3, 4)),
    )
    run(*job)
    assert_rows_equal(table.read().select("flight_id"), [(1,), (2,), (5,)])
    updates.deliver(
        update(1, 1, "2024-01-15", "overtaken"),
        update(2, 2, "2024-01-16", None, is_deleted=True),
        update(23, 3, "2024-01-14", "too old"),
        update(4, 4, "2024-01-17", "revived"),
    )
    run_roughly(*job)
    expected = [(1, "first"), (4, "revived"), (5, "first")]
    assert_rows_equal(table.read().select("flight_id", "status"), expected)


@pytest.mark.usefixtures("new_york")
def test_windows_deduplicate_redeliveries_and_include_late_updates(
    spark, updates, out, run, run_roughly
):
    job = counts.stream_windows, updates.stream, out
    delay_update = update(1, 1, "2024-01-16 00:00", "delayed")
    updates.deliver(delay_update, update(2, 1, "2025-01-01", None, is_deleted=True))
    run(*job)
    updates.deliver(
        delay_update, update(3, 1, "2024-01-15 23:59:59.999999", "cancelled")
    )
    run_roughly(*job)
    shared_windows = [
        (at(f"2024-01-15 23:{minute}"), 2, 1, 1) for minute in (15, 30, 45)
    ]
    actual_df = (
        counts.window_table(spark, out).read().drop("departure_airport", "window_dt")
    )
    assert_rows_equal(
        actual_df,
        [
            (at("2024-01-15 23:00"), 1, 0, 1),
            *shared_windows,
            (at("2024-01-16"), 1, 1, 0),
        ],
    )


def test_late_cancellation_merges_two_bursts(spark, flights, out, run, run_roughly):
    job = bursts.stream_bursts, flights.stream, out
    table = bursts.burst_table(spark, out)
    times = ["15 22:30", "15 23:30", "16 00:30", "16 01:30:00.000001"]
    start_ts, middle_ts, end_ts, isolated_ts = (at(f"2024-01-{time}") for time in times)
    flights.deliver(
        *(
            (n, t, "AAA", "cancelled", None)
            for n, t in enumerate([start_ts, end_ts, isolated_ts])
        )
    )
    run(*job)
    assert table.read().count() == 3
    flights.deliver(
        (1, middle_ts, "AAA", "cancelled", None), (9, middle_ts, "AAA", "delayed", None)
    )
    run_roughly(*job)
    assert_rows_equal(
        table.read().drop("last_dt"),
        [("AAA", start_ts, end_ts, 2), ("AAA", isolated_ts, isolated_ts, 1)],
    )


def test_follow_ups_are_independent_of_stream_arrival_order(
    spark, flights, updates, out, run, run_roughly
):
    job = follow_ups.stream_follow_ups, flights.stream, updates.stream, out
    recorded_at = at("2024-01-15 23:00")
    flights.deliver(*((n, NOON, "AAA", "delayed", recorded_at) for n in (1, 3)))
    updates.deliver(update(1, 2, "2024-01-15 23:00", "ahead"))
    run(*job)
    flights.deliver((2, NOON, "AAA", "delayed", recorded_at))
    run(*job)
    in_window_update = update(2, 1, "2024-01-16 01:00", "behind")
    updates.deliver(
        in_window_update,
        in_window_update,
        update(3, 3, "2024-01-16 01:00:00.000001", "too late"),
    )
    run_roughly(*job)
    actual_df = follow_ups.follow_up_table(spark, out).read()
    expected = [(1, 1, "behind"), (2, 1, "ahead"), (3, 0, None)]
    assert_rows_equal(
        actual_df.select("flight_id", "update_count", "first_status"), expected
    )
