"""End-to-end CLI tests covering argument parsing, job output and exit codes."""

import json
import shlex
import shutil

import pytest

from flightloom.cli import main
from flightloom.functions.times import ONE_DAY, get_run_date
from flightloom.plans.catalog import REPORTS
from tests.helpers import get_file_mtimes, write_feed

FEED_ARGS = "--source {tmp}/feed"
STREAMING_ARGS = "--checkpoint {tmp}/checkpoint --until-caught-up"
MART_INPUT_ARGS = "--flights {tmp}/flights --airports {tmp}/airports"


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    write_feed(
        tmp_path / "feed",
        {"2024-01-15/a.csv": "gate\n1", "2024-01-16/b.csv": "gate\n2"},
    )
    for table_name in ("flights", "flight_updates", "airports", "schedule_runs"):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{odd_dir}/{table_name}.parquet", tmp_path / table_name)
    return lambda command: main(
        shlex.split(command.format(tmp=tmp_path, tables=odd_dir))
    )


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (
            f"copy-latest {FEED_ARGS} --namespace t --all-days",
            "users/t/avia/2024-01-16/b.csv",
        ),
        (
            f"convert-latest {FEED_ARGS} --namespace t --all-days",
            "2024-01-16/b.csv.parquet",
        ),
        (
            "compact --source {tmp}/feed --days 2024-01-15 --match-columns",
            "ds=2024-01-15/",
        ),
        (
            f"load-typed {FEED_ARGS} --schema 'gate int' --all-days",
            "records/ds=2024-01-15/",
        ),
        ("follow-compact --source {tmp}/feed " + STREAMING_ARGS, "ds=2024-01-15/"),
        (
            "follow-latest --source {tmp}/feed --namespace t " + STREAMING_ARGS,
            "2024-01-15/a.csv",
        ),
        (
            "follow-append --source {tmp}/feed --quarantine {tmp}/q " + STREAMING_ARGS,
            "ds=2024-01-15/",
        ),
        (
            f"publish-mart {MART_INPUT_ARGS} --start 2025-12-30",
            "month_key=202512/day_key=20251230/",
        ),
        (
            f"deliver-mart {MART_INPUT_ARGS} --start 2025-12-30 --namespace t",
            "status_20251230.parquet",
        ),
        ("catch-up --runs {tmp}/schedule_runs " + MART_INPUT_ARGS, "month_key=202512/"),
        ("export-flights --flights {tmp}/flights --days 2025-12-30", "ds=2025-12-30/"),
        (f"follow-mart {MART_INPUT_ARGS} {STREAMING_ARGS}", "day_key=20251230/"),
        (
            "follow-closed-days --flights {tmp}/flights --late-destination {tmp}/l "
            + STREAMING_ARGS,
            "_dt=",
        ),
        ("follow-bursts --flights {tmp}/flights " + STREAMING_ARGS, "last_dt="),
        (
            "follow-statuses --updates {tmp}/flight_updates " + STREAMING_ARGS,
            "changed_dt=",
        ),
        (
            "follow-windows --updates {tmp}/flight_updates " + STREAMING_ARGS,
            "window_dt=",
        ),
        (
            "follow-delays --flights {tmp}/flights --updates {tmp}/flight_updates "
            + STREAMING_ARGS,
            "_dt=",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_jobs_write_to_their_destination(run, tmp_path, line, written):
    assert run(line + " --destination {tmp}/out") == 0
    assert any(written in key for key in get_file_mtimes(tmp_path / "out"))


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("inspect-latest --source {tmp}/feed", "2024-01-16/b.csv"),
        ("status-counts --flights {tmp}/flights --start 2025-12-30", "2025-12-30"),
        (f"status-mart {MART_INPUT_ARGS} --start 2025-12-30", "iso_region"),
        ("report --name mart_join_audit --tables {tables}", "null_surplus"),
        ("reports", next(iter(REPORTS))),
    ],
    ids=lambda text: text.split()[0],
)
def test_previews_are_printed(run, capsys, line, shown):
    assert run(line) == 0
    assert shown in capsys.readouterr().out


def test_merges_updates_into_flight_store(run, tmp_path):
    assert run("store-flights --flights {tmp}/flights --destination {tmp}/out") == 0
    assert (
        run("merge-updates --updates {tmp}/flight_updates --destination {tmp}/out") == 0
    )
    assert get_file_mtimes(tmp_path / "out/withdrawn")


def test_job_loads_utc_run_date_and_prints_report(run, tmp_path, capsys):
    assert (
        run(
            f"compact {FEED_ARGS} --run-at 2024-01-15T23:30-05:00"
            + " --destination {tmp}/out"
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "day": "2024-01-16",
        "outcome": "written",
        "file_count": 1,
        "record_count": 1,
        "columns": ["gate"],
        "first_records": [{"gate": "2"}],
    }
    assert run("merge-history --daily {tmp}/out --destination {tmp}/history") == 0
    assert {key.split("/")[0] for key in get_file_mtimes(tmp_path / "history")} == {
        "ds=2024-01-16"
    }


def test_run_date_defaults_to_today(run, tmp_path, capsys):
    possible_dates = [str(get_run_date()), str(get_run_date() + ONE_DAY)]
    write_feed(tmp_path / "feed", {f"{day}/c.csv": "gate\n3" for day in possible_dates})
    assert (
        run(f"copy-latest {FEED_ARGS} --namespace t" + " --destination {tmp}/out") == 0
    )
    assert json.loads(capsys.readouterr().out)["day"] in possible_dates


def test_milestones_are_partitioned_by_departure_date(run, tmp_path):
    content = "flight_number,departure_time,reported_at\nF1,2024-01-20 10:00:00,2024-01-15 10:00:00"
    write_feed(tmp_path / "feed", {"2024-01-15/m.csv": content})
    assert (
        run(
            f"store-milestones {FEED_ARGS}"
            + " --destination {tmp}/out --quarantine {tmp}/q"
        )
        == 0
    )
    assert (tmp_path / "out/departure_dt=2024-01-20").exists()


def test_empty_day_is_reported_and_exits_with_error(run, capsys):
    assert (
        run("compact --source {tmp}/feed --destination {tmp}/out --days 2024-01-17")
        == 1
    )
    assert json.loads(capsys.readouterr().out) == {
        "day": "2024-01-17",
        "outcome": "empty",
    }


def test_missing_source_path_exits_with_error(run, capsys):
    assert run("compact --source {tmp}/fed --destination {tmp}/out") == 1
    assert "does not exist" in capsys.readouterr().err


def test_rejects_partial_day_interval(run, tmp_path, capsys):
    assert (
        run(
            "publish-mart --start 2025-12-30T06:00 --destination {tmp}/out "
            + MART_INPUT_ARGS
        )
        == 1
    )
    assert (
        "whole UTC days" in capsys.readouterr().err and not (tmp_path / "out").exists()
    )


def test_missing_connection_file_is_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("archive-flights --warehouse {tmp}/none.json --destination {tmp}/out")
