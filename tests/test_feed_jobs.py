"""Tests for the feed ingestion jobs. All input files, including corrupt ones, are synthetic."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from flightloom.errors import NoDataFilesError
from flightloom.plans.feed import compaction, history, latest
from flightloom.plans.feed.folding import store_milestones
from flightloom.plans.feed.listing import list_with_destinations
from flightloom.plans.feed.reports import DayReport, Outcome, quarantine_table
from flightloom.plans.feed.rewrites import deduplicate, refile_by_departure
from flightloom.plans.feed.scheduled import replay_runs, run_job
from flightloom.plans.feed.status_mart import publish_from_feed
from flightloom.plans.feed.typed_load import load_typed
from flightloom.session import session_settings
from flightloom.sources.feed import READ_COPYING_SETTING
from flightloom.sources.pieces import PIECE_SETTING, read_file_splits
from flightloom.sources.records import LONG_RECORD
from tests.helpers import (
    AIRPORT_SCHEMA,
    assert_rows_equal,
    at,
    find_changed_dirs,
    create_df,
    get_physical_plan,
    get_file_mtimes,
    to_normalized_tuples,
    write_feed,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (15, 16, 17))
MALFORMED_CSV = "a,b\n4,5,6\n"
COPY_PREFIX = "users/ops_team/avia"


@pytest.fixture
def feed(tmp_path):
    """Return a function that adds files to the test's feed directory and returns its root path."""
    return lambda files: write_feed(tmp_path / "feed", files)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def get_outcomes_by_day(reports):
    return {report.day: report.outcome for report in reports}


class TestLatestFile:
    def test_selects_max_key_regardless_of_arrival_time(self, spark, feed):
        feed({f"{MONDAY}/part_9.csv": "a\n" + "9\n" * 7, f"{TUESDAY}/part_1.csv": "b"})
        root = feed({f"{MONDAY}/part_10.csv": "a\n10\n", f"{WEDNESDAY}/_SUCCESS": ""})
        monday_rows = [
            (MONDAY, f"{MONDAY}/part_9.csv", False, 7, n, "a", "9") for n in range(1, 6)
        ]
        tuesday_rows = [(TUESDAY, f"{TUESDAY}/part_1.csv", True, 0, None, None, None)]
        assert_rows_equal(
            latest.inspect_latest(spark, root), monday_rows + tuesday_rows
        )
        assert_rows_equal(latest.inspect_latest(spark, root, MONDAY), monday_rows)
        assert latest.read_latest(spark, root).columns == ["ds", "b"]
        assert_rows_equal(latest.read_latest(spark, root, MONDAY), [(MONDAY, 9)] * 7)

    @pytest.mark.parametrize("read", [latest.inspect_latest, latest.read_latest])
    @pytest.mark.parametrize("day", [None, MONDAY, TUESDAY])
    def test_raises_when_no_data_files_exist(self, spark, feed, read, day):
        with pytest.raises(NoDataFilesError):
            read(
                spark, feed({f"{MONDAY}/empty.csv": "", f"{MONDAY}/_SUCCESS": "x"}), day
            )

    def test_copy_preserves_values_and_previous_copies(self, spark, feed, out):
        root = feed({f"{MONDAY}/1.csv": 'a,,a\r\n007,"x ""y"", z",NA\r\n\r\n1.50\r\n'})
        latest.copy_latest(spark, root, str(out), "ops.team")
        feed({f"{MONDAY}/late/2.csv": "b\n2"})
        for _ in range(2):
            reports = latest.copy_latest(spark, root, str(out), "ops.team", [MONDAY])
        output_key = f"{COPY_PREFIX}/{MONDAY}/2.csv"
        keys = (f"{MONDAY}/late/2.csv", output_key)
        load_details = (None, 1, 1, ["b"], [{"b": "2"}])
        assert reports == [DayReport(MONDAY, Outcome.WRITTEN, *keys, *load_details)]
        assert {key: (out / key).read_text() for key in get_file_mtimes(out)} == {
            f"{COPY_PREFIX}/{MONDAY}/1.csv": 'a,Unnamed: 1,a.1\n007,"x ""y"", z",\n1.50,,\n',
            output_key: "b\n2\n",
        }
        listing_df = list_with_destinations(spark, root, "ops.team", [MONDAY]).select(
            "copy_key"
        )
        assert_rows_equal(listing_df, zip(get_file_mtimes(out)))

    @pytest.mark.parametrize("job", [latest.copy_latest, latest.convert_latest])
    def test_malformed_latest_file_fails_without_fallback(self, spark, feed, out, job):
        job(spark, feed({f"{MONDAY}/1.csv": "a\n1"}), str(out), "ops.team")
        mtimes_before = get_file_mtimes(out)
        root = feed({f"{MONDAY}/2.csv": MALFORMED_CSV})
        assert job(spark, root, str(out), "ops.team", [MONDAY, TUESDAY]) == [
            DayReport(MONDAY, Outcome.FAILED, f"{MONDAY}/2.csv", reason=LONG_RECORD),
            DayReport(TUESDAY, Outcome.EMPTY),
        ]
        assert get_file_mtimes(out) == mtimes_before

    def test_conversion_infers_types_and_handles_header_only_file(
        self, spark, feed, out
    ):
        root = feed(
            {f"{MONDAY}/m": "n,x,ok\n2,1,true\n,.5,y\n1", f"{TUESDAY}/t": "n,N,ds"}
        )
        reports = latest.convert_latest(spark, root, str(out), "ops.team")
        assert_rows_equal(
            latest.describe_conversions(spark, str(out), reports).drop("ds"),
            [
                ("m", 1, "n", "bigint", 3, 2),
                ("m", 2, "x", "double", 3, 2),
                ("m", 3, "ok", "string", 3, 2),
                ("t", 1, "n", "string", 0, 0),
                ("t", 2, "N", "string", 0, 0),
                ("t", 3, "ds", "string", 0, 0),
            ],
        )
        assert pq.read_table(out / reports[0].output_key)["n"].to_pylist() == [
            2,
            None,
            1,
        ]

    @pytest.mark.parametrize(
        "name", ["flights_05:17:17.csv", "[a]*:b.csv", "c:d.csv._COPYING_"]
    )
    def test_copy_and_convert_support_special_characters_in_file_names(
        self, spark, feed, out, name
    ):
        job_args = (
            feed({f"{MONDAY}/0.csv": "n\n0", f"{MONDAY}/{name}": "n\n1\n2"}),
            str(out),
            "t",
        )
        for _ in range(2):
            copy_reports = latest.copy_latest(spark, *job_args)
        expected = [(f"{MONDAY}/{name}", f"users/t/avia/{MONDAY}/{name}", 1, 2)]
        assert_rows_equal(
            latest.describe_copies(spark, str(out), "t", copy_reports).drop("ds"),
            expected,
        )
        for _ in range(2):
            conversion_reports = latest.convert_latest(spark, *job_args)
        summary_df = latest.describe_conversions(spark, str(out), conversion_reports)
        assert_rows_equal(summary_df, [(MONDAY, name, 1, "n", "bigint", 2, 2)])

    def test_converted_files_with_same_schema_use_single_scan(
        self, spark, feed, out, capsys
    ):
        root = feed({f"{day}/a.csv": "n\n1" for day in (MONDAY, TUESDAY, WEDNESDAY)})
        reports = latest.convert_latest(spark, root, str(out), "t")
        summary_df = latest.describe_conversions(spark, str(out), reports)
        assert (
            summary_df.count() == 3
            and get_physical_plan(summary_df, capsys).count(") Scan parquet") == 1
        )

    def test_inspect_and_copy_preserve_record_order_across_splits(
        self, spark, feed, out
    ):
        content = "n,note\n" + "".join(f'{n},"two\nlines"\n' for n in range(12))
        root = feed({f"{MONDAY}/a.csv": content * 2, f"{MONDAY}/b.csv": content})
        with session_settings(spark, {PIECE_SETTING: "40"}):
            preview_df = latest.inspect_latest(spark, root).where("column_name = 'n'")
            [report] = latest.copy_latest(spark, root, str(out), "ops.team")
        expected = [(12, n + 1, str(n)) for n in range(5)]
        assert_rows_equal(
            preview_df.select("row_count", "record_no", "field_text"), expected
        )
        assert (out / report.output_key).read_text() == content


class TestCompaction:
    def test_aligns_columns_by_name_and_widens_types(self, spark, feed, out):
        contents = ["a,b\n1,2\n1,2", "b,a,c\nx,1.5,true", "late,a", "a,b\n1,2"]
        root = feed(
            {f"{MONDAY}/{n}.csv": content for n, content in enumerate(contents)}
        )
        compaction.compact_days(spark, root, str(out))
        [key] = get_file_mtimes(out)
        parquet_file = pq.ParquetFile(out / key)
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
        columns = [(field.name, str(field.type)) for field in parquet_file.schema_arrow]
        assert columns == [
            ("a", "double"),
            ("b", "string"),
            ("c", "bool"),
            ("late", "string"),
        ]
        expected = [(1.0, "2", None, None)] * 3 + [(1.5, "x", True, None)]
        assert sorted(to_normalized_tuples(parquet_file.read())) == expected

    def test_failed_or_empty_days_keep_output_without_blocking_others(
        self, spark, feed, out
    ):
        root = feed({f"{day}/1.csv": "a\n1" for day in (MONDAY, TUESDAY, WEDNESDAY)})
        compaction.compact_days(spark, root, str(out))
        mtimes_before = get_file_mtimes(out)
        feed(
            {
                f"{MONDAY}/2.csv": MALFORMED_CSV,
                f"{TUESDAY}/2.csv": "a\nx",
                f"{WEDNESDAY}/1.csv": "",
            }
        )
        assert get_outcomes_by_day(compaction.compact_days(spark, root, str(out))) == {
            MONDAY: Outcome.FAILED,
            TUESDAY: Outcome.WRITTEN,
            WEDNESDAY: Outcome.EMPTY,
        }
        assert find_changed_dirs(mtimes_before, out) == {f"ds={TUESDAY}"}
        expected = [(MONDAY, "1"), (TUESDAY, "1"), (TUESDAY, "x"), (WEDNESDAY, "1")]
        assert_rows_equal(
            compaction.read_compacted(spark, str(out), "a string"), expected
        )

    def test_declared_types_override_inference(self, spark, feed, out):
        root = feed({f"{MONDAY}/1.csv": "gate,on,n\n007,2024-01-15,007\n8,soon,8"})
        compaction.compact_days(spark, root, str(out), declared="gate string, on date")
        stored_df = spark.read.parquet(str(out)).drop("ds")
        assert_rows_equal(stored_df, [("007", MONDAY, 7), ("8", None, 8)])

    def test_supports_arbitrary_column_names(self, spark, feed, out):
        root = feed(
            {f"{MONDAY}/1.csv": 'status,Status,ds,"a.b `c`,\nd",file_key\n1,2,3,4,5'}
        )
        compaction.compact_days(spark, root, str(out))
        [key] = get_file_mtimes(out)
        expected = {
            "status": 1,
            "Status": 2,
            "ds.1": 3,
            "a.b `c`,\nd": 4,
            "file_key": 5,
        }
        assert pq.ParquetFile(out / key).read().to_pylist() == [expected]

    def test_supports_over_ten_thousand_columns(self, spark, feed, out):
        headers = [
            ["id", *(f"c{n}_{index}" for index in range(100))] for n in range(101)
        ]
        root = feed(
            {f"{MONDAY}/{n:03}": f"{','.join(h)}\n{n},7" for n, h in enumerate(headers)}
        )
        [report] = compaction.compact_days(spark, root, str(out))
        assert (report.file_count, report.record_count, len(report.columns)) == (
            101,
            101,
            10_101,
        )
        table = pq.read_table(out / f"ds={MONDAY}", columns=["id", "c100_0"]).sort_by(
            "id"
        )
        assert table.to_pydict() == {
            "id": list(range(101)),
            "c100_0": [None] * 100 + [7],
        }

    def test_report_lists_first_records_in_feed_order(self, spark, feed, out):
        files = {
            "0": "lone",
            "1": "b,a\nNA,007\n1",
            "2": "a\n2\n3\n4\n5",
            "3._COPYING_": "a\n6",
        }
        root = feed({f"{MONDAY}/{name}": content for name, content in files.items()})
        [report] = compaction.compact_days(spark, root, str(out))
        assert (report.file_count, report.record_count) == (4, 7)
        assert report.columns == ["lone", "b", "a"]
        assert report.first_records == [
            {"a": "007"},
            {"b": "1"},
            *({"a": n} for n in "234"),
        ]
        assert spark.read.parquet(str(out)).count() == 7

    def test_id_with_double_precision_loss_is_read_as_null(self, spark, feed, out):
        root = feed({f"{MONDAY}/1": "id\n9007199254740993\n9007199254740991\n0.5"})
        compaction.compact_days(spark, root, str(out))
        ids_df = compaction.read_compacted(spark, str(out), "id bigint").drop("ds")
        assert_rows_equal(ids_df, [(None,), (9007199254740991,), (None,)])


def test_listing_includes_all_data_files_with_exact_mtimes(spark, feed):
    keys = [f"{MONDAY}/a.csv", f"{MONDAY}/deep/b.csv._COPYING_"]
    root = feed(dict.fromkeys([*keys, f"{MONDAY}/_tmp/c._COPYING_"], "a"))
    for key in keys:
        os.utime(f"{root}/{key}", ns=(0, 1_705_320_000_123_456_000))
    listing_df = list_with_destinations(spark, root, "t").select(
        "file_key", "modified_at"
    )
    assert_rows_equal(
        listing_df, [(key, at("2024-01-15 12:00:00.123456")) for key in keys]
    )
    with session_settings(spark, {READ_COPYING_SETTING: "false"}):
        assert_rows_equal(
            list_with_destinations(spark, root, "t").select("file_key"), [(keys[0],)]
        )


def test_listing_reads_file_metadata_once_with_bounded_task_count(
    spark, feed, tmp_path
):
    keys = [f"{MONDAY}/{n}.csv" for n in range(640)]
    # Use Spark's default open cost, at which its file readers launch one task per 32 files.
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        listing_df = list_with_destinations(spark, feed(dict.fromkeys(keys, "a")), "t")
        assert (
            listing_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        )
        (tmp_path / "feed" / keys[0]).unlink()
        assert sorted(row.file_key for row in listing_df.collect()) == sorted(keys)


def test_scheduled_runs_load_only_their_run_dates(spark, feed, out):
    root = feed(
        {f"{MONDAY}/1": MALFORMED_CSV, f"{MONDAY}/2": "a,b\n1", f"{TUESDAY}/1": "c"}
    )
    schedule = [
        ("feed_copy", "15 23:45"),
        ("feed_copy", "15 00:00"),
        ("feed_copy", "17 00:00"),
    ]
    schedule += [("feed_compact", "15 10:00"), ("feed_compact", "16 10:00")]
    schedule += [("Feed_copy", "16 10:00")]
    rows = [(job, at(f"2024-01-{start}")) for job, start in schedule]
    runs_df = create_df(spark, "job_name string, interval_start timestamp", rows)
    assert_rows_equal(
        replay_runs(runs_df, root, str(out), "t"),
        [
            ("feed_copy", MONDAY, "written", 1, 1, 1, "a", "1"),
            ("feed_copy", MONDAY, "written", 1, 1, 1, "b", None),
            ("feed_copy", WEDNESDAY, "empty", None, None, None, None, None),
            ("feed_compact", MONDAY, "failed", None, None, None, None, None),
            ("feed_compact", TUESDAY, "written", 1, 0, None, None, None),
        ],
    )
    mtimes_before = get_file_mtimes(out)
    run_job(
        spark, "feed_copy", root, str(out), "t", run_at=at("2024-01-15T20:00-05:00")
    )
    assert find_changed_dirs(mtimes_before, out) == {f"users/t/avia/{TUESDAY}"}


def test_copying_large_file_does_not_collect_file_listing(spark, gathered_per_file):
    def run_copy_job(root, base_dir):
        write_feed(base_dir / "feed", {f"{MONDAY}/z.csv": "gate\n" + "1\n" * 300})
        [report] = run_job(
            spark, "feed_copy", root, str(base_dir / "out"), "t", [MONDAY]
        )
        assert report.record_count == 300

    with session_settings(spark, {PIECE_SETTING: "400"}):
        assert gathered_per_file(run_copy_job) < 50


def test_history_schema_merge_ignores_types_of_all_null_columns(spark, feed, out):
    csv_by_day = {
        MONDAY: "n,x,gap,ds\n1,2,5,true\n2,3",
        TUESDAY: "n,x,gap\n.5,y,",
        WEDNESDAY: "N",
    }
    daily_dir = str(out / "daily")
    merged_dir = str(out / "merged")
    compaction.compact_days(
        spark, feed({f"{day}/1": text for day, text in csv_by_day.items()}), daily_dir
    )
    mtimes_before = get_file_mtimes(daily_dir)
    for _ in range(2):
        table = history.merge_days(spark, daily_dir, merged_dir)
    assert get_file_mtimes(daily_dir) == mtimes_before
    assert (
        len(
            {
                pq.read_schema(out / "merged" / key)
                for key in get_file_mtimes(merged_dir)
            }
        )
        == 1
    )
    assert_rows_equal(
        history.describe_history(spark, table),
        [
            (MONDAY, "n", "bigint", "double", 2, 2, 3.0),
            (MONDAY, "x", "bigint", "string", 2, 2, 5.0),
            (MONDAY, "gap", "bigint", "bigint", 2, 1, 5.0),
            (MONDAY, "ds", "boolean", "boolean", 2, 1, None),
            (MONDAY, "N", None, "string", 2, 0, None),
            (TUESDAY, "n", "double", "double", 1, 1, 0.5),
            (TUESDAY, "x", "string", "string", 1, 1, None),
            (TUESDAY, "gap", "string", "bigint", 1, 0, None),
            (TUESDAY, "ds", None, "boolean", 1, 0, None),
            (TUESDAY, "N", None, "string", 1, 0, None),
        ],
    )


def test_milestones_keep_latest_non_null_values_and_earliest_timestamps(
    spark, feed, out
):
    header = "flight_number,departure_time,reported_at,status,gate,delay_minutes\n"
    monday_csv = (
        "F1,2024-01-15 23:00:00,2024-01-15 22:00:00,boarding,A1,5\nF1,soon\n,,,x"
    )
    tuesday_csv = (
        "F1,2024-01-16T02:00:00+03:00,2024-01-15 22:00:00,departed,,late\n"
        "F1,2024-01-15 23:00:00,2024-01-15 21:00:00,boarding,B2,9"
    )
    feed({f"{MONDAY}/1": header + monday_csv, f"{MONDAY}/2": MALFORMED_CSV})
    root = feed({f"{TUESDAY}/1": header + tuesday_csv})
    result = store_milestones(
        read_file_splits(spark, root), str(out / "flights"), str(out / "broken")
    )
    [flight] = result.table.read([MONDAY]).toArrow().to_pylist()
    assert (result.skipped_records, result.broken_files) == (2, 1)
    assert {name: value for name, value in flight.items() if value is not None} == {
        "flight_number": "F1",
        "departure_time": at("2024-01-15 23:00"),
        "status": "departed",
        "gate": "A1",
        "delay_minutes": 5.0,
        "boarding_at": at("2024-01-15 21:00"),
        "departed_at": at("2024-01-15 22:00"),
        "record_count": 3,
        "departure_dt": MONDAY,
    }


def test_sentinel_timestamp_partitions_round_trip_and_are_overwritten(spark, feed, out):
    header = "flight_number,reported_at,departure_airport,departure_time"
    airports_df = create_df(spark, AIRPORT_SCHEMA, [("large", "Alpha", "R-1", "AAA")])
    sentinels = {
        "9999-12-31T23:59:59-05:00": "+10000-01-01",
        "0001-01-01T00:00:00+03:00": "0000-12-31",
    }
    for day_by_ts in (sentinels, sentinels, {"2024-01-15 10:00:00": "2024-01-15"}):
        lines = [header, *(f"F1,2024-01-15 10:00:00,AAA,{ts}" for ts in day_by_ts)]
        root = feed({f"{MONDAY}/1": "\n".join(lines)})
        repartitioned = refile_by_departure(
            read_file_splits(spark, root), str(out / "refiled")
        )
        mart = publish_from_feed(
            root, airports_df, str(out / "mart"), str(out / "broken")
        ).table
        for table in (repartitioned, mart):
            assert_rows_equal(
                table.read().selectExpr(f"string({table.day_column})"),
                zip(day_by_ts.values()),
            )


def test_typed_load_quarantines_invalid_records_until_corrected(spark, feed, out):
    key = f"{MONDAY}/1.csv"
    malformed_key = f"{MONDAY}/2.csv"
    root = feed(
        {key: "ok,n,more\ntrue,1,a\ny,12.5,b\nNA", malformed_key: MALFORMED_CSV}
    )
    result = load_typed(spark, root, str(out), "n int, ok boolean")
    assert_rows_equal(
        result.records.read(), [(MONDAY, key, 1, 1, True), (MONDAY, key, 3, None, None)]
    )
    [rejected] = result.rejected.read().collect()
    assert (rejected.file_key, rejected.record_no, rejected.bad_column) == (key, 2, "n")
    assert rejected.original == {"ok": "y", "n": "12.5", "more": "b"}
    assert_rows_equal(
        result.broken_files.read(), [(MONDAY, malformed_key, LONG_RECORD)]
    )

    result = load_typed(
        spark, feed({key: "n\n1", malformed_key: "n\n2"}), str(out), "n int, ok boolean"
    )
    tables = (result.records, result.rejected, result.broken_files)
    assert [table.read().count() for table in tables] == [2, 0, 0]


def test_feed_mart_deduplicates_flights_and_reports_skipped_input(spark, feed, out):
    header = "flight_number,departure_time,reported_at,departure_airport,status\n"
    files = {
        f"{MONDAY}/1": header
        + "F1,2024-01-15 23:00:00,2024-01-15 22:00:00,AAA,delayed\nF2,soon",
        f"{TUESDAY}/1": header
        + "F1,2024-01-16T02:00:00+03:00,2024-01-15 22:00:00Z,AAA,departed",
        f"{TUESDAY}/2": MALFORMED_CSV,
    }
    airports_df = create_df(spark, AIRPORT_SCHEMA, [("large", "Alpha", "R-1", "AAA")])
    mart = publish_from_feed(
        feed(files), airports_df, str(out / "mart"), str(out / "broken")
    )
    expected = [(MONDAY, "AAA", "large", "Alpha", "R-1", "departed", 1)]
    assert_rows_equal(mart.table.read().drop("loaded_dttm"), expected)
    assert (mart.skipped_records, mart.broken_files) == (1, 1)
    quarantine_df = quarantine_table(spark, str(out / "broken")).read()
    assert_rows_equal(quarantine_df, [(TUESDAY, f"{TUESDAY}/2", LONG_RECORD)])


@pytest.mark.parametrize("rewrite", [deduplicate, refile_by_departure])
def test_rewrites_preserve_extra_columns_and_overwrite_output(
    spark, tmp_path, out, rewrite
):
    for day in (MONDAY, TUESDAY):
        content = f"message_id,departure_time,meal\n1,{day} 10:00:00,soup"
        splits = read_file_splits(
            spark, write_feed(tmp_path / str(day), {f"{day}/1.csv": content})
        )
        table = rewrite(splits, str(out))
    [record] = table.read().collect()
    assert (record.ds, record.extra_fields) == (TUESDAY, {"meal": "soup"})
