"""Tests for parsing whole CSV files and file splits. All data, valid or malformed, is synthetic."""

import csv
import io
import random
from collections import defaultdict
from datetime import date
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightloom.errors import MalformedFileError, NoDataFilesError
from flightloom.plans.feed.compaction import read_feed
from flightloom.session import session_settings
from flightloom.sinks.csv import csv_text, write_csv
from flightloom.sources import records
from flightloom.sources.csv import read_csv
from flightloom.sources.feed import list_files, read_files
from flightloom.sources.pieces import PIECE_SETTING, read_file_splits
from tests import plain_csv
from tests.helpers import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    to_normalized_tuples,
    write_feed,
)
from tests.odd_tables import REMARKS
from tests.plain_csv import BOM

DAY = date(2024, 1, 15)


def parse(spark, bodies):
    files_df = create_df(
        spark, "text string", [(body,) for body in bodies]
    ).repartition(4)
    return records.parse_files(files_df.withColumn("body", F.col("text")))


def as_csv(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def random_csv_body(rng: random.Random) -> str:
    fields = [
        "a",
        "",
        "bb",
        'in"side',
        'end"',
        '"x,y"',
        '"l1\nl2"',
        '"\n\n\n"',
        '"q""\n"",\n"',
    ]
    fields += [
        '""',
        '"\r\n"',
        "é\N{AIRPLANE DEPARTURE}",
        BOM,
        '"' + "long\n" * 12 + '"',
        '",\n"',
    ]
    malformed_fields = ['"open', '"x"y', "a,b,c,d"]
    lines = [
        ",".join(
            rng.choice(malformed_fields if rng.random() < 0.01 else fields)
            for _ in range(width)
        )
        for width in [3, *rng.choices([0, 1, 2, 3, 3], k=rng.randrange(25))]
    ]
    prefix = rng.choice(["", "", BOM, BOM * 2, "\n" * 40])
    return (
        prefix
        + rng.choice(["\n", "\r\n", "\r"]).join(lines)
        + rng.choice(["", "\n", "\n" * 40])
    )


def test_parser_matches_reference_on_short_and_random_inputs(spark):
    bodies = [
        "".join(chars) for size in range(7) for chars in product('a,"\n\r', repeat=size)
    ]
    rng = random.Random(1)
    bodies += [random_csv_body(rng) for _ in range(300)]
    for text, header, rows in to_normalized_tuples(
        parse(spark, bodies).select("text", "header", "records")
    ):
        assert (header, rows) == (plain_csv.parse(text) or (None, None)), repr(text)


def test_malformed_files_report_error_reason(spark):
    expected = {
        BOM + "\r\n": records.NO_HEADER,
        'a\n"1': records.BAD_QUOTES,
        'a\n"1" ': records.BAD_QUOTES,
        "a,b\n1,2,": records.LONG_RECORD,
        "a,b\n1": None,
    }
    assert (
        dict(to_normalized_tuples(parse(spark, expected).select("text", "fault")))
        == expected
    )


def test_blank_and_duplicate_headers_get_unique_names(spark):
    [(header,)] = to_normalized_tuples(
        parse(spark, ["a,a.1,a,,A,Unnamed: 3"]).select("header")
    )
    assert header == ["a", "a.1", "a.2", "Unnamed: 3", "A", "Unnamed: 3.1"]


def test_long_fields_and_rows_do_not_cause_stack_overflow(spark):
    rows = [[f"c{n}" for n in range(5000)], ['",\n' * 100_000, *["x,y"] * 4999]]
    assert to_normalized_tuples(parse(spark, [as_csv(rows)]).select("records")) == [
        (rows[1:],)
    ]


def test_csv_text_round_trips_parsed_records(spark):
    texts = [text for text in REMARKS if text and text != "NA"]
    body = as_csv([[BOM + "only"], *zip(texts), ["NA"]], quoting=csv.QUOTE_ALL)
    [(text,)] = to_normalized_tuples(
        parse(spark, [body]).select(csv_text(F.col("header"), F.col("records")))
    )
    assert plain_csv.parse(text) == ([BOM + "only"], [[text] for text in [*texts, ""]])


@pytest.mark.parametrize("piece_bytes", [11, 64])
def test_combined_splits_match_whole_file_parse(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    bodies = [random_csv_body(rng) for _ in range(piece_bytes)]
    bodies += [
        "\n" * 99,
        "only,a,header" + "\n" * 99,
        'a\n"never closed\n' + "1\n" * 50,
    ]
    feed = {f"{DAY}/part {n}.csv": body for n, body in enumerate(bodies)}
    with session_settings(spark, {PIECE_SETTING: str(piece_bytes)}):
        splits = read_file_splits(spark, write_feed(tmp_path, feed)).collect()

    splits_by_file = defaultdict(list)
    for split in sorted(splits, key=lambda split: split.records_before):
        splits_by_file[split.file_key].append(split)
    assert splits_by_file.keys() == feed.keys() and len(splits) > 1.5 * len(feed)
    for key, file_splits in splits_by_file.items():
        expected = plain_csv.parse(feed[key])
        assert [split.records_before for split in file_splits].count(0) == 1
        if expected is None:
            [split] = file_splits
            assert split.fault and split.header is None and split.record_count is None
            continue
        header, rows = expected
        assert [row for split in file_splits for row in split.records] == rows
        for split in file_splits:
            assert (split.fault, split.header, split.record_count) == (
                None,
                header,
                len(rows),
            )
            assert split.records == rows[split.records_before :][: len(split.records)]


def test_splits_stay_small_when_boundaries_fall_inside_quotes(spark, tmp_path):
    body = as_csv([["n", "note"], *([n, "line\n" * 20] for n in range(300))])
    with session_settings(spark, {PIECE_SETTING: "2000"}):
        splits_df = read_file_splits(
            spark, write_feed(tmp_path, {f"{DAY}/a.csv": body})
        )
        sizes = [
            size
            for (size,) in to_normalized_tuples(splits_df.select(F.size("records")))
        ]
    assert sum(sizes) == 300 and max(sizes) <= 20


@pytest.mark.usefixtures("any_size")
def test_invalid_utf8_fails_only_affected_file(spark, tmp_path):
    valid_body = b"a\n" + b"1\n" * 500
    feed = {f"{DAY}/bad.csv": valid_body + b"\xff\n", f"{DAY}/text.csv.gz": valid_body}
    splits_df = read_file_splits(spark, write_feed(tmp_path, feed))
    assert_rows_equal(
        splits_df.select("fault", "record_count"),
        [(records.NOT_UTF8, None), (None, 500)],
    )


def test_read_feed_matches_pandas_read_csv_and_concat(spark, tmp_path):
    bodies = [
        'id,share,note,ok\r\n1,0.5,"a ""q"", b",True\r\n007,2,NA,False\r\n',
        as_csv(
            [
                ["note", "id", "note", "", "ok"],
                [" two\nlines", 3, "12D", "2024-01-15", "TRUE"],
            ]
        ),
        as_csv([["ok", "id", "share"], ["false", 4], ["true", 4, "n/a"]]),
    ]
    expected_pdf = pd.concat([pd.read_csv(io.StringIO(body)) for body in bodies])
    root = write_feed(
        tmp_path, {f"{DAY}/{n}.csv": body for n, body in enumerate(bodies)}
    )
    df = read_feed(spark, root, [DAY]).drop("ds")
    assert df.columns == list(expected_pdf.columns)
    assert [dtype for _, dtype in df.dtypes[:4]] == [
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    normalized_pdf = expected_pdf.astype(object).where(expected_pdf.notna(), None)
    assert_rows_equal(df, normalized_pdf.itertuples(index=False, name=None))


def test_read_feed_raises_on_malformed_or_missing_files(spark, tmp_path):
    root = write_feed(tmp_path, {f"{DAY}/a.csv": "a\n1,2"})
    with pytest.raises(MalformedFileError, match="a.csv"):
        read_feed(spark, root)
    with pytest.raises(NoDataFilesError):
        read_feed(spark, root, [date(2024, 1, 16)])


@pytest.mark.parametrize("spelling", ["{}", "{}/", "file://{}"])
def test_list_files_returns_data_files_with_exact_keys(spark, tmp_path, spelling):
    data_keys = [
        f"{DAY}/{name}"
        for name in ("a b+c%20.csv", "deep/er/к=я", "[x]*?.txt", "12:30.csv")
    ]
    ignored_keys = [
        f"{DAY}/{name}" for name in ("_SUCCESS", ".a", "_tmp/a", "_a=1")
    ] + [f"{DAY}_old/a"]
    feed = dict.fromkeys(data_keys + ignored_keys, "é") | {f"{DAY}/empty.csv": ""}
    root = spelling.format(write_feed(tmp_path / "a feed [é] 100%", feed))
    assert_rows_equal(
        list_files(spark, root).drop("modified_at"),
        [(key, DAY, 2) for key in data_keys],
    )


def test_splitting_large_files_preserves_file_keys(spark, tmp_path, any_store):
    keys = [f"{DAY}/{name}" for name in ("a b+c%20.csv", "deep/er/к=я", "[x]*?.txt")]
    feed = dict.fromkeys(keys, "a\n" + "1\n" * 40) | {f"{DAY}/b._COPYING_": "a\n1"}
    with session_settings(spark, {PIECE_SETTING: "50"}):
        splits_df = read_file_splits(
            spark, any_store(write_feed(tmp_path / "a [feed]", feed))
        )
    counts_df = splits_df.groupBy("file_key").agg(
        F.count("*"), F.sum(F.size("records"))
    )
    assert_rows_equal(
        counts_df, [*((key, 2, 40) for key in keys), (f"{DAY}/b._COPYING_", 1, 1)]
    )


def test_newest_only_reads_data_file_with_max_key_per_day(spark, tmp_path, any_store):
    latest_files = {f"{DAY}/z/я.csv": "1", "2024-01-16/b._COPYING_": "2"}
    ignored_keys = [f"{DAY}/{name}" for name in ("z.csv", "z/z.csv", "zz/_SUCCESS")] + [
        "2024-01-16/a"
    ]
    empty_files = dict.fromkeys([f"{DAY}/zzz.csv", "2024-01-17/a"], "")
    root = any_store(
        write_feed(
            tmp_path / "feed",
            latest_files | dict.fromkeys(ignored_keys, "999") | empty_files,
        )
    )
    files_df = read_files(spark, root, newest_only=True)
    assert files_df.dtypes == read_files(spark, root).dtypes
    assert_rows_equal(files_df.select("file_key", "body"), latest_files.items())
    assert_rows_equal(
        read_files(spark, root, [date(2024, 1, 17)], newest_only=True), []
    )


def test_filtered_out_files_are_not_opened(spark, tmp_path, capsys):
    files_df = read_files(
        spark, write_feed(tmp_path, {f"{DAY}/a": "1", "2024-01-16/b": "2"})
    )
    assert "content" not in get_physical_plan(files_df.drop("body"), capsys)
    (tmp_path / "2024-01-16/b").unlink()
    for predicate in (F.col("ds") == DAY, F.col("file_key") == f"{DAY}/a"):
        assert_rows_equal(files_df.where(predicate).select("body"), [("1",)])


@pytest.mark.usefixtures("new_york")
def test_plain_csv_round_trip(spark, tmp_path):
    schema = "n int, at timestamp, remark string"
    texts = REMARKS + [
        "".join(chars) for chars in product('a,"\n\r\\ \0#' + BOM, repeat=3)
    ]
    rows = [(n, at("2024-11-03 06:30:00.000001"), text) for n, text in enumerate(texts)]
    write_csv(create_df(spark, schema, rows), str(tmp_path / "out"))
    expected = [
        (n, timestamp, None if text in ("", "NA") else text)
        for n, timestamp, text in rows
    ]
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), schema), expected)
