"""Tests for column expressions on timestamps, file keys, codes and CSV values."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, TimestampType

from flightloom.errors import PartialDayError
from flightloom.functions import flights, keys, times, values
from tests.helpers import at, create_df, to_normalized_tuples


def check(spark, input_type, expression, expected):
    """Assert that ``expression`` maps each key of ``expected`` to its value."""
    df = create_df(
        spark, f"x {input_type}", [(input_value,) for input_value in expected]
    )
    assert (
        dict(to_normalized_tuples(df.select("x", expression(F.col("x")).alias("y"))))
        == expected
    )


@pytest.mark.usefixtures("new_york")
class TestTimes:
    def test_to_utc_handles_dst_overlap(self, spark):
        utc_times = [datetime(2024, 11, 3, hour, 30, 0, 1) for hour in (5, 6)]
        check(
            spark,
            "timestamp",
            times.to_utc,
            {ts.replace(tzinfo=UTC): ts for ts in utc_times},
        )

    def test_timestamp_ntz_is_treated_as_utc_even_in_dst_gap(self, spark):
        dst_gap_ts = datetime(2024, 3, 10, 2, 30)
        late_night_ts = datetime(2024, 3, 10, 23, 30)
        check(spark, "timestamp_ntz", times.to_utc, {dst_gap_ts: dst_gap_ts})
        check(
            spark, "timestamp_ntz", times.utc_date, {late_night_ts: date(2024, 3, 10)}
        )

    def test_utc_date_changes_exactly_at_midnight(self, spark):
        expected = {
            at("2024-01-14 23:59:59.999999"): date(2024, 1, 14),
            at("2024-01-15 00:00:00"): date(2024, 1, 15),
            at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
            None: None,
        }
        check(spark, "timestamp", times.utc_date, expected)

    def test_date_keys_use_calendar_year(self, spark):
        check(
            spark, "date", times.day_key, {date(2024, 12, 30): "20241230", None: None}
        )
        check(spark, "date", times.month_key, {date(2024, 12, 30): "202412"})

    def test_load_timestamp_defaults_to_same_current_utc_time_for_all_rows(self, spark):
        [(loaded_at,)] = to_normalized_tuples(
            spark.range(100).select(times.load_timestamp()).distinct()
        )
        assert abs(loaded_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
            minutes=5
        )


def test_get_days_in_interval_accepts_equivalent_utc_midnight_bounds():
    days = times.get_days_in_interval(
        datetime.fromisoformat("2024-02-28 03:00+03:00"), date(2024, 3, 1)
    )
    assert days == [date(2024, 2, 28), date(2024, 2, 29)]


@pytest.mark.parametrize(
    "end", ["2024-01-16 00:00:01", "2024-01-16 00:00+01:00", "2024-01-14"]
)
def test_get_days_in_interval_rejects_invalid_bounds(end):
    with pytest.raises(PartialDayError):
        times.get_days_in_interval(date(2024, 1, 15), datetime.fromisoformat(end))


def test_key_day_requires_exact_date_directory(spark):
    invalid_keys = [
        "2026-01-03_old/a",
        "2026-02-30/a",
        "2026-1-3/a",
        "2026-01-03",
        "x/2026-01-03/a",
    ]
    expected = {"2026-01-03/late/a.csv": date(2026, 1, 3)} | dict.fromkeys(invalid_keys)
    check(spark, "string", keys.key_day, expected)


def test_is_hidden_checks_every_path_segment(spark):
    hidden_keys = dict.fromkeys(
        ["d/_SUCCESS", "d/.a.crc", "d/_tmp/a", "d//a", "d/a/", "/d/a"], True
    )
    check(spark, "string", keys.is_hidden, hidden_keys | {"d/a_b.c": False})


def test_output_key_joins_namespace_dataset_and_file_name(spark):
    def build_output_key(source_key):
        return keys.output_key("a.b.c", "copies", keys.file_name(source_key))

    check(
        spark,
        "string",
        build_output_key,
        {"d/e/part 1.CSV": "users/a_b_c/copies/part 1.CSV"},
    )
    with pytest.raises(ValueError, match="single folder name"):
        keys.dataset_prefix("../other", "copies")


def test_normalization_affects_only_spaces_and_ascii_letters(spark):
    check(
        spark, "string", flights.clean_code, {" abc ": "ABC", "äb\t": "äB\t", " ": None}
    )
    check(
        spark,
        "string",
        flights.clean_status,
        {" Delayed": "delayed", "Ä": "Ä", "": None},
    )


@pytest.mark.usefixtures("new_york")
@pytest.mark.parametrize(
    ("kind", "fitting", "others"),
    [
        (
            LongType(),
            {"007": 7, "+1": 1, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", " 1", "1\n", "١٢", "0x1F"],
        ),
        (
            DoubleType(),
            {"5.": 5.0, ".5": 0.5, "-5E-1": -0.5},
            ["12D", "1f", ".", "1e", "inf"],
        ),
        (BooleanType(), {"tRuE": True, "FALSE": False}, ["y", "1", "t", "true "]),
        (
            TimestampType(),
            {
                "2024-03-10 02:30:00": at("2024-03-10 02:30"),
                "2024-03-10T08:00:00.5+05:30": at("2024-03-10 02:30:00.5"),
                "2024-03-10T02:30:00Z": at("2024-03-10 02:30"),
            },
            [
                "2024-03-10",
                "2024-02-30 00:00:00",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:00+03",
            ],
        ),
    ],
)
def test_parse_as_uses_strict_parsing(spark, kind, fitting, others):
    expected = fitting | dict.fromkeys(others)
    check(spark, "string", lambda text: values.parse_as(text, kind), expected)


def test_null_tokens_require_exact_match(spark):
    non_null_values = {text: text for text in (" NA", "na", "Null", " ")}
    check(
        spark,
        "string",
        values.present,
        dict.fromkeys(values.NULL_TOKENS) | non_null_values,
    )


def test_type_inference_ignores_missing_values(spark):
    def infer_type(text):
        records = F.transform(F.split(text, ";"), lambda field: F.array(field))
        return values.infer_narrowest_type(records, F.lit(0))

    expected = {
        "1;;007;-1.#IND": "bigint",
        "9223372036854775807;+0000000000000000000001": "bigint",
        "1;9223372036854775808": "double",
        "1;.5;NaN": "double",
        "True;#N/A N/A": "boolean",
        "1;true": "string",
        "12D": "string",
        "2024-01-15": "string",
        "-1x#IND": "string",
        "NA;": None,
    }
    check(spark, "string", infer_type, expected)
