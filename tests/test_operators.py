"""Test filters, sorts, unions, joins, windows and medians against pandas or plain Python."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightloom.operators import relational, sequences
from flightloom.operators.joins import (
    BROADCAST_SETTING,
    join_dimension,
    equi_join,
    lookup_join,
    salted_join,
)
from flightloom.operators.quantiles import compute_exact_medians
from flightloom.operators.skew import HOT_KEY_SETTING, find_hot_keys
from flightloom.session import session_settings, shuffle_partitions
from tests.helpers import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    to_normalized_tuples,
)

_BOUNDARY_TIMESTAMPS = [
    "2024-01-14 23:59:59.999999",
    "2024-01-15",
    "2024-01-15 23:59:59.999999",
    "2024-01-16",
]


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        to_normalized_tuples(df.select(F.spark_partition_id(), F.xxhash64("*") * 0))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def one_hot_key(spark):
    """Yield a DataFrame where 80% of rows share a key, with AQE off to preserve partitioning."""
    conf_overrides = {
        HOT_KEY_SETTING: "1000",
        BROADCAST_SETTING: "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    key = F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(1)
    with session_settings(spark, conf_overrides):
        yield spark.range(20_000, numPartitions=8).withColumn("k", key)


@pytest.mark.usefixtures("new_york")
@pytest.mark.parametrize(
    ("kind", "read"), [("timestamp", at), ("timestamp_ntz", datetime.fromisoformat)]
)
def test_intervals_are_half_open_in_utc(spark, kind, read):
    df = create_df(
        spark,
        f"n int, t {kind}",
        [*enumerate(map(read, _BOUNDARY_TIMESTAMPS)), (9, None)],
    )
    day = date(2024, 1, 15)

    def collect_ids(filtered_df):
        return sorted(n for (n,) in to_normalized_tuples(filtered_df.select("n")))

    assert collect_ids(relational.filter_interval(df, "t", day, date(2024, 1, 16))) == [
        1,
        2,
    ]
    assert collect_ids(relational.filter_interval(df, "t", day, day)) == []
    assert collect_ids(relational.filter_interval(df, "t")) == [0, 1, 2, 3]
    assert collect_ids(
        relational.filter_days(df, "t", [date(2024, 1, 14), date(2024, 1, 16)])
    ) == [0, 3]
    assert collect_ids(relational.filter_days(df, "t", [])) == []


def test_sorts_in_byte_order_with_nulls_last(spark):
    expected = [
        ("",),
        (" b",),
        ("B",),
        ("a",),
        ("ﬁ",),
        ("\N{AIRPLANE DEPARTURE}",),
        (None,),
    ]
    df = create_df(spark, "x string", reversed(expected))
    assert to_normalized_tuples(relational.sort_by(df, ["x"])) == expected
    assert to_normalized_tuples(relational.preview(df, order_by=["x"])) == expected[:5]


def test_union_aligns_columns_by_name_and_widens_types(spark):
    first_df = create_df(spark, "a bigint, `b.c` int, d bigint", [(1, 2, 3)] * 2)
    second_df = create_df(spark, "e boolean, d string, a double", [(True, "x", 1.5)])
    union_df = relational.union_all([first_df, second_df])
    assert union_df.dtypes == [
        ("a", "double"),
        ("b.c", "int"),
        ("d", "string"),
        ("e", "boolean"),
    ]
    assert_rows_equal(union_df, [(1.0, 2, "3", None)] * 2 + [(1.5, None, "x", True)])


_KEYED_ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(["A", "a", "A ", "", None]), st.integers(0, 2))
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(_KEYED_ROWS_STRATEGY, _KEYED_ROWS_STRATEGY)
def test_join_dimension_matches_pandas_merge(spark, fact_rows, dimension_rows):
    expected_pdf = pd.merge(
        pd.DataFrame(fact_rows, columns=["k", "v"], dtype=object),
        pd.DataFrame(dimension_rows, columns=["code", "v"], dtype=object),
        left_on="k",
        right_on="code",
        suffixes=("_f", "_d"),
    ).drop(columns="code")
    input_dfs = create_df(spark, "k string, v int", fact_rows), create_df(
        spark, "code string, v int", dimension_rows
    )
    joined_df = join_dimension(*input_dfs, "k", "code", ("_f", "_d"))
    assert joined_df.columns == list(expected_pdf.columns)
    assert_rows_equal(joined_df, expected_pdf.itertuples(index=False, name=None))


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, match_nulls):
    keys = [1] * 20 + [None] * 10 + [2] * 10 + [3, 4]
    left_df = create_df(
        spark, "k int, a int", [(k, n % 3) for n, k in enumerate(keys)]
    ).repartition(5)
    right_df = create_df(
        spark, "k bigint, b int", [(1, 1), (1, 1), (None, 2), (3, 3), (9, 4)]
    )
    unsalted_df = equi_join(left_df, right_df, ["k"], how, match_nulls)
    assert_rows_equal(
        salted_join(left_df, right_df, ["k"], how, match_nulls),
        to_normalized_tuples(unsalted_df),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, one_hot_key):
    right_df = spark.range(20_000).select(F.col("id").alias("k"))
    assert max_partition_fraction(equi_join(one_hot_key, right_df, ["k"])) > 0.8
    assert max_partition_fraction(salted_join(one_hot_key, right_df, ["k"])) < 0.35


@pytest.mark.parametrize(("length", "is_broadcast"), [(1_000, True), (3_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, capsys, length, is_broadcast
):
    note = F.struct(F.repeat(F.col("id").cast("string"), length).alias("text"))
    # Spark's size estimate ignores the filter, so it would never auto-broadcast this DataFrame.
    lookup_df = spark.range(100_000).where("id < 5").withColumn("note", note)
    with session_settings(spark, {BROADCAST_SETTING: "10KB"}):
        plan = get_physical_plan(
            lookup_join(spark.range(100_000), lookup_df, ["id"]), capsys
        )
    assert ("Broadcast" in plan) == is_broadcast


@pytest.mark.usefixtures("everything_is_large")
def test_hot_key_count_is_capped_at_shuffle_partitions(spark):
    df = spark.range(1000).select((F.col("id") % 50).alias("k"))
    assert len(find_hot_keys(df, ["k"])) == shuffle_partitions(spark)


@pytest.mark.usefixtures("any_size")
def test_sequence_window_functions_match_python_reference(spark):
    rng = random.Random(3)
    keys = ["hot"] * 60 + [None] * 30 + ["a", "a", "b"]
    rows = [
        (key, position, rng.choice([None, None, -2, 5, position]))
        for position, key in enumerate(keys)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < position]
        following = [v for k, p, v in rows if k == key and p > position]
        non_null = [v for v in [*preceding, value] if v is not None]
        aggregates = (
            (sum(non_null), max(non_null), min(non_null)) if non_null else (None,) * 3
        )
        expected.append(
            (
                key,
                position,
                value,
                [None, *preceding][-1],
                [*following, None][0],
                *aggregates,
            )
        )

    value = F.col("v")
    unordered_df = create_df(
        spark, "k string, p int, v int", rng.sample(rows, len(rows))
    )
    result = sequences.Sequences.of(unordered_df, ["k"], ["p"]).add(
        before=sequences.lag(value),
        after=sequences.lead(value),
        total=sequences.running_sum(value),
        most=sequences.running_max(value),
        least=sequences.running_min(value),
    )
    assert_rows_equal(result.rows, expected)


def test_sequences_spread_hot_key_across_partitions(one_hot_key):
    key_sequences = sequences.Sequences.of(one_hot_key, ["k"], ["id"])
    assert (
        max_partition_fraction(
            key_sequences.add(total=sequences.running_sum(F.col("id"))).rows
        )
        < 0.5
    )


@pytest.mark.usefixtures("any_size")
def test_medians_are_exact(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.choice([None, 7, n]))
        for n in range(300)
    ]
    rows += [("one", 5), ("two", 1), ("two", 4), ("none", None)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    expected = [
        (k, len(v), float(statistics.median(v)), max(v))
        for k, v in values_by_key.items()
    ]
    assert_rows_equal(
        compute_exact_medians(create_df(spark, "k string, v int", rows), ["k"], "v"),
        expected,
    )
