"""Validate reports that have no SQL equivalent against brute-force results or held-out data."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightloom.plans.airports import forecast, peers, queries, summaries
from flightloom.plans.feed.compaction import compact_days, read_compacted
from flightloom.plans.feed.matching import match_columns
from flightloom.plans.flights import risk
from flightloom.plans.flights.queries import flight_disruption_risk
from flightloom.sources.pieces import read_file_splits
from flightloom.sources.tables import load_table
from flightloom.storage import get_shared_dir
from tests.helpers import (
    assert_rows_equal,
    at,
    create_df,
    read_table_rows,
    to_normalized_tuples,
    write_feed,
)

CUTOFF = at("2026-01-01")
FORECAST_START = date(2026, 1, 18)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir, new_york):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


@pytest.fixture
def flights(data_dir):
    return read_table_rows(data_dir, "flights")


def values(flights, *columns):
    return [tuple(flight[name] for name in columns) for flight in flights]


def count_routes(flights) -> Counter:
    def is_iata_code(code):
        return code and len(code) == 3 and all("A" <= letter <= "Z" for letter in code)

    pairs = values(flights, "departure_airport", "arrival_airport")
    return Counter(
        (a, b) for a, b in pairs if a != b and is_iata_code(a) and is_iata_code(b)
    )


def test_route_rank_matches_dense_power_iteration(spark, data_dir, flights):
    routes = count_routes(flights)
    codes = sorted({airport for route in routes for airport in route})
    adjacency = np.array([[routes[origin, dest] for dest in codes] for origin in codes])
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.full(len(codes), 1 / len(codes))
    for _ in range(20):
        scores = 0.15 / len(codes) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    airports, actual, *totals = zip(
        *sorted(queries.airport_route_rank(spark, data_dir).collect())
    )
    assert list(airports) == codes and actual == pytest.approx(scores, rel=1e-9)
    assert np.array_equal(totals, [adjacency.sum(axis=1), adjacency.sum(axis=0)])


def test_route_networks_match_breadth_first_search(spark, data_dir, flights):
    neighbours = defaultdict(set)
    departures = Counter()
    expected = {}
    for (origin, dest), count in count_routes(flights).items():
        neighbours[origin].add(dest)
        neighbours[dest].add(origin)
        departures[origin] += count
    for hub in sorted(neighbours, key=lambda airport: (-departures[airport], airport)):
        if hub in expected:
            continue
        hops, queue = {hub: 0}, [hub]
        for airport in queue:
            unvisited = neighbours[airport] - hops.keys()
            hops |= dict.fromkeys(unvisited, hops[airport] + 1)
            queue.extend(unvisited)
        expected |= {
            code: (code, hub, len(hops), count) for code, count in hops.items()
        }
    assert_rows_equal(queries.route_networks(spark, data_dir), expected.values())


def test_aircraft_estimates_are_within_tolerance(spark, data_dir, flights):
    tail_numbers = defaultdict(list)
    departures = values(flights, "departure_airport", "departure_time", "tail_number")
    for airport, ts, tail_number in departures:
        for period in (f"{ts:%Y%m}", "all") if ts and tail_number is not None else ():
            tail_numbers[airport, period].append(tail_number)
    actual = to_normalized_tuples(queries.approx_aircraft_counts(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in tail_numbers.items()
    }
    for airport, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(tail_numbers[airport, period])), rel=0.03
        )


def test_aircraft_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    row_id = F.col("id")
    unique_df = spark.range(30_000).select(
        F.timestamp_seconds(row_id % 20 * 86_400).alias("departure_time"),
        F.floor(F.log2(row_id + 1)).cast("string").alias("departure_airport"),
        row_id.cast("string").alias("tail_number"),
    )
    duplicated_df = unique_df.union(
        unique_df.where(F.col("tail_number").endswith("7"))
    ).repartition(5)
    expected_df, actual_df = (
        summaries.aircraft_by_period(summaries.summarize_aircraft(df, str(path)).read())
        for df, path in (
            (unique_df, tmp_path / "once"),
            (duplicated_df, tmp_path / "repeated"),
        )
    )
    assert_rows_equal(
        actual_df.drop("flight_count"),
        to_normalized_tuples(expected_df.drop("flight_count")),
    )


def test_busy_routes_include_all_heavy_hitters_with_bounded_error(
    spark, data_dir, flights
):
    pairs = values(flights, "departure_airport", "arrival_airport")
    exact_counts = Counter(pair for pair in pairs if None not in pair)
    actual = to_normalized_tuples(queries.approx_busy_routes(spark, data_dir))
    busy_routes = {
        route
        for route, count in exact_counts.items()
        if count >= 0.0035 * exact_counts.total()
    }
    assert busy_routes and busy_routes <= {row[:2] for row in actual}
    for origin, dest, estimate, total in actual:
        assert total == exact_counts.total() and estimate >= 0.003 * total
        assert (
            0
            <= exact_counts[origin, dest] - estimate
            <= total / summaries.ROUTES_PER_DAY
        )


def test_summary_size_is_bounded_for_high_cardinality_input(spark, tmp_path):
    row_id = F.col("id").cast("string")
    flights_df = spark.range(200_000).select(
        F.lit(CUTOFF).alias("departure_time"),
        F.lit("AAA").alias("departure_airport"),
        F.when(F.col("id") < 1000, "BBB").otherwise(row_id).alias("arrival_airport"),
        row_id.alias("tail_number"),
    )
    [summary] = (
        summaries.summarize_routes(flights_df, str(tmp_path / "routes"))
        .read()
        .collect()
    )
    assert summary.routes == [("AAA", "BBB", 1000)]
    sketches_df = summaries.summarize_aircraft(
        flights_df, str(tmp_path / "aircraft")
    ).read()
    assert len(sketches_df.first().aircraft) < 17_000
    estimate = summaries.aircraft_by_period(sketches_df).first().aircraft_estimate
    assert estimate == pytest.approx(200_000, rel=0.03)


def test_delay_quantiles_have_bounded_rank_error(spark, data_dir, flights):
    delays = defaultdict(list)
    departures = values(flights, "departure_time", "departure_airport", "delay_minutes")
    for ts, airport, delay in departures:
        if ts and delay is not None:
            delays[f"{ts:%Y%m}", airport].append(delay)
    actual = to_normalized_tuples(queries.approx_delay_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in delays.items()
    }
    for month, airport, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert (
                estimate
                in sorted(delays[month, airport])[max(min_rank, 1) - 1 : max_rank]
            )


def test_airports_are_assigned_to_nearest_centroid(spark, data_dir, flights):
    statuses_by_airport = defaultdict(list)
    for airport, status in values(flights, "departure_airport", "status"):
        statuses_by_airport[airport].append(status)
    expected = {
        airport: tuple(
            statuses.count(s) / len(statuses)
            for s in ("delayed", "cancelled", "diverted")
        )
        for airport, statuses in statuses_by_airport.items()
        if airport is not None and len(statuses) >= peers.MIN_FLIGHTS
    }
    actual = queries.airport_profile_groups(spark, data_dir).collect()
    assert {row[0]: row[1:4] for row in actual} == expected
    points = np.array([row[1:4] for row in actual])
    labels = np.array([row[4] for row in actual])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(distances.argmin(axis=1), labels)
    assert (
        distances.min(axis=1).sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "statuses", [["delayed"] * 3, ["arrived", "delayed", "delayed"]]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, statuses):
    rows = [(str(n), status) for n, status in enumerate(statuses)] * peers.MIN_FLIGHTS
    clusters_df = peers.cluster_airports(
        create_df(spark, "departure_airport string, status string", rows)
    )
    assert {row.group_no for row in clusters_df.collect()} == set(
        range(len(set(statuses)))
    )


def test_backtest_reports_actual_counts_without_data_leakage(spark, data_dir, flights):
    departures = values(flights, "departure_airport", "departure_time")
    counts = Counter(
        (code, ts.date()) for code, ts in departures if ts and code is not None
    )
    days = [FORECAST_START + timedelta(days=n) for n in range(14)]
    expected = [
        (code, day, counts[code, day], counts[code, days[n % 7] - timedelta(weeks=1)])
        for code in {code for code, day in counts if day < FORECAST_START}
        for n, day in enumerate(days)
    ]
    backtest_df = queries.airport_volume_forecast(spark, data_dir)
    assert_rows_equal(backtest_df.drop("forecast_count"), expected)
    train_df = load_table(spark, data_dir, "flights").where(
        F.col("departure_time") < at("2026-01-18")
    )
    forecast_df = forecast.backtest_volume(train_df, FORECAST_START).where(
        "forecast_count >= 0"
    )
    assert_rows_equal(
        forecast_df.drop("actual_count"),
        to_normalized_tuples(backtest_df.drop("actual_count")),
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root):
    rows = queries.airport_volume_forecast(spark, str(data_root / "sf0.1")).collect()
    squared_error = sum((row.forecast_count - row.actual_count) ** 2 for row in rows)
    assert squared_error <= 0.8 * sum(
        (row.last_week_count - row.actual_count) ** 2 for row in rows
    )


def test_risk_report_scores_all_holdout_flights_and_saves_metrics(spark, odd_dir):
    risks_df = flight_disruption_risk(spark, odd_dir)
    metrics_paths = Path(get_shared_dir(spark)).glob("risk-*/quality.json")
    metrics = json.loads(
        max(metrics_paths, key=lambda path: path.stat().st_mtime).read_text()
    )
    assert metrics == pytest.approx(
        vars(risk.evaluate_risk_scores(risks_df)), abs=0.002
    )
    scored_df = risks_df.where("risk BETWEEN 0 AND 1").drop("risk")
    all_flights = values(read_table_rows(odd_dir, "flights"), *scored_df.columns)
    assert_rows_equal(
        scored_df, [row for row in all_flights if row[1] and row[1] >= CUTOFF]
    )


def test_risk_model_ranks_holdout_flights_without_labels(spark, data_root, tmp_path):
    flights_df = load_table(spark, str(data_root / "sf0.01"), "flights")
    model_path = str(tmp_path / "model")
    risk.train_risk_model(
        flights_df.where(F.col("departure_time") < CUTOFF), model_path
    )
    holdout_df = flights_df.where(
        (F.col("departure_time") >= CUTOFF) & F.isnotnull("status")
    ).select(
        "departure_time",
        "departure_airport",
        "airline",
        F.col("status").alias("outcome"),
    )
    scored_df = risk.score_flights(holdout_df, model_path).withColumnRenamed(
        "outcome", "status"
    )
    scored_pdf = pd.DataFrame(
        scored_df.select("status", "risk").collect(), columns=["status", "risk"]
    )
    is_disrupted = scored_pdf.status.isin(["delayed", "cancelled"])
    auc = (
        scored_pdf.risk.rank()[is_disrupted].mean() - (is_disrupted.sum() + 1) / 2
    ) / (~is_disrupted).sum()
    assert auc >= 0.65
    assert risk.evaluate_risk_scores(scored_df).area_under_roc == pytest.approx(
        auc, abs=0.002
    )


def test_renamed_columns_are_matched_and_aligned(spark, tmp_path):
    rng = random.Random(5)
    codes = [letter * 3 for letter in "ABCDEFGH"]
    routes = {f"QX{number}": rng.sample(codes, 2) for number in range(40)}

    def generate_records(count):
        flight_numbers = rng.choices(list(routes), k=count)
        return [
            (n, *routes[n], rng.choice(["delayed", "arrived"])) for n in flight_numbers
        ]

    def to_csv(header, rows):
        return "\n".join([header, *map(",".join, rows)])

    # In the synthetic file, the renamed airport columns share the same codes and swap positions.
    records = generate_records(60)
    meals = ["soup", "fish"]
    reordered = [
        (n, dest, origin, rng.choice(meals), status)
        for n, origin, dest, status in records
    ]
    standard_header = "flight_number,departure_airport,arrival_airport,status"
    feed = {
        f"2024-01-0{day}/a.csv": to_csv(standard_header, generate_records(200))
        for day in (1, 2)
    }
    feed["2024-01-03/a.csv"] = to_csv("flight_number,to,from,meal,", reordered)
    root = write_feed(tmp_path / "feed", feed)
    out = str(tmp_path / "out")

    matches_df = match_columns(read_file_splits(spark, root))
    assert dict(
        to_normalized_tuples(matches_df.select("column_name", "matched_column"))
    ) == {
        "to": "arrival_airport",
        "from": "departure_airport",
        "meal": None,
        "Unnamed: 4": "status",
    }
    compact_days(spark, root, out, [date(2024, 1, 3)], align=True)
    schema = ", ".join(f"{name} string" for name in standard_header.split(","))
    assert_rows_equal(read_compacted(spark, out, schema).drop("ds"), records)
