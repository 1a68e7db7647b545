"""Flight queries over a directory of tables. Queries that write use a new scratch directory."""

import json
import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightloom.operators.joins import join_dimension
from flightloom.operators.relational import filter_interval
from flightloom.plans.flights import delays, history, risk
from flightloom.plans.flights.changes import CHANGED_COLUMNS
from flightloom.plans.flights.store import FlightStore
from flightloom.sources.tables import load_table, load_tables
from flightloom.storage import HadoopFileSystem, join_path, create_scratch_dir

logger = logging.getLogger(__name__)


def flights_enrich_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to all dimension rows for its departure airport. Null keys never match."""
    flights, airports = load_tables(spark, data_dir, "flights", "airports")
    return join_dimension(
        flights.select(
            "flight_id", "departure_time", "departure_airport", "status", "remark"
        ),
        airports.select(
            "airport_id", "type", "name", "iso_region", "remark", "iata_code"
        ),
        left_on="departure_airport",
        right_on="iata_code",
        suffixes=("_flights", "_airports"),
        match_nulls=False,
    )


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights into a store, upsert late-arriving updates, and return the result."""
    flights, updates = load_tables(spark, data_dir, "flights", "flight_updates")
    store = FlightStore(spark, create_scratch_dir(spark, "flights"))
    store.load(flights)
    store.merge(updates)
    return store.read().select(
        "flight_id", *CHANGED_COLUMNS, "flight_number", "update_id"
    )


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of each flight."""
    return history.status_periods(load_table(spark, data_dir, "flight_updates"))


def status_day_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights entering, leaving and ending the day in each status, per day."""
    return history.count_day_end_statuses(load_table(spark, data_dir, "flight_updates"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flight status transitions and their durations."""
    return history.summarize_status_transitions(
        load_table(spark, data_dir, "flight_updates")
    )


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delayed leg back to the flight that started its aircraft's delay chain."""
    return delays.find_knock_on_chains(load_table(spark, data_dir, "flights"))


def flight_disruption_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Train the risk model on flights before ``cutoff`` and score those on or after it.

    Evaluation metrics are logged and saved next to the model as ``quality.json``.
    """
    flights = load_table(spark, data_dir, "flights")
    scratch_dir = create_scratch_dir(spark, "risk")
    model_path = join_path(scratch_dir, "model")
    risk.train_risk_model(
        filter_interval(flights, "departure_time", end=cutoff), model_path
    )
    scored = risk.score_flights(
        filter_interval(flights, "departure_time", cutoff), model_path
    )
    metrics_json = json.dumps(asdict(risk.evaluate_risk_scores(scored)))
    HadoopFileSystem(spark).write_text(
        join_path(scratch_dir, "quality.json"), metrics_json
    )
    logger.info("quality of the model in %s: %s", model_path, metrics_json)
    return scored.select("flight_id", "departure_time", "status", "risk")
