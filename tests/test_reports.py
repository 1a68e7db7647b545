"""Test reports that can be expressed in SQL against reference queries in DuckDB."""

import pytest

from flightloom.errors import NoTrainingDataError
from flightloom.plans.catalog import REPORTS
from flightloom.plans.flights import duckdb_sql as flights_sql
from flightloom.plans.flights.delays import delay_events, summarize_follow_ups
from flightloom.sources.tables import load_tables
from tests.helpers import assert_matches_sql

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def test_disruption_risk_raises_without_training_data(spark, empty_dir):
    with pytest.raises(NoTrainingDataError):
        REPORTS["flight_disruption_risk"](spark, empty_dir)


@pytest.mark.usefixtures("new_york", "any_size")
def test_summarize_follow_ups_matches_reference_sql(spark, odd_dir):
    events = delay_events(*load_tables(spark, odd_dir, "flights", "flight_updates"))
    assert_matches_sql(
        summarize_follow_ups(events), flights_sql.DELAY_FOLLOW_UPS, odd_dir
    )
