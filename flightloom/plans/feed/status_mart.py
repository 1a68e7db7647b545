"""Build the status mart directly from the feed, for use when the warehouse lags behind it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.plans.feed.folding import (
    FeedTable,
    aggregate_flight_messages,
    report_order,
)
from flightloom.plans.mart.publishing import publish_mart
from flightloom.sources.pieces import read_file_splits


def publish_from_feed(
    source: str,
    airports: DataFrame,
    destination: str,
    quarantine_path: str,
    loaded_at: datetime | None = None,
) -> FeedTable:
    """Rebuild the mart from the feed, counting each flight once under its latest status.

    A flight's messages can be in any date partition, so the whole feed is read. Records missing
    the flight number or either timestamp are skipped. Malformed files are listed in
    ``quarantine_path``.
    """
    parsed = read_file_splits(airports.sparkSession, source)
    aggregations = {
        "last": F.max_by(F.struct("departure_airport", "status"), report_order())
    }
    detail_schema = "departure_airport string, status string"
    flights, *excluded = aggregate_flight_messages(
        parsed, detail_schema, aggregations, quarantine_path
    )
    flights = flights.select("departure_time", "last.*")
    return FeedTable(
        publish_mart(flights, airports, destination, loaded_at=loaded_at), *excluded
    )
