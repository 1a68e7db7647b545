"""Select each flight's latest update from the change log and apply it to the flight's rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.operators.joins import lookup_join

CHANGE_ORDER = ("changed_at", "update_id")
CHANGED_COLUMNS = ("departure_time", "departure_airport", "status", "delay_minutes")

_CHANGE = (*CHANGE_ORDER, "is_deleted", *CHANGED_COLUMNS)


def latest_update() -> Column:
    """Return an aggregate that selects the group's latest update as a struct named ``change``."""
    return F.max(F.struct(*_CHANGE)).alias("change")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest ``change`` per flight, regardless of redeliveries or arrival order."""
    return updates.groupBy("flight_id").agg(latest_update())


def is_newer(change: Column) -> Column:
    """Check whether a change is newer than the row's last update, or the row was never updated."""
    version = F.struct(*(change[name].alias(name) for name in CHANGE_ORDER))
    return F.isnull("update_id") | (version > F.struct(*CHANGE_ORDER))


def apply_changes(flights: DataFrame, changes: DataFrame) -> DataFrame:
    """Update every row of a flight with all the values of its ``change``, including nulls.

    This also sets ``is_deleted``, so deleted flights are soft-deleted rather than dropped.
    """
    change = F.col("change")
    updated_columns = {
        name: F.nvl2(change, change[name], F.col(name)) for name in _CHANGE
    }
    return (
        lookup_join(flights, changes, ["flight_id"], "left")
        .withColumns(updated_columns)
        .drop("change")
    )
