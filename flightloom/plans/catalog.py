"""Registry of the reports that run on a directory of tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from flightloom.plans.airports import queries as airports
from flightloom.plans.feed import queries as feed
from flightloom.plans.flights import queries as flights
from flightloom.plans.mart import queries as mart

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports(*modules: ModuleType) -> dict[str, Report]:
    """Return the modules' public functions by name, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = discover_reports(feed, mart, flights, airports)
