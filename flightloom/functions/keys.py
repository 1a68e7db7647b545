"""Helpers for parsing feed object keys and building output keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from flightloom.functions.values import parse_as


def file_name(key: Column | str) -> Column:
    """Return the key's last path segment."""
    return F.substring_index(key, "/", -1)


def key_day(key: Column) -> Column:
    """Parse the key's top-level directory as a date; return null if it is not exactly a date."""
    return parse_as(F.regexp_extract(key, r"\A([^/]*)/", 1), DateType())


def is_hidden(key: Column) -> Column:
    """Check whether any segment is empty or starts with ``_`` or ``.`` (markers, partial files)."""
    return key.rlike(r"(?:\A|/)(?:[_./]|\z)")


def dataset_prefix(namespace: str, dataset: str) -> str:
    """Return the key prefix for a team's dataset. Dots in the namespace become underscores."""
    if not namespace or "/" in namespace:
        raise ValueError(f"a namespace must be a single folder name, not {namespace!r}")
    return f"users/{namespace.replace('.', '_')}/{dataset}"


def output_key(namespace: str, dataset: str, *parts: Column | str) -> Column:
    """Build an object key from the dataset prefix and the given columns."""
    return F.concat_ws("/", F.lit(dataset_prefix(namespace, dataset)), *parts)
