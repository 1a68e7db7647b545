"""Parsing and type inference for CSV fields: nulls, integers, numbers, booleans and times.

Spark's built-in casts are too lenient for this (they accept ``12D`` as a number and ``y`` as a
boolean), so text must match a pattern before it is cast.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Strings that represent a missing value, matching the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INFERRED_TYPES = ("bigint", "double", "boolean", "string")

_INTEGER = r"[+-]?[0-9]++"
_SAFE_LONG = r"[+-]?[0-9]{1,18}+"
_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"[+-]?(?i:inf|infinity)"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = rf"{_DATE}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?"
_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

_PATTERNS = (
    (IntegralType, _INTEGER),
    (FractionalType, _NUMBER),
    (BooleanType, _BOOLEAN),
    (DateType, _DATE),
    (TimestampNTZType, _TIMESTAMP),
)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_missing(text: Column) -> Column:
    """Check whether the text is null or a null token. Never returns null."""
    return F.coalesce(text.isin(*NULL_TOKENS), F.lit(True))


def present(text: Column) -> Column:
    """Replace null tokens with null, leaving other text unchanged."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_as(text: Column, data_type: DataType, infinities: bool = False) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid for that type.

    Timestamps without an offset are treated as UTC, regardless of the session time zone. With
    ``infinities``, ``inf`` and ``Infinity`` are also accepted as doubles.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        with_offset = F.when(_matches_pattern(text, _TIMESTAMP + _OFFSET), text)
        return with_offset.when(
            _matches_pattern(text, _TIMESTAMP), F.concat(text, F.lit("Z"))
        ).try_cast(data_type)
    if infinities and isinstance(data_type, DoubleType):
        return F.when(
            _matches_pattern(text, f"(?:{_NUMBER}|{_INFINITY})"), text
        ).try_cast(data_type)
    for type_class, pattern in _PATTERNS:
        if isinstance(data_type, type_class):
            return F.when(_matches_pattern(text, pattern), text).try_cast(data_type)
    raise TypeError(f"a CSV field cannot hold {data_type.simpleString()}")


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value from ``source_type`` to ``target_type``; return null if it does not fit."""
    if source_type == target_type:
        return value
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # At 2 ** 53 and above, a double may have been rounded from a different integer.
        return F.when(
            (value == F.rint(value)) & (F.abs(value) < 2**53),
            value.try_cast(target_type),
        )
    return parse_as(value.cast("string"), target_type)


def infer_narrowest_type(records: Column, field_index: Column) -> Column:
    """Infer the narrowest type name for a field across all records; null if it is always missing.

    Each type check short-circuits on the first mismatch, so string columns are cheap to check.
    """
    null_pattern = "|".join(map(re.escape, NULL_TOKENS))

    def all_match(
        pattern: str, fallback_check: Callable[[Column], Column] | None = None
    ) -> Column:
        def field_matches(fields: Column) -> Column:
            text = F.coalesce(F.get(fields, field_index), F.lit(""))
            matches = _matches_pattern(text, f"(?:{pattern}|{null_pattern})")
            return matches | fallback_check(text) if fallback_check else matches

        return F.forall(records, field_matches)

    def is_long(text: Column) -> Column:
        return parse_as(text, LongType()).isNotNull()

    return (
        F.when(all_match(""), None)
        .when(all_match(_SAFE_LONG, is_long), "bigint")
        .when(all_match(_NUMBER), "double")
        .when(all_match(_BOOLEAN), "boolean")
        .otherwise("string")
    )


def widest_type(type_name: Column) -> Column:
    """Aggregate `infer_narrowest_type` results into a common type; ``string`` if all are null."""
    return (
        F.when(F.every(type_name == "bigint"), "bigint")
        .when(F.every(type_name.isin("bigint", "double")), "double")
        .when(F.every(type_name == "boolean"), "boolean")
        .otherwise("string")
    )
