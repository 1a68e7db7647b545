"""Column expressions for airport codes and flight statuses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUSES = ("scheduled", "delayed", "departed", "arrived", "cancelled", "diverted")


def is_disrupted() -> Column:
    """Check whether the status is exactly ``delayed`` or ``cancelled``; null for a null status."""
    return F.col("status").isin("delayed", "cancelled")


def count_status(status: str) -> Column:
    """Count the rows with exactly this status, aliased as ``<status>_count``."""
    return F.count_if(F.col("status") == status).alias(f"{status}_count")


def is_route() -> Column:
    """Check whether the two airport codes differ and are each three uppercase ASCII letters."""
    origin = F.col("departure_airport")
    destination = F.col("arrival_airport")
    code_pattern = r"\A[A-Z]{3}\z"
    return (
        origin.rlike(code_pattern)
        & destination.rlike(code_pattern)
        & (origin != destination)
    )


def clean_code(code: Column | str) -> Column:
    """Trim spaces from a code and uppercase its ASCII letters; return null if empty."""
    return F.nullif(
        F.translate(F.trim(code), ascii_lowercase, ascii_uppercase), F.lit("")
    )


def clean_status(status: Column | str) -> Column:
    """Trim spaces from a status and lowercase its ASCII letters; return null if empty."""
    return F.nullif(
        F.translate(F.trim(status), ascii_uppercase, ascii_lowercase), F.lit("")
    )
