"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightloom.errors import PartialDayError

ONE_DAY = timedelta(days=1)
ONE_HOUR = timedelta(hours=1)

DayValue = date | str | None
"""A Spark date value. Dates outside the years 1 to 9999 are strings, and None represents null."""


def parse_day(text: str | None) -> DayValue:
    """The `Day` that Spark writes as ``text``, such as ``2026-01-03`` or ``+10000-01-01``."""
    try:
        return text and date.fromisoformat(text)
    except ValueError:
        return text


def get_run_date(run_at: datetime | None = None) -> date:
    """Return the UTC date of ``run_at``, which defaults to the current time."""
    return as_utc(run_at or datetime.now(UTC)).date()


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time(), UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def get_days_in_interval(start: date | datetime, end: date | datetime) -> list[date]:
    """List the dates in ``[start, end)``. Bounds must be UTC midnights with ``start <= end``."""
    start_utc, end_utc = as_utc(start), as_utc(end)
    if start_utc.time() != time() or end_utc.time() != time() or end_utc < start_utc:
        raise PartialDayError(
            f"[{start_utc}, {end_utc}) is not a range of whole UTC days"
        )
    return [
        start_utc.date() + offset * ONE_DAY
        for offset in range((end_utc - start_utc).days)
    ]


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(moment).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _is_timestamp_ntz(moment: Column) -> Column:
    """Check for ``timestamp_ntz``. The result is constant, so the optimizer prunes dead branches."""
    return F.typeof(moment) == "timestamp_ntz"


def to_utc(moment: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. Input without a time zone is treated as UTC.

    Adding the elapsed time to the epoch stays correct during the ambiguous daylight saving hour,
    unlike a conversion from the session time zone.
    """
    moment = F.col(moment) if isinstance(moment, str) else moment
    epoch_micros = F.unix_micros(moment.cast("timestamp"))
    return F.when(_is_timestamp_ntz(moment), moment.cast("timestamp_ntz")).otherwise(
        F.timestamp_add(
            "MICROSECOND", epoch_micros, timestamp_ntz_literal(date(1970, 1, 1))
        )
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp. Input without a time zone is treated as UTC."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    return F.when(_is_timestamp_ntz(moment), moment.cast("date")).otherwise(
        F.date_from_unix_date(time_bucket(moment.cast("timestamp"), ONE_DAY))
    )


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return one UTC load timestamp for all rows: ``loaded_at``, or the time of this call."""
    return timestamp_ntz_literal(loaded_at or datetime.now(UTC))


def day_key(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    day = F.col(day) if isinstance(day, str) else day
    return F.regexp_replace(day.cast("string"), "(?<=.)-", "")


def month_key(day: Column | str) -> Column:
    """Format a date as ``yyyyMM``."""
    return F.left(day_key(day), F.length(day_key(day)) - 2)
