"""Status counts by each airport's local calendar day."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.times import to_utc
from flightloom.operators.joins import lookup_join
from flightloom.plans.directory import primary_airports
from flightloom.plans.mart.status import filter_departures

# Map IANA names that Java does not recognize to equivalent time zones.
_JAVA_ZONE_ALIASES = {"Factory": "UTC", "ROC": "Asia/Taipei"}

# Non-IANA entries found in the zoneinfo directory on some systems.
_EXCLUDED_ZONE_NAMES = {"localtime", "posixrules"}


@cache
def _zone_names() -> str:
    return ",".join(sorted(available_timezones() - _EXCLUDED_ZONE_NAMES))


def airport_zones(airports: DataFrame) -> DataFrame:
    """Return airport codes and their time zones, keeping only exact IANA names.

    This is stricter than Spark, which also accepts offsets such as ``+03:00``.
    """
    is_iana = F.array_contains(F.split(F.lit(_zone_names()), ","), F.col("time_zone"))
    return (
        primary_airports(airports, "time_zone")
        .where(is_iana)
        .withColumn("zone_name", F.col("time_zone"))
        .replace(_JAVA_ZONE_ALIASES, subset=["time_zone"])
    )


def local_day_counts(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count flights by local day, airport and status.

    ``shifted_count`` is the number of flights whose local and UTC dates differ. Airports without
    a valid time zone fall back to UTC.
    """
    departures = filter_departures(
        flights.select("departure_time", "departure_airport", "status")
    )
    with_time_zone = lookup_join(
        departures, airport_zones(airports), ["departure_airport"], "left"
    )
    local_time = F.convert_timezone(
        F.lit("UTC"), F.col("time_zone"), to_utc("departure_time")
    )
    return (
        with_time_zone.fillna("UTC", ["time_zone", "zone_name"])
        .withColumn("local_dt", local_time.cast("date"))
        .groupBy("local_dt", "departure_airport", "status", "zone_name")
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(F.col("local_dt") != F.col("observation_dt")).alias(
                "shifted_count"
            ),
        )
    )
