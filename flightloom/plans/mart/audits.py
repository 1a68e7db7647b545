"""Audits that reconcile mart totals with flight counts, and a mart that preserves those counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.flights import clean_code, clean_status
from flightloom.operators.joins import equi_join
from flightloom.operators.relational import count_by
from flightloom.plans.directory import MART_ATTRIBUTES, primary_airports
from flightloom.plans.mart.status import COUNT_KEYS, count_statuses, filter_departures


def audit_airport_join(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count, per day, the flights dropped by the airport join and the surplus from join fan-out.

    ``mart_count = flight_count - dropped_count + code_surplus + null_surplus``, where the surplus
    comes from duplicate airport codes and from null join keys matching each other.
    """
    flight_counts = count_by(
        filter_departures(flights), ["observation_dt", "departure_airport"]
    )
    code_counts = airports.groupBy(F.col("iata_code").alias("departure_airport")).agg(
        F.count("*").alias("matches")
    )
    row_count = F.col("cnt")
    match_count = F.zeroifnull("matches")
    surplus = row_count * F.greatest(match_count - 1, F.lit(0))
    has_code = F.isnotnull("departure_airport")
    return (
        equi_join(
            flight_counts, code_counts, ["departure_airport"], "left", match_nulls=True
        )
        .groupBy("observation_dt")
        .agg(
            F.sum(row_count).alias("flight_count"),
            F.sum(F.when(match_count == 0, row_count).otherwise(0)).alias(
                "dropped_count"
            ),
            F.sum(F.when(has_code, surplus).otherwise(0)).alias("code_surplus"),
            F.sum(F.when(has_code, 0).otherwise(surplus)).alias("null_surplus"),
            F.sum(row_count * match_count).alias("mart_count"),
        )
    )


def audit_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Classify every airport code in either table and suggest corrections for unknown codes."""
    all_codes = flights.select("departure_airport", F.lit(True)).union(
        airports.select("iata_code", F.lit(False))
    )
    code_counts = (
        all_codes.toDF("code", "is_flight")
        .groupBy("code")
        .agg(
            F.count_if("is_flight").alias("flight_rows"),
            F.count_if(~F.col("is_flight")).alias("airport_rows"),
        )
    )
    verdict = (
        F.when(F.isnull("code"), "null_code")
        .when(F.col("airport_rows") == 0, "unknown")
        .when(F.col("airport_rows") > 1, "ambiguous")
        .when(F.col("flight_rows") == 0, "unused")
        .otherwise("ok")
    )
    known_codes = airports.select(F.col("iata_code").alias("repaired_code")).distinct()
    candidate_code = F.when(F.col("verdict") == "unknown", clean_code("code"))
    return code_counts.withColumn("verdict", verdict).join(
        known_codes, candidate_code == known_codes.repaired_code, "left"
    )


def build_lossless_mart(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build a mart that counts each flight exactly once.

    Keys are normalized, airports are deduplicated by code, and unmatched counts are retained.
    Normalization follows a pre-aggregation, so string operations run per group, not per flight.
    """
    normalized_keys = {
        "departure_airport": clean_code("departure_airport"),
        "status": clean_status("status"),
    }
    counts = (
        count_statuses(flights)
        .withColumns(normalized_keys)
        .groupBy(*COUNT_KEYS)
        .agg(F.sum("cnt").alias("cnt"))
    )
    attributes = ["airport_id", *MART_ATTRIBUTES]
    normalized_airports = airports.withColumn("iata_code", clean_code("iata_code"))
    joined = counts.join(
        primary_airports(normalized_airports, *attributes), "departure_airport", "left"
    )
    return joined.select(*COUNT_KEYS, *attributes, "cnt")
