"""Clustering of airports by their delay, cancellation and diversion rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.storage import materialize

MIN_FLIGHTS = 20

_STATUSES = ("delayed", "cancelled", "diverted")
_SHARES = [f"{status}_share" for status in _STATUSES]
_MAX_STARTS = 10


def disruption_profiles(flights: DataFrame) -> DataFrame:
    """Return delayed, cancelled and diverted shares for airports with at least `MIN_FLIGHTS`."""
    shares = [
        F.count_if(F.col("status") == status) / F.count("*") for status in _STATUSES
    ]
    return (
        flights.where(F.isnotnull("departure_airport"))
        .groupBy("departure_airport")
        .agg(
            F.count("*").alias("flight_count"),
            *(s.alias(n) for s, n in zip(shares, _SHARES)),
        )
        .where(F.col("flight_count") >= MIN_FLIGHTS)
        .drop("flight_count")
    )


def cluster_airports(flights: DataFrame, cluster_count: int = 4) -> DataFrame:
    """Return `disruption_profiles` with a k-means ``group_no``, from 0 for the least disrupted.

    k-means runs until assignments converge, and is retried with a new seed if a cluster is empty.
    """
    # A deterministic row order makes the seeded initialization reproducible.
    profiles = materialize(
        disruption_profiles(flights).sortWithinPartitions("departure_airport")
    )
    k = min(cluster_count, profiles.select(*_SHARES).distinct().count())
    if k < 2:
        return profiles.withColumn("group_no", F.lit(0))

    points = profiles.withColumn("features", array_to_vector(F.array(*_SHARES)))
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=500, tol=1e-9).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    disruption_rates = [sum(centroid) for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(disruption_rates)), key=disruption_rates.__getitem__
    )
    group_no = F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    return model.transform(points).select(
        *profiles.columns, group_no.cast("int").alias("group_no")
    )
