"""Detect data skew by finding hot keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.session import shuffle_partitions

HOT_KEY_SETTING = "spark.flightloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys whose row count exceeds ``spark.flightloom.hotKeyRows``.

    Counts are estimated from a sample and affect only partitioning, never query results. The list
    is capped at the shuffle partition count, because any key ranked below that has fewer rows
    than an average partition.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hot_keys_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"), "key_hash")
        .limit(shuffle_partitions(spark))
    )
    return [row.key_hash for row in hot_keys_df.collect()]


def is_hot_key(keys: Sequence[Column | str], hot_keys: Sequence[int]) -> Column:
    """Return whether the row's key hash is among those from `find_hot_keys`. Never null."""
    return F.xxhash64(*keys).isin(*hot_keys)
