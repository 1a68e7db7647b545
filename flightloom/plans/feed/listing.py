"""Output keys for the named files written by the feed jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.functions.keys import dataset_prefix, file_name, output_key
from flightloom.functions.times import day_key
from flightloom.sources.feed import list_files

# Downstream consumers depend on these dataset directories and the daily file name.
COPY_DATASET = "avia"
DAILY_DATASET = "avia_daily"
DAILY_NAME = "avia_%s.snappy.parquet"


def copy_key(namespace: str, day: date, file_key: str) -> str:
    """Build the output key for a feed file's copy from its day and original file name."""
    return (
        f"{dataset_prefix(namespace, COPY_DATASET)}/{day}/{file_key.rpartition('/')[2]}"
    )


def list_with_destinations(
    spark: SparkSession, source: str, namespace: str, days: Iterable[date] | None = None
) -> DataFrame:
    """List data files with size, arrival time, `copy_key` and daily key, without opening them."""
    name = file_name("file_key")
    daily_name = F.format_string(DAILY_NAME, day_key("ds"))
    return list_files(spark, source, days).select(
        "file_key",
        "ds",
        name.alias("file_name"),
        "size_bytes",
        "modified_at",
        output_key(namespace, COPY_DATASET, "ds", name).alias("copy_key"),
        output_key(namespace, DAILY_DATASET, daily_name).alias("daily_key"),
    )
