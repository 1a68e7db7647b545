"""Utilities for creating and configuring a Spark session."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8

_ROWS_PER_TASK = 20_000

_DEFAULTS_LOCK = RLock()
_EXCLUSIVE_LOCK = RLock()


def performance_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for these jobs. They affect performance only, not results."""
    return {
        # Unlike the default INT96, this type has the statistics needed for predicate pushdown.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Feed files are only a few kilobytes; the default would pack just 32 into each task.
        "spark.sql.files.openCostInBytes": "64k",
        # Each feed day has many files, so parallel listing pays off even for a few days.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
        # Cap the listing tasks: Spark starts one per directory, or one per file when streaming.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        ),
        # File creation dominates small writes, so write small day partitions in parallel
        # instead of coalescing them into one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # Let adaptive query execution (AQE) size the partitions of cached DataFrames too.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # The JVM does not JIT-compile methods above this size; let Spark split them instead.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }


def _add_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set and return their keys."""
    with _DEFAULTS_LOCK:
        added_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in added_keys:
            spark.conf.set(key, settings[key])
    return added_keys


def build_session(
    name: str = "flightloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with `performance_settings`, overridden by ``settings`` or cluster config."""
    config = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(name).config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        _add_defaults(spark, {"spark.sql.shuffle.partitions": str(cores)})
    _add_defaults(spark, performance_settings(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for repeatedly scanned data, where task overhead adds up."""
    return min(row_count // _ROWS_PER_TASK + 1, shuffle_partitions(spark))


def parse_byte_size(size: str) -> int:
    """Parse a size setting such as ``10MB``, ``64k`` or ``-1`` into bytes."""
    match = re.fullmatch(r"(-?[0-9]+)([kmgt]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"{size!r} is not a size")
    return int(match[1]) * 1024 ** ["", "k", "m", "g", "t"].index(match[2])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like `session_settings`, but without overriding values that are already set."""
    added_keys = _add_defaults(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


@contextmanager
def exclusive_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `session_settings` under a lock so that concurrent callers cannot revert them."""
    with _EXCLUSIVE_LOCK, session_settings(spark, settings):
        yield


def use_performance_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply `performance_settings` as defaults on an externally created session."""
    return session_defaults(spark, performance_settings(spark))


def has_case_collision(names: Collection[str]) -> bool:
    """Return whether these distinct names collide under Spark's default case insensitivity."""
    return len({name.lower() for name in names}) < len(names)


def case_sensitive(spark: SparkSession, enabled: bool = True) -> AbstractContextManager:
    """Temporarily make column names case-sensitive, as they are in CSV headers."""
    if not enabled:
        return nullcontext()
    return exclusive_settings(spark, {"spark.sql.caseSensitive": "true"})


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool so that small jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
