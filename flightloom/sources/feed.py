"""Read a feed laid out as ``<root>/<yyyy-MM-dd>/<any path>``, with one row per file.

A *data file* is any non-hidden, non-empty file under a day directory, at any depth and with any
extension. Rows follow `FILE_SCHEMA`. A file is opened only if its ``body`` is used, and filters
on ``file_key``, ``ds`` or ``size_bytes`` prune files before they are opened.

Spark's readers collect every path on the driver. To avoid this, mounted feeds are listed and read
on the executors, and the listing is an ordinary DataFrame. Other storage systems use Spark's
readers, which have the required connectors and credentials.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.errors import NoDataFilesError
from flightloom.functions.keys import is_hidden, key_day
from flightloom.operators.relational import create_empty_df
from flightloom.session import run_concurrently, use_performance_settings
from flightloom.storage import (
    NO_CHECKSUM_OPTIONS,
    HadoopFileSystem,
    escape_glob,
    join_path,
    materialize,
    create_scratch_dir,
)

FILE_SCHEMA = (
    "file_key string, ds date, size_bytes bigint, modified_at timestamp, body string"
)

# Spark's readers skip files with this suffix, which `hadoop fs -put` uses for in-progress
# uploads. Disable the setting for feeds that are populated that way.
COPYING_SUFFIX = "._COPYING_"
READ_COPYING_SETTING = "spark.flightloom.readCopyingFiles"

# Task sizing for mounted feeds, where opening a file costs as much as reading a few kilobytes.
_MIN_TASK_BYTES = 256 * 1024
_MOST_TASK_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 8 * 1024
_BATCH_BYTES = 4 * 1024 * 1024


def _is_data_file(key: Column, size: Column) -> Column:
    return key_day(key).isNotNull() & ~is_hidden(key) & (size > 0)


def _file_metadata_columns(spark: SparkSession, root: str) -> list[Column]:
    """Derive ``file_key``, ``ds`` and ``size_bytes`` from ``_metadata`` to enable file pruning."""
    prefix = join_path(HadoopFileSystem(spark).uri(root), "")
    encoded_key = F.substr("_metadata.file_path", F.lit(len(prefix) + 1))
    return [
        F.url_decode(F.replace(encoded_key, F.lit("+"), F.lit("%2B"))).alias(
            "file_key"
        ),
        F.substring_index(encoded_key, "/", 1).try_cast("date").alias("ds"),
        F.col("_metadata.file_size").alias("size_bytes"),
    ]


def _from_binary_files(binary_df: DataFrame, root: str) -> DataFrame:
    prefix = join_path(HadoopFileSystem(binary_df.sparkSession).qualified(root), "")
    key = F.substr("path", F.lit(len(prefix) + 1))
    # Unlike a filter on `_file_metadata_columns`, this one is evaluated on the executors.
    return binary_df.where(_is_data_file(key, F.col("length"))).select(
        *_file_metadata_columns(binary_df.sparkSession, root),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def _load(
    spark: SparkSession,
    root: str,
    keys: Iterable[str],
    file_format: str,
    **options: str,
) -> DataFrame:
    """Load files or directories by key. Globbing is disabled, so keys may contain any character."""
    with use_performance_settings(spark):
        reader = spark.read.options(
            recursiveFileLookup=True, **NO_CHECKSUM_OPTIONS, **options
        )
        return reader.load(
            [join_path(root, key) for key in keys], file_format, __globPaths__=False
        )


def _should_read_copying_files(spark: SparkSession) -> bool:
    return spark.conf.get(READ_COPYING_SETTING, "true").lower() != "false"


def _list_copying_keys(
    spark: SparkSession, root: str, days: Sequence[date]
) -> list[str]:
    if not _should_read_copying_files(spark):
        return []
    fs = HadoopFileSystem(spark)
    prefix = join_path(fs.qualified(root), "")

    def list_keys_for_day(day: date) -> list[str]:
        paths = fs.paths_under(join_path(root, day.isoformat()))
        return [
            path.removeprefix(prefix) for path in paths if path.endswith(COPYING_SUFFIX)
        ]

    return [
        key for keys in run_concurrently(spark, list_keys_for_day, days) for key in keys
    ]


def _read_copying_files(
    spark: SparkSession, root: str, keys: Sequence[str]
) -> DataFrame:
    """Read the rare ``._COPYING_`` files that Spark skips via numbered copies on shared storage."""
    fs = HadoopFileSystem(spark)
    scratch_dir = create_scratch_dir(spark, "overlooked")
    for index, key in enumerate(keys):
        fs.copy_file(join_path(root, key), join_path(scratch_dir, str(index)))
    objects_df = spark.read.load(escape_glob(scratch_dir), "binaryFile").select(
        F.get(F.lit(list(keys)), F.col("_metadata.file_name").cast("int")).alias(
            "file_key"
        ),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )
    return data_files(objects_df)


def _mounted_folder(spark: SparkSession, root: str) -> bytes | None:
    """Return ``root`` as a local path, or None if it is not local.

    The path is returned as bytes so that file names do not depend on the executor's locale.
    """
    scheme, _, path = HadoopFileSystem(spark).qualified(root).partition(":")
    return join_path(path, "").encode() if scheme == "file" else None


def _list_mounted(
    spark: SparkSession, root_dir: bytes, days: Sequence[date]
) -> DataFrame:
    """List a mounted feed, repartitioning the keys across tasks before calling ``stat``.

    The listing is recomputed on every action.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def walk_keys(parent: bytes) -> Iterator[tuple[bytes]]:
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            root_dir + parent
        ) as entries:
            for entry in entries:
                key = parent + b"/" + entry.name
                if not entry.name.startswith((b"_", b".")):
                    yield from walk_keys(key) if entry.is_dir() else [(key,)]

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key in batch["key"].to_pylist():
                with suppress(FileNotFoundError):
                    status = os.stat(root_dir + key)
                    rows.append((key, status.st_size, status.st_mtime_ns // 1000))
            if rows:
                yield pa.record_batch(list(zip(*rows)), ["key", "size_bytes", "micros"])

    sc = spark.sparkContext
    key = F.col("key").cast("string")
    cores = sc.defaultParallelism
    days_rdd = sc.parallelize(
        [day.isoformat().encode() for day in days], min(len(days), cores)
    )
    keys_df = spark.createDataFrame(
        days_rdd.flatMap(walk_keys), "key binary", verifySchema=False
    )
    if not _should_read_copying_files(spark):
        keys_df = keys_df.where(~key.endswith(COPYING_SUFFIX))
    repartitioned_df = keys_df.where(F.is_valid_utf8(key)).repartition(cores, "key")
    stats_df = repartitioned_df.mapInArrow(
        stat_files, "key binary, size_bytes bigint, micros bigint"
    )
    return stats_df.where(_is_data_file(key, F.col("size_bytes"))).select(
        key.alias("file_key"),
        key_day(key).alias("ds"),
        "size_bytes",
        F.timestamp_micros("micros").alias("modified_at"),
    )


def _latest_file_per_day(listing_df: DataFrame) -> DataFrame:
    """Return each day's row with the greatest ``file_key``, which must be the first column."""
    return (
        listing_df.groupBy("ds")
        .agg(F.max(F.struct("*")).alias("file"))
        .select("file.*")
    )


def _read_mounted_bodies(listing_df: DataFrame, root_dir: bytes) -> DataFrame:
    """Add each listed file's ``body``, scaling the task count with the total file size."""

    def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            bodies, buffered_bytes = [], 0
            for key in keys.to_pylist():
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.array(bodies, pa.binary())
                    bodies, buffered_bytes = [], 0
                with open(root_dir + key, "rb", buffering=0) as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
            yield pa.array(bodies, pa.binary())

    cost_bytes = (
        listing_df.agg(F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    cores = listing_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        cost_bytes // _MOST_TASK_BYTES + 1, min(cost_bytes // _MIN_TASK_BYTES, cores)
    )
    body = F.arrow_udf(read_bodies, "binary")(F.col("file_key").cast("binary"))
    return listing_df.repartition(num_tasks, "file_key").withColumn(
        "body", body.cast("string")
    )


def data_files(objects_df: DataFrame) -> DataFrame:
    """Select the data files from a DataFrame with ``file_key``, ``modified_at`` and ``body``."""
    key = F.col("file_key")
    size = F.octet_length("body").cast("bigint")
    return objects_df.where(_is_data_file(key, size)).select(
        key, key_day(key).alias("ds"), size.alias("size_bytes"), "modified_at", "body"
    )


def feed_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted days that have a directory, including those with no data files."""
    days = []
    for name in HadoopFileSystem(spark).names(root):
        try:
            day = date.fromisoformat(name)
        except ValueError:
            continue
        if day.isoformat() == name:
            days.append(day)
    return sorted(days)


def days_to_load(
    spark: SparkSession, root: str, days: Iterable[date] | None
) -> list[date]:
    """Return the given days, or all `feed_days` if None.

    Raises if ``root`` does not exist, so a mistyped path is not treated as an empty feed.
    """
    if not HadoopFileSystem(spark).exists(root):
        raise NoDataFilesError(f"the feed {root} does not exist")
    return feed_days(spark, root) if days is None else list(days)


def _days_with_folders(
    spark: SparkSession, root: str, days: Iterable[date] | None
) -> list[date]:
    existing_days = set(feed_days(spark, root))
    return sorted(existing_days if days is None else existing_days.intersection(days))


def read_files(
    spark: SparkSession,
    root: str,
    days: Iterable[date] | None = None,
    newest_only: bool = False,
) -> DataFrame:
    """Read the data files for the given days (all by default) without listing other directories.

    ``newest_only`` keeps the file with the greatest key for each day. Unlike a downstream filter,
    it excludes the other files from the materialized listing and launches no tasks for them.
    """
    selected_days = _days_with_folders(spark, root, days)
    if not selected_days:
        return create_empty_df(spark, FILE_SCHEMA)
    if root_dir := _mounted_folder(spark, root):
        listing_df = _list_mounted(spark, root_dir, selected_days)
        return _read_mounted_bodies(
            materialize(
                _latest_file_per_day(listing_df) if newest_only else listing_df
            ),
            root_dir,
        )
    files_df = _from_binary_files(
        _load(spark, root, map(str, selected_days), "binaryFile"), root
    )
    if copying_keys := _list_copying_keys(spark, root, selected_days):
        files_df = files_df.union(_read_copying_files(spark, root, copying_keys))
    if not newest_only:
        return files_df
    with use_performance_settings(spark):
        keys = [
            row.file_key
            for row in _latest_file_per_day(files_df.select("file_key", "ds")).collect()
        ]
    return files_df.where(F.col("file_key").isin(keys))


def list_files(
    spark: SparkSession, root: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Like `read_files`, but without ``body``. Mounted feeds have microsecond timestamps."""
    selected_days = _days_with_folders(spark, root, days)
    root_dir = _mounted_folder(spark, root)
    if selected_days and root_dir:
        return materialize(_list_mounted(spark, root_dir, selected_days))
    return read_files(spark, root, selected_days).drop("body")


def filter_by_key_hashes(files_df: DataFrame, hashes: Iterable[int]) -> DataFrame:
    """Keep files whose ``xxhash64(file_key)`` is in ``hashes``, without opening the others."""
    return files_df.where(f"xxhash64(file_key) IN ({', '.join(map(str, hashes))})")


def select_files(files_df: DataFrame, listing_df: DataFrame, root: str) -> DataFrame:
    """Return the subset of ``files_df`` listed in ``listing_df``, without opening other files.

    Spark's readers prune files only on literal predicates, so keep the subset small unless the
    feed is mounted.
    """
    if root_dir := _mounted_folder(files_df.sparkSession, root):
        return _read_mounted_bodies(listing_df, root_dir)
    hashes = listing_df.select(F.xxhash64("file_key")).collect()
    return filter_by_key_hashes(files_df, (value for (value,) in hashes))


def read_lines(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Read each ``line`` of the given files, along with the ``offset`` of its input split.

    Lines are split on LF only, so carriage returns are preserved.
    """
    return _load(spark, root, keys, "text", lineSep="\n").select(
        *_file_metadata_columns(spark, root),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line"),
    )
