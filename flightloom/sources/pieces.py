"""Parse feed files of any size without loading a large file into a single task.

A *piece* is a contiguous range of complete rows from one file, with the `parse_files` output
schema. A small file is a single piece. Spark divides a large file into input *splits* at line
breaks. Because a line break can occur inside a quoted field, the remainder of such a row is moved
back to the split where it started. Only a few statistics per split are ever grouped by file.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flightloom.operators.joins import lookup_join
from flightloom.session import parse_byte_size, exclusive_settings
from flightloom.sources.feed import COPYING_SUFFIX, read_files, read_lines
from flightloom.sources.records import ends_in_quotes, extract_first_row, parse_files
from flightloom.storage import materialize

PIECE_SETTING = "spark.flightloom.pieceBytes"
DEFAULT_PIECE_SIZE = "8m"

# Spark's text reader would treat files with these extensions as compressed.
_CODEC_SUFFIX_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_CHUNK_KEYS = ["file_key", "offset"]


def _piece_bytes(spark: SparkSession) -> int:
    return parse_byte_size(spark.conf.get(PIECE_SETTING, DEFAULT_PIECE_SIZE))


def _is_large(spark: SparkSession) -> Column:
    key = F.col("file_key")
    is_splittable = ~key.rlike(_CODEC_SUFFIX_PATTERN) & ~key.endswith(COPYING_SUFFIX)
    return (F.col("size_bytes") > _piece_bytes(spark)) & is_splittable


def _chunks_up_to(frame_end: int) -> WindowSpec:
    window = Window.partitionBy("file_key").orderBy("offset")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _concat_in_order(order: str, text: Column) -> Column:
    parts = F.sort_array(F.collect_list(F.struct(order, text.alias("text"))))
    return F.array_join(parts["text"], "").alias("text")


def _read_splits(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Read the ``text`` of each input split without relisting the parent directories."""
    return (
        read_lines(spark, root, keys)
        .withColumn("line_no", F.monotonically_increasing_id())
        .groupBy(*_CHUNK_KEYS)
        .agg(_concat_in_order("line_no", F.concat("line", F.lit("\n"))))
    )


def _find_split_boundaries(splits_df: DataFrame) -> DataFrame:
    """Find the splits that start in the middle of a row.

    ``rest_length`` is the length of the row's remainder in the split, and ``home`` is the offset
    of the split where the row started.

    Each split preserves the incoming quote state, toggles it, or resets it to a fixed value. The
    actual state therefore follows from the last reset and the number of toggles since then.
    """
    text = F.col("text")
    text_with_open_quote = F.concat(F.lit('"'), text)
    transitions_df = splits_df.select(
        *_CHUNK_KEYS,
        ends_in_quotes(text).cast("int").alias("from_outside"),
        ends_in_quotes(text_with_open_quote).cast("int").alias("from_inside"),
        (F.length(extract_first_row(text_with_open_quote)) - 1).alias("rest_length"),
        F.length(text).alias("length"),
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + flips), True
    ).over(_chunks_up_to(0))
    # A file with an unclosed quote is malformed, so its unterminated last row is not reassembled.
    is_unclosed = F.last("ends_inside").over(_chunks_up_to(Window.unboundedFollowing))
    starts_in_quotes = (
        F.last("ends_inside").over(_chunks_up_to(-1)).eqNullSafe(True) & ~is_unclosed
    )
    has_row_start = ~F.col("begins_inside") | (F.col("rest_length") < F.col("length"))
    return (
        transitions_df.withColumn(
            "flips", F.count_if(from_outside > from_inside).over(_chunks_up_to(0))
        )
        .withColumn("ends_inside", (F.coalesce(last_reset, F.lit(0)) + flips) % 2 == 1)
        .withColumn("begins_inside", starts_in_quotes)
        .withColumn(
            "home",
            F.max(F.when(has_row_start, F.col("offset"))).over(_chunks_up_to(-1)),
        )
        .where("begins_inside")
        .select(*_CHUNK_KEYS, "rest_length", "home")
    )


def _align_splits_to_rows(splits_df: DataFrame) -> DataFrame:
    """Move text between splits so that each contains only complete rows."""
    remainder_length = F.zeroifnull("rest_length")
    parts = F.array(
        F.struct("home", F.left("text", remainder_length).alias("part")),
        F.struct(
            F.col("offset").alias("home"),
            F.substr("text", remainder_length + 1).alias("part"),
        ),
    )
    return (
        lookup_join(
            splits_df,
            materialize(_find_split_boundaries(splits_df)),
            _CHUNK_KEYS,
            "left",
        )
        .select("file_key", F.col("offset").alias("origin"), F.inline(parts))
        .where(F.col("part") != "")
        .groupBy("file_key", F.col("home").alias("offset"))
        .agg(_concat_in_order("origin", F.col("part")))
    )


def _split_files(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Split files on row boundaries and materialize the result to avoid recomputing it."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(_piece_bytes(spark)),
        # By default, each task would buffer 128 splits in memory at once.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4",
    }
    with exclusive_settings(spark, settings):
        splits_df = materialize(_read_splits(spark, root, keys))
        return materialize(_align_splits_to_rows(splits_df))


def _prepend_headers(pieces_df: DataFrame) -> DataFrame:
    """Build a ``body`` for each piece that starts with its file's header."""
    first_row = extract_first_row(F.col("text"))
    offset = F.col("offset")
    headers_df = pieces_df.groupBy("file_key").agg(
        F.min(F.struct(first_row == "", offset, first_row.alias("row"))).alias("top")
    )
    header = F.when(offset > F.col("top.offset"), F.col("top.row"))
    # Start with an empty line so that a second byte order mark is not treated as a leading one.
    body = F.concat_ws("\n", F.lit(""), header, "text").alias("body")
    joined_df = lookup_join(pieces_df, materialize(headers_df), ["file_key"])
    return joined_df.where(offset >= F.col("top.offset")).select(*_CHUNK_KEYS, body)


def _add_file_level_stats(pieces_df: DataFrame) -> DataFrame:
    """Add the file-level ``fault`` and record counts to the parsed pieces."""
    file_window = _chunks_up_to(Window.unboundedFollowing)
    count = F.col("record_count")
    fault = F.min("fault").over(file_window)
    total = F.when(fault.isNull(), F.sum(count).over(file_window))
    should_keep = F.when(total > 0, count > 0).otherwise(
        F.col("offset") == F.min("offset").over(file_window)
    )
    stat_columns = {
        "is_kept": should_keep,
        "fault": fault,
        "record_count": total,
        "records_before": F.coalesce(F.sum(count).over(_chunks_up_to(-1)), F.lit(0)),
    }
    stats_df = materialize(
        pieces_df.withColumns(stat_columns)
        .select(*_CHUNK_KEYS, *stat_columns)
        .where("is_kept")
    )
    content_columns = {
        name: F.when(F.isnull("fault"), F.col(name)) for name in ("header", "records")
    }
    joined_df = lookup_join(pieces_df.drop(*stat_columns), stats_df, _CHUNK_KEYS)
    return joined_df.withColumns(content_columns).drop("offset", "is_kept")


def parse_file_splits(files_df: DataFrame, root: str) -> DataFrame:
    """Run `parse_files` on files under ``root``, splitting those over ``pieceBytes`` into pieces.

    ``fault``, ``header`` and ``record_count`` always describe the whole file. Each file has
    exactly one piece whose ``records_before`` is 0, and a malformed file has only that piece.
    """
    is_large = _is_large(files_df.sparkSession)
    large_df = files_df.where(is_large).drop("body")
    # Safe to collect: there are fewer keys than splits, which the driver already tracks.
    keys = [key for (key,) in large_df.select("file_key").collect()]
    if not keys:
        return parse_files(files_df)
    splits_df = _split_files(files_df.sparkSession, root, keys)
    pieces_df = lookup_join(
        _add_file_level_stats(parse_files(_prepend_headers(splits_df))),
        large_df,
        ["file_key"],
    )
    return parse_files(files_df.where(~is_large)).unionByName(pieces_df)


def read_file_splits(
    spark: SparkSession, root: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read and parse the data files for the given days (all by default)."""
    return parse_file_splits(read_files(spark, root, days), root)
