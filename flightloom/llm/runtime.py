"""Shared Spark utilities for corpus operators: Arrow UDF wrappers and intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flightloom.session import session_defaults
from flightloom.storage import (
    HadoopFileSystem,
    escape_glob,
    join_path,
    create_scratch_dir,
    get_shared_dir,
)

ColumnBatch = Mapping[str, object]
CheckpointFn = Callable[[DataFrame], DataFrame]

# Bytes of text a task processes at a time. Keeps its arrays within tens of megabytes.
CHUNK_BYTES = 2 * 1024 * 1024

_CHECKPOINT_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = join_path(
        create_scratch_dir(spark, "library"), f"{package_dir.name}-tasks.zip"
    )
    HadoopFileSystem(spark).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _applications_with_library.add(sc.applicationId)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def chunk_ranges(sizes: np.ndarray, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of consecutive rows, each totalling about ``chunk_bytes``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def _iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    return chunk_ranges(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to values."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of rows, sized by the byte length of the ``text`` column."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in _iter_text_chunks(batch["text"])
        )

    return map_partitions(df, process_chunks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), output_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., ColumnBatch], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column as its first argument and returns a struct.

    Unlike with `map_texts`, columns that are not passed to the UDF never leave the JVM.
    """
    ship_library(spark)
    output_schema = arrow_schema(schema)

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _iter_text_chunks(columns[0])
        )
        batches = [
            pa.RecordBatch.from_pydict(result, output_schema) for result in results
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so the result can be joined back to rows with skewed keys.

    Spark splits a skewed join only if both sides come straight from a shuffle. Grouping by a
    struct stops it from reusing this side's partitioning, which would disable that optimisation.
    """
    aggregated_df = df.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return aggregated_df.select("_keys.*", *aggregated_df.columns[1:])


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` for each id, plus all rows with a null id.

    Only the ids are shuffled unless there are duplicates.
    """
    id_count, distinct_count = df.agg(F.count(id_col), F.count_distinct(id_col)).first()
    if id_count == distinct_count:
        return df
    nested_df = df.where(F.col(id_col).isNotNull()).select(F.struct("*").alias("row"))
    id_window = Window.partitionBy(nested_df.row[id_col]).orderBy(
        nested_df.row[content_col].desc()
    )
    deduped_df = nested_df.withColumn("place", F.row_number().over(id_window)).where(
        "place = 1"
    )
    return deduped_df.select("row.*").union(df.where(F.col(id_col).isNull()))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic number in [0, 1), uniform over distinct values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with session_defaults(df.sparkSession, _CHECKPOINT_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage, where it survives executor loss, and read it back."""
    return _write_and_read(
        df, join_path(create_scratch_dir(df.sparkSession, label), "rows")
    )


@contextmanager
def interim_tables(spark: SparkSession, label: str) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like `materialize`, whose tables are deleted on exit."""
    temp_dir = HadoopFileSystem(spark).new_folder(get_shared_dir(spark), label)
    table_ids = count()
    try:
        yield lambda df: _write_and_read(
            df, join_path(temp_dir.path, str(next(table_ids)))
        )
    finally:
        temp_dir.remove()
