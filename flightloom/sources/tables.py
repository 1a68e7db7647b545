"""Readers for Parquet tables, such as warehouse tables stored as ``<name>.parquet``."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.session import has_case_collision, case_sensitive, run_concurrently
from flightloom.storage import (
    NO_CHECKSUM_OPTIONS,
    HadoopFileSystem,
    escape_glob,
    join_path,
    materialize,
)

_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


def _table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, which may be a single file or a directory of files."""
    return spark.read.parquet(escape_glob(_table_path(data_dir, name)))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for compute-heavy per-row work, such as parsing.

    A small table has too few row groups to use every core, so it is repartitioned to the default
    parallelism. A large table is never shuffled.
    """
    df = load_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        HadoopFileSystem(spark).size(_table_path(data_dir, name))
        <= num_cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def _create_non_glob_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader with globbing disabled, since escaping fails for paths with a colon."""
    return spark.read.options(__globPaths__=False, **NO_CHECKSUM_OPTIONS)


def read_partition_schemas(
    spark: SparkSession, paths: Mapping[date, str]
) -> dict[date, StructType]:
    """Read each day partition's Parquet schema, allowing column names that differ only in case."""

    def read_schema(path: str) -> StructType | None:
        try:
            return _create_non_glob_reader(spark).parquet(path).schema
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            return None

    schemas = dict(zip(paths, run_concurrently(spark, read_schema, paths.values())))
    with case_sensitive(spark, None in schemas.values()):
        return {
            day: schema or read_schema(paths[day]) for day, schema in schemas.items()
        }


def scan_day_partitions(
    spark: SparkSession,
    paths: Mapping[date, str],
    schemas: Mapping[date, StructType],
    transform: Callable[[DataFrame, StructType], DataFrame],
) -> list[DataFrame]:
    """Group day partitions by schema, then scan each group and apply ``transform`` to it.

    Each partition's directory name must end with its date. ``transform`` receives ``ds`` and the
    stored columns, renamed to ``_0``, ``_1`` and so on to avoid name collisions.
    """
    paths_by_schema = defaultdict(list)
    for day, schema in schemas.items():
        paths_by_schema[schema].append(paths[day])
    day = (
        F.regexp_extract(F.input_file_name(), r"([0-9-]{10})/[^/]*\z", 1)
        .cast("date")
        .alias("ds")
    )
    results = []
    for schema, group_paths in paths_by_schema.items():
        has_collision = has_case_collision(schema.names)
        with case_sensitive(spark, has_collision):
            df = (
                _create_non_glob_reader(spark)
                .schema(schema)
                .parquet(*group_paths, recursiveFileLookup=True)
            )
            renamed_df = df.toDF(*(f"_{index}" for index in range(len(schema))))
            result_df = transform(renamed_df.select(day, "*"), schema)
            # Column names that differ only in case can be scanned only inside this block.
            results.append(materialize(result_df) if has_collision else result_df)
    return results
