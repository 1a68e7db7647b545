"""Write one file per day with a fixed name, for consumers that fetch by key without listing."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter

from flightloom.operators.relational import ascending_nulls_last, create_empty_df
from flightloom.session import run_concurrently, use_performance_settings
from flightloom.storage import HadoopFileSystem, join_path

_COMPRESSION = {"parquet": "snappy", "text": "none"}


def write_named_files(
    df: DataFrame,
    root: str,
    keys: Mapping[date, str],
    day_column: str = "ds",
    sort_keys: Sequence[str] = (),
    omit: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write a single file per day to ``<root>/<keys[day]>``, including days with no rows.

    Files are written in parallel to a hidden staging directory and then renamed, so readers see
    either the old file or the new one. ``day_column`` and the columns in ``omit`` are dropped.
    Each file is written by one task, which suits summaries and single-file copies; use a
    `DayTable` for anything larger.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    staging_dir = fs.new_folder(root, "_staging")
    staged_paths = {
        day: join_path(staging_dir.path, f"{day_column}={day}") for day in keys
    }

    def build_writer(output_df: DataFrame) -> DataFrameWriter:
        options = {"compression": _COMPRESSION[file_format], "maxRecordsPerFile": 0}
        return output_df.write.format(file_format).options(**options).mode("append")

    try:
        sorted_df = (
            df.repartition(day_column)
            .sortWithinPartitions(day_column, *ascending_nulls_last(sort_keys))
            .drop(*omit)
        )
        with use_performance_settings(spark):
            build_writer(sorted_df).partitionBy(day_column).save(staging_dir.path)
        missing_paths = [path for path in staged_paths.values() if not fs.exists(path)]
        if missing_paths:
            empty_df = create_empty_df(
                spark, sorted_df.drop(day_column).schema
            ).coalesce(1)
            run_concurrently(
                spark, lambda path: build_writer(empty_df).save(path), missing_paths
            )
        for day, path in staged_paths.items():
            fs.move_file(fs.first_data_file(path), join_path(root, keys[day]))
    finally:
        staging_dir.remove()
