"""Discover the feed files that a stream has not yet ingested.

Spark's file source tracks every path it has seen in a single process. Here, ingested file keys
are stored in a day-partitioned table in the checkpoint directory, and each listing is anti-joined
with it. A manifest of new files, partitioned by step, is kept there until its last step completes.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.keys import key_day
from flightloom.operators.relational import collect_distinct_days
from flightloom.sinks.day_table import DayTable
from flightloom.sources.feed import (
    days_to_load,
    read_files,
    select_files,
    filter_by_key_hashes,
)
from flightloom.storage import (
    LARGE_ROW_WRITE_OPTIONS,
    HadoopFileSystem,
    cached,
    escape_glob,
    join_path,
)
from flightloom.streaming.runner import start_stream

DAYS_PER_LISTING = 16
FILES_PER_BATCH = 50_000

FileBatchHandler = Callable[[DataFrame, Sequence[date], int], None]


def watch_day_partitions(
    spark: SparkSession,
    source: str,
    process_days: Callable[[Sequence[date]], None],
    checkpoint: str,
    until_caught_up: bool,
    arrivals: DataFrame | None,
) -> StreamingQuery:
    """On each trigger, call ``process_days`` with chunks of the days that may have new files.

    ``arrivals`` is a stream with the ``file_key`` of each new object, such as bucket event
    notifications. If provided, only the partitions it references are listed. Otherwise all are
    listed, since a late file may land in any of them, but no file is read twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        notified_days = (
            None
            if arrivals is None
            else collect_distinct_days(batch_df, key_day(F.col("file_key")))
        )
        days = [day for day in days_to_load(spark, source, notified_days) if day]
        for start in range(0, len(days), DAYS_PER_LISTING):
            process_days(days[start : start + DAYS_PER_LISTING])

    if arrivals is None:
        trigger_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
    else:
        trigger_df = arrivals.select("file_key")
    return start_stream(trigger_df, process_batch, checkpoint, until_caught_up)


@dataclass(frozen=True)
class Intake:
    """Track the files ingested in numbered steps, along with any extra columns in ``schema``.

    A step is committed only after its handler returns. An interrupted step is retried with the
    same number and the same files, so any partial output is overwritten.
    """

    spark: SparkSession
    source: str
    checkpoint: str
    schema: str = "ds date, file_key string"
    files_per_step: int = FILES_PER_BATCH

    def record(self, df: DataFrame, step: int) -> None:
        """Write a step's rows to the ingested files table. The step's handler must call this."""
        self._table.add_batch(df, step)

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read all rows recorded for the given days."""
        return self._table.read(days)

    def take_new(self, days: Sequence[date], handle: FileBatchHandler) -> None:
        """Call ``handle`` with each step's new files, the days it completes and the step number."""
        committed_step = self._resume(handle)
        files_df = read_files(self.spark, self.source, days)
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
        ingested_df = self.read(days).select("file_key").hint("merge")
        with cached(
            files_df.drop("body").join(ingested_df, "file_key", "anti")
        ) as new_files_df:
            file_counts = dict(sorted(new_files_df.groupBy("ds").count().collect()))
            if not file_counts:
                return
            manifest_dir = HadoopFileSystem(self.spark).new_folder(
                self.checkpoint, "plan"
            )
            manifest_df, last_step_by_day = self._in_steps(
                new_files_df, file_counts, committed_step + 1
            )
            manifest_df.write.parquet(manifest_dir.path, "append", ["step"])
        progress = {
            "number": committed_step,
            "plan": manifest_dir.path.rpartition("/")[2],
            "days": last_step_by_day,
        }
        self._carry_out(progress, files_df, handle)
        manifest_dir.remove()

    def _in_steps(
        self, new_files_df: DataFrame, file_counts: Mapping[date, int], first_step: int
    ) -> tuple[DataFrame, dict]:
        """Assign each file a ``step`` in key order and compute each day's last step."""
        step_size = self.files_per_step
        offsets = list(accumulate(file_counts.values(), initial=0))
        day_offset = F.map_from_arrays(F.lit(list(file_counts)), F.lit(offsets[:-1]))[
            F.col("ds")
        ]
        file_index = (
            day_offset
            + F.row_number().over(Window.partitionBy("ds").orderBy("file_key"))
            - 1
        )
        last_step_by_day = {
            str(day): first_step + (end - 1) // step_size
            for day, end in zip(file_counts, offsets[1:])
        }
        return (
            new_files_df.withColumn(
                "step", first_step + F.floor(file_index / step_size)
            ),
            last_step_by_day,
        )

    def _carry_out(
        self, progress: dict, files_df: DataFrame, handle: FileBatchHandler
    ) -> int:
        """Run the planned steps after ``progress["number"]`` and return the final step number."""
        last_step_by_day = {
            date.fromisoformat(day): last_step
            for day, last_step in progress["days"].items()
        }
        final_step = max(last_step_by_day.values())
        for step in range(progress["number"] + 1, final_step + 1):
            self._save(progress | {"number": step - 1})
            step_dir = join_path(self.checkpoint, progress["plan"], f"step={step}")
            manifest_df = self.spark.read.schema(files_df.drop("body").schema).parquet(
                escape_glob(step_dir)
            )
            completed_days = [
                day for day, last_step in last_step_by_day.items() if last_step == step
            ]
            handle(
                select_files(files_df, manifest_df, self.source), completed_days, step
            )
        self._save({"number": final_step})
        return final_step

    def _resume(self, handle: FileBatchHandler) -> int:
        """Complete any steps pending from a previous run and return the last step number."""
        fs = HadoopFileSystem(self.spark)
        if not fs.exists(self._progress_path):
            return 0
        progress = json.loads(fs.read_text(self._progress_path))
        if days := [date.fromisoformat(day) for day in progress.get("days", ())]:
            files_df = read_files(self.spark, self.source, days)
            if "plan" in progress:
                return self._carry_out(progress, files_df, handle)
            # Legacy checkpoints identify the files of their single pending step by key hash.
            handle(
                filter_by_key_hashes(files_df, progress["hashes"]),
                days,
                progress["number"],
            )
            self._save({"number": progress["number"]})
        return progress["number"]

    def _save(self, progress: dict) -> None:
        HadoopFileSystem(self.spark).write_text(
            self._progress_path, json.dumps(progress)
        )

    @property
    def _progress_path(self) -> str:
        return join_path(self.checkpoint, "step.json")

    @property
    def _table(self) -> DayTable:
        root = join_path(self.checkpoint, "files")
        return DayTable(
            self.spark, root, "ds", self.schema, options=LARGE_ROW_WRITE_OPTIONS
        )
