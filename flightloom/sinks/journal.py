"""Crash-safe partition overwrites for jobs that read from and write to the same table."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.functions.times import DayValue, parse_day
from flightloom.session import run_concurrently, use_performance_settings
from flightloom.sinks.day_table import DayTable
from flightloom.storage import HadoopFileSystem, escape_glob, join_path

_TABLE_NO = "_table_no"


@dataclass(frozen=True)
class Journal:
    """A write-ahead log that stages rows in ``folder`` until they are all written to ``tables``.

    A job that overwrites its own input cannot simply be rerun after a crash: some partitions
    are updated, some are not, and one may be missing. Such a job should call `recover` before
    reading and `commit` to write.
    """

    spark: SparkSession
    folder: str
    tables: Sequence[DayTable]

    def commit(
        self, df: DataFrame, *days: Sequence[DayValue], table_no: Column | int = 0
    ) -> None:
        """Overwrite day partitions with ``df``, given one list of days per table.

        ``table_no`` is the zero-based index of each row's target table.
        """
        fs = HadoopFileSystem(self.spark)
        df = df.withColumn(_TABLE_NO, F.lit(table_no))
        staging_dir = fs.new_folder(self.folder, "rows")
        with use_performance_settings(self.spark):
            df.write.mode("append").parquet(staging_dir.path)
        intent_dir = fs.new_folder(self.folder, "intent")
        plan = {
            "rows": staging_dir.path.rpartition("/")[2],
            "schema": df.schema.jsonValue(),
            "days": [[day and str(day) for day in table_days] for table_days in days],
        }
        fs.write_text(join_path(intent_dir.path, "plan.json"), json.dumps(plan))
        self._carry_out(plan)
        # Remove the intent record first so it never references partially deleted staging data.
        intent_dir.remove()
        staging_dir.remove()

    def recover(self) -> None:
        """Replay incomplete commits. Their directories are retained and marked as done."""
        fs = HadoopFileSystem(self.spark)
        for name in fs.names(self.folder):
            plan_path, done_path = (
                join_path(self.folder, name, file) for file in ("plan.json", "done")
            )
            if fs.exists(plan_path) and not fs.exists(done_path):
                self._carry_out(json.loads(fs.read_text(plan_path)))
                fs.write_text(done_path, "")

    def _carry_out(self, plan: dict) -> None:
        reader = self.spark.read.schema(StructType.fromJson(plan["schema"]))
        staged_df = reader.parquet(escape_glob(join_path(self.folder, plan["rows"])))

        def publish(table_no: int) -> None:
            days = [parse_day(day) for day in plan["days"][table_no]]
            table_df = staged_df.where(F.col(_TABLE_NO) == table_no).drop(_TABLE_NO)
            self.tables[table_no].replace(table_df, days)

        with use_performance_settings(self.spark):
            run_concurrently(self.spark, publish, range(len(self.tables)))
