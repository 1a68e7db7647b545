"""A flight store partitioned by departure day that supports upserts of late-arriving updates."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.functions.times import DayValue, utc_date
from flightloom.operators.joins import fits_broadcast
from flightloom.plans.flights.changes import (
    CHANGE_ORDER,
    apply_changes,
    get_latest_updates,
    is_newer,
)
from flightloom.sinks.day_table import DayTable
from flightloom.sinks.journal import Journal
from flightloom.storage import HadoopFileSystem, cached, join_path


@dataclass(frozen=True)
class FlightStore:
    """A flight store under ``root``, whose ``flights`` directory is a plain Parquet table.

    Deleted rows move to the ``withdrawn`` directory as tombstones. They prevent an older,
    out-of-order update from restoring the flight, and let a newer one restore all its columns.
    """

    spark: SparkSession
    root: str

    def load(self, flights: DataFrame) -> None:
        """Overwrite the store with ``flights``, a snapshot with no updates applied."""
        fs = HadoopFileSystem(self.spark)
        if fs.exists(self._schema_file):
            self._journal().recover()
        snapshot = flights.withColumns(
            {
                "changed_at": F.lit(None).cast("timestamp"),
                "update_id": F.lit(None).cast("bigint"),
                "departure_dt": utc_date("departure_time"),
            }
        )
        fs.write_text(self._schema_file, snapshot.schema.json())
        current, withdrawn = self._tables()
        current.replace_all(snapshot)
        withdrawn.replace_all(snapshot.where(F.lit(False)))

    def merge(self, updates: DataFrame) -> list[DayValue]:
        """Upsert the latest update for each flight and return the days rewritten in ``flights``.

        Only the old and new partitions of changed flights are rewritten. Already applied or
        superseded updates are ignored, so the result does not depend on merge order. An
        interrupted merge is completed first.
        """
        journal = self._journal()
        journal.recover()
        with cached(self._pending(updates)) as pending:
            partitions = pending.select(F.inline("places")).distinct().collect()
            current_days = [day for is_deleted, day in partitions if not is_deleted]
            withdrawn_days = [day for is_deleted, day in partitions if is_deleted]
            if partitions:
                new_ids = pending.where("is_unknown").select("flight_id")
                target = self._rows(current_days, withdrawn_days).unionByName(
                    new_ids, allowMissingColumns=True
                )
                merged = apply_changes(target, pending.select("flight_id", "change"))
                output = merged.withColumn("departure_dt", utc_date("departure_time"))
                journal.commit(
                    output,
                    current_days,
                    withdrawn_days,
                    table_no=F.col("is_deleted").cast("int"),
                )
        return current_days

    def read(self) -> DataFrame:
        """Read the current flights with ``departure_dt`` and their latest update's time and ID."""
        return self._tables()[0].read()

    @property
    def _schema_file(self) -> str:
        return join_path(self.root, "schema.json")

    def _tables(self) -> list[DayTable]:
        schema = StructType.fromJson(
            json.loads(HadoopFileSystem(self.spark).read_text(self._schema_file))
        )
        paths = (join_path(self.root, name) for name in ("flights", "withdrawn"))
        return [DayTable(self.spark, path, "departure_dt", schema) for path in paths]

    def _journal(self) -> Journal:
        return Journal(self.spark, join_path(self.root, "journal"), self._tables())

    def _rows(
        self,
        current_days: Sequence[DayValue] | None = None,
        withdrawn_days: Sequence[DayValue] | None = None,
    ) -> DataFrame:
        current, withdrawn = self._tables()
        current_rows = current.read(current_days).withColumn("is_deleted", F.lit(False))
        return current_rows.union(
            withdrawn.read(withdrawn_days).withColumn("is_deleted", F.lit(True))
        )

    def _pending(self, updates: DataFrame) -> DataFrame:
        """Return the latest update for each flight, unless already applied or superseded.

        ``places`` lists the affected day partitions of the current and withdrawn tables. For a
        small batch of updates, only the rows of the flights in that batch are shuffled.
        """
        stored_rows = self._rows()
        changed_ids = updates.select("flight_id")
        if fits_broadcast(changed_ids):
            stored_rows = stored_rows.join(
                F.broadcast(changed_ids), "flight_id", "semi"
            )
        # All rows of a flight share the same last update and occupy at most one partition per day.
        stored_state = stored_rows.groupBy("flight_id").agg(
            *(F.max(name).alias(name) for name in CHANGE_ORDER),
            F.collect_set(F.struct("is_deleted", "departure_dt")).alias("old_places"),
        )
        new_day = utc_date("change.departure_time").alias("departure_dt")
        new_partition = F.array(F.struct("change.is_deleted", new_day))
        partitions = F.coalesce(
            F.concat("old_places", new_partition), new_partition
        ).alias("places")
        return (
            get_latest_updates(updates)
            .join(stored_state, "flight_id", "left")
            .where(is_newer(F.col("change")))
            .select(
                "flight_id",
                "change",
                partitions,
                F.isnull("old_places").alias("is_unknown"),
            )
        )
