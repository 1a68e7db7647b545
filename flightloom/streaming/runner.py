"""Utilities for starting streaming queries and writing their updates idempotently.

These streams have no watermark because late data is never dropped. Aggregation state is therefore
retained for the lifetime of the checkpoint, and is stored in RocksDB instead of on the heap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.times import DayValue
from flightloom.operators.joins import equi_join
from flightloom.operators.relational import collect_distinct_days, create_empty_df
from flightloom.session import session_defaults, use_performance_settings
from flightloom.sinks.day_table import DayTable
from flightloom.sinks.journal import Journal
from flightloom.storage import cached, escape_glob, join_path

REFRESH_INTERVAL = "15 minutes"

# By default a file stream ignores files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files from ``source_dir`` as a stream. Any other streaming source also works."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.parquet(escape_glob(source_dir))


def start_stream(
    stream_df: DataFrame,
    handle: BatchHandler,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``handle``.

    The query triggers every 15 minutes or, with ``available_now``, processes all available data
    and stops. After a restart from the same ``checkpoint_dir``, the last micro-batch may be
    replayed with the same batch ID.
    """
    spark = stream_df.sparkSession
    trigger = (
        {"availableNow": True}
        if available_now
        else {"processingTime": REFRESH_INTERVAL}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Process the batch in the original session, since its cloned session may have AQE off."""
        with use_performance_settings(spark):
            handle(create_empty_df(spark, batch_df.schema).union(batch_df), batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", join_path(checkpoint_dir, "progress"))
        .trigger(**trigger)
    )
    with use_performance_settings(spark), session_defaults(spark, _STATE_STORE_CONFIG):
        return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def get_stream_journal(table: DayTable, checkpoint_dir: str) -> Journal:
    """Return the journal a stream uses to overwrite partitions of ``table`` that it also reads."""
    return Journal(table.spark, join_path(checkpoint_dir, "journal"), [table])


def upsert(
    table: DayTable,
    checkpoint_dir: str,
    keys_df: DataFrame,
    updates_df: DataFrame,
    days: Sequence[DayValue],
) -> None:
    """Replace rows that match ``keys_df`` with ``updates_df`` in the partitions for ``days``."""
    journal = get_stream_journal(table, checkpoint_dir)
    journal.recover()
    if set(days).isdisjoint(table.days()):
        table.replace(updates_df)
    else:
        unchanged_df = equi_join(
            table.read(days), keys_df, keys_df.columns, "anti", match_nulls=True
        )
        journal.commit(unchanged_df.unionByName(updates_df), days)


def sync_aggregate_to_table(
    aggregate_df: DataFrame,
    key_columns: Sequence[str],
    table: DayTable,
    checkpoint_dir: str,
    available_now: bool = False,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, rewriting only the affected day partitions."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            days = collect_distinct_days(updates_df, table.day_column)
            upsert(
                table,
                checkpoint_dir,
                updates_df.select(*key_columns),
                transform(updates_df),
                days,
            )

    return start_stream(aggregate_df, upsert_batch, checkpoint_dir, available_now)
