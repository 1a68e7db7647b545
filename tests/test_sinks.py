"""Tests for partition and file overwrites, crash recovery and checkpoint locations."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flightloom.errors import MissingCheckpointDirError
from flightloom.session import session_defaults, session_settings
from flightloom.sinks.day_table import DayTable
from flightloom.sinks.journal import Journal
from flightloom.sinks.named_files import write_named_files
from flightloom.storage import SHARED_DIR_CONFIG_KEY, materialize, get_shared_dir
from tests.helpers import (
    assert_rows_equal,
    find_changed_dirs,
    create_df,
    get_file_mtimes,
)

SCHEMA = "ds date, n int"
FIRST = date(2024, 12, 31)
SECOND = date(2025, 1, 1)
ROWS = [(FIRST, 1), (FIRST, 1), (SECOND, 2), (None, 3)]


@pytest.fixture(params=[False, True], ids=["by day", "by month"])
def table(request, spark, tmp_path):
    day_table = DayTable(
        spark, str(tmp_path / "a [table]"), "ds", SCHEMA, by_month=request.param
    )
    day_table.replace(create_df(spark, SCHEMA, ROWS))
    return day_table


def get_partition_path(table, day):
    return Path(table.folder(day)).relative_to(table.root).as_posix()


def test_reads_all_or_selected_partitions(table):
    assert table.days() == [FIRST, SECOND, None]
    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(table.read([None, SECOND, date(2030, 1, 1)]), ROWS[2:])
    assert table.read([]).columns == ["ds", "n"]


@pytest.mark.parametrize(
    "new_rows", [[(FIRST, 9)], []], ids=["with rows", "without rows"]
)
def test_rerun_overwrites_only_target_partition(spark, table, new_rows):
    mtimes_before = get_file_mtimes(table.root)
    table.replace(create_df(spark, SCHEMA, new_rows), [FIRST])
    assert_rows_equal(table.read(), new_rows + ROWS[2:])
    assert find_changed_dirs(mtimes_before, table.root) == {
        get_partition_path(table, FIRST)
    }


def test_replace_all_preserves_unrelated_files(spark, table):
    unrelated_file = Path(table.root, "notes.txt")
    unrelated_file.write_text("kept")
    table.replace_all(create_df(spark, SCHEMA, [(SECOND, 5)]))
    assert_rows_equal(table.read(), [(SECOND, 5)])
    assert unrelated_file.exists()


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).select(
        F.lit(FIRST).alias("ds"), F.raise_error("lost").alias("n")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, [FIRST, SECOND])
    assert_rows_equal(table.read(), ROWS)


def test_file_count_scales_with_partition_size(spark, tmp_path):
    day = F.when(F.col("id") % 5000 == 0, FIRST).otherwise(SECOND)
    df = spark.range(200_000, numPartitions=8).select(
        day.alias("ds"), F.hash("id").alias("n")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        DayTable(spark, str(tmp_path), "ds", SCHEMA).replace(df)
    partition_dirs = [key.partition("/")[0] for key in get_file_mtimes(tmp_path)]
    assert (
        partition_dirs.count(f"ds={FIRST}") == 1
        and partition_dirs.count(f"ds={SECOND}") >= 4
    )


def test_add_batch_is_idempotent(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), "ds", SCHEMA)
    for batch_id in (0, 1, 1):
        table.add_batch(create_df(spark, SCHEMA, [(FIRST, batch_id)]), batch_id)
    assert_rows_equal(table.read(), [(FIRST, 0), (FIRST, 1)])


def test_named_files_are_sorted_replaced_and_written_even_if_empty(spark, tmp_path):
    keys = {FIRST: "a/first.parquet", SECOND: "b/second.parquet"}
    for rows in (ROWS[:3], [(FIRST, None), (FIRST, 8), (FIRST, 7)]):
        write_named_files(
            create_df(spark, SCHEMA, rows), str(tmp_path), keys, sort_keys=["n"]
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]
    actual = {
        key: pq.read_table(tmp_path / key).to_pydict()
        for key in get_file_mtimes(tmp_path)
    }
    assert actual == {keys[FIRST]: {"n": [7, 8, None]}, keys[SECOND]: {"n": []}}


def test_journal_recovers_interrupted_commit_exactly_once(
    spark, table, tmp_path, crash
):
    journal = Journal(spark, str(tmp_path / "journal"), [table])
    with crash(), pytest.raises(InterruptedError):
        journal.commit(table.read([FIRST]).withColumn("n", F.col("n") * 2), [FIRST])
    journal.recover()
    with crash():
        journal.recover()
    assert_rows_equal(table.read(), [(FIRST, 2)] * 2 + ROWS[2:])


def test_checkpoints_are_written_to_configured_directory(spark):
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY)
    mtimes_before = get_file_mtimes(shared_dir)
    assert materialize(spark.range(3)).count() == 3
    assert find_changed_dirs(mtimes_before, shared_dir)


def test_cluster_requires_shared_checkpoint_directory():
    cluster_spark = Mock(**{"conf.get.return_value": None})
    cluster_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(MissingCheckpointDirError):
        get_shared_dir(cluster_spark)


def test_session_defaults_preserve_user_settings_and_reset_on_exit(spark):
    user_key = "spark.flightloom.own"
    unset_key = "spark.flightloom.other"
    with session_settings(spark, {user_key: "user"}):
        with session_defaults(spark, {user_key: "default", unset_key: "default"}):
            assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (
                "user",
                "default",
            )
        assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == (
            "user",
            None,
        )
