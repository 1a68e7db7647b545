"""Tests for the permutation-based slot table and shard assignment."""

from collections import Counter

import pytest

from flightloom.llm import queries
from flightloom.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_slot_table(range(64)))
    assert len(slot_counts) == 64 and set(slot_counts.values()) == {1024, 1025}


@pytest.mark.parametrize("changed", [range(65), set(range(64)) - {17}])
def test_adding_or_removing_shard_reassigns_few_slots(changed):
    reassigned = [
        old != new
        for old, new in zip(build_slot_table(range(64)), build_slot_table(changed))
    ]
    assert 1 / 65 <= sum(reassigned) / len(reassigned) < 2 / 64


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (range(8), 7), ([0], 9), ([0], 1)]
)
def test_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assignment_matches_slot_table_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    sharded_df = queries.sharded_documents(spark, sample_dir)
    slot_table = build_slot_table(queries.SHARDS)
    plan = get_physical_plan(sharded_df, capsys)
    rows = sharded_df.select("slot", "shard").collect()
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("hashpartitioning", "Python", "Arrow", "RDD")
    )
    assert len(rows) == 1000 and all(slot_table[slot] == shard for slot, shard in rows)


def test_handles_null_keys_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a", "b"), (None, "a", "b"), (7, "a", "b"), (7, "c", "d")]
    bigint_key_df = create_df(spark, "k bigint, shard string, slot string", rows)
    int_key_df = create_df(spark, "k int, shard string, slot string", rows)
    sharded_df = assign_shards(bigint_key_df, "k", range(3), 101)
    assert sharded_df.columns == ["k", "slot", "shard"]
    assert (sharded_df.count(), sharded_df.distinct().count()) == (4, 2)
    assert_rows_equal(
        assign_shards(int_key_df, "k", range(3), 101), map(tuple, sharded_df.collect())
    )
    assert assign_shards(bigint_key_df.limit(0), "k", range(3), 101).isEmpty()


def test_written_shards_contain_each_row_exactly_once(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    write_shards(
        create_documents_df(spark, EDGE_CASE_TEXTS), output_dir, "doc_id", range(3), 101
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).drop("shard"), enumerate(EDGE_CASE_TEXTS)
    )
