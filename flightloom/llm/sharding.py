"""Balanced, stable sharding with Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and the shards
claim their next free slot in round-robin order (Eisenbud et al., 2016). Slot counts differ by at
most one between shards, and adding or removing a shard leaves most other assignments unchanged.
"""

import hashlib
import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
# The lookup table is broadcast. This bounds its size regardless of data volume.
MAX_TABLE_SLOTS = 2_000_003


def _get_offset_and_stride(shard_id: int, num_slots: int) -> tuple[int, int]:
    """Return a shard's first slot and stride, which visits every slot as ``num_slots`` is prime."""
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    return (
        int.from_bytes(digest[:8]) % num_slots,
        int.from_bytes(digest[8:16]) % (num_slots - 1) + 1,
    )


def build_slot_table(
    shards: Collection[int], num_slots: int = TABLE_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot. 100 slots per shard keep the imbalance within 1%."""
    shard_ids = sorted(set(shards))
    if not 2 <= num_slots <= MAX_TABLE_SLOTS or any(
        num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_TABLE_SLOTS}")
    if not 1 <= len(shard_ids) <= num_slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    next_slots, strides = map(
        list,
        zip(*(_get_offset_and_stride(shard_id, num_slots) for shard_id in shard_ids)),
    )
    slot_table: list[int | None] = [None] * num_slots
    for step in range(num_slots):
        shard_idx = step % len(shard_ids)
        while slot_table[next_slots[shard_idx]] is not None:
            next_slots[shard_idx] = (
                next_slots[shard_idx] + strides[shard_idx]
            ) % num_slots
        slot_table[next_slots[shard_idx]] = shard_ids[shard_idx]
    return slot_table


def build_lookup_table(
    spark: SparkSession, shards: Collection[int], num_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Build the ``slot`` to ``shard`` lookup table, embedded in the query plan as one literal."""
    slot_table = F.split(
        F.lit(",".join(map(str, build_slot_table(shards, num_slots)))), ","
    ).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(slot_table).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame, key_col: str, shards: Collection[int], num_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Add or replace ``slot`` and ``shard`` using one hash and one lookup per row, with no shuffle.

    The assignment depends only on the key's string value, so it is stable across runs and integer
    types. Duplicate rows are kept. Rows with the same key share a shard, as do rows with a null key.
    """
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(num_slots)).cast(
        "int"
    )
    slotted_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = F.broadcast(build_lookup_table(df.sparkSession, shards, num_slots))
    return slotted_df.join(lookup_df, slotted_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    key_col: str,
    shards: Collection[int],
    num_slots: int = TABLE_SLOTS,
) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory. Large shards span many tasks."""
    sharded_df = assign_shards(df, key_col, shards, num_slots).drop("slot")
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
