"""Hash bucketing and record packing for shuffling one small record per word of a corpus.

Spark's per-row overhead is several times the size of such a record. Each task therefore packs its
records for one hash bucket into a single row of binary columns, and Spark groups those rows by
bucket. The bucket count scales with the corpus to keep the bucket size constant.

With terabytes of text there are more buckets than words in a chunk, so each row would again hold a
single record. The shuffle then runs in two stages: first to a relay that merges records from many
chunks for a range of buckets, then to the target bucket. Each stage has a fan-out of the square
root of the bucket count. Relays also pre-aggregate records, so a hot key present in every chunk
reaches its bucket only once per relay.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    from_binary_array,
    mix,
    mark_run_starts,
    to_binary_array,
)
from flightloom.llm.runtime import ColumnBatch, map_groups
from flightloom.session import shuffle_partitions

# Text per bucket: at most about a million words, but enough to amortise the Python call overhead.
_MOST_TEXT_BYTES = 6_000_000
_MIN_TEXT_BYTES = 150_000
# Above this, rows hold fewer than ten records and row overhead costs more than a second shuffle.
_MOST_DIRECT_BUCKETS = 32_768

# The target bucket of each record, and the record fields as named arrays.
RoutedRecords = tuple[np.ndarray, Mapping[str, np.ndarray]]
Combiner = Callable[[np.ndarray, SimpleNamespace], RoutedRecords]


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning into ``count`` buckets.

    If ``span`` is above 1, each range of ``span`` buckets shares a set of relays.
    """

    count: int
    span: int = 1

    @classmethod
    def for_words(cls, docs: DataFrame) -> "Buckets":
        """Choose the bucket count and span from the total size of the ``text`` column."""
        total_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        min_parallelism = min(
            2 * shuffle_partitions(docs.sparkSession), total_bytes // _MIN_TEXT_BYTES
        )
        count = max(total_bytes // _MOST_TEXT_BYTES + 1, min_parallelism)
        return cls(count, 1 if count <= _MOST_DIRECT_BUCKETS else math.isqrt(count) + 1)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket using its high 32 bits. The mapping is non-decreasing."""
        scaled = (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)
        return scaled.astype(np.min_scalar_type(self.count))

    def of_id(self, ids: np.ndarray) -> np.ndarray:
        """Return the bucket of each document id."""
        return self.of(mix(ids.astype(np.uint64)))

    def salted(
        self, hashes: np.ndarray, is_resolved: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Bucket each record by hash, or by document id if it was already resolved in its task.

        This limits skew: even a passage shared by a third of all documents sends only one record
        per chunk to its hash bucket.
        """
        targets = self.of(hashes)
        targets[is_resolved] = self.of_id(ids[is_resolved])
        return targets

    def scattered(
        self, targets: np.ndarray, is_resolved: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Salt records at a relay like `salted`, keeping them within the relay's bucket range."""
        salt = (mix(ids.astype(np.uint64)) % self.span).astype(targets.dtype)
        return np.where(
            is_resolved, (targets // self.span * self.span + salt) % self.count, targets
        )


def mark_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    repeat_idx = np.flatnonzero(~mark_run_starts(keys[order]))
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[repeat_idx]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[repeat_idx - 1]] = True
    return is_duplicated, is_redundant


class RecordCodec:
    """Packs records into binary columns and unpacks them, given the NumPy dtype of each field.

    Record order is preserved within each bucket for a single call to `pack`.
    """

    def __init__(self, **fields: type):
        self._fields = fields
        self.schema = ", ".join(
            ["bucket int", *(f"{name} binary" for name in ("onward", *fields))]
        )

    def pack(
        self, buckets: Buckets, targets: np.ndarray, **fields: np.ndarray
    ) -> ColumnBatch:
        """Pack records into rows routed to their target buckets."""
        return self._rows(targets, buckets.span, fields)

    def unpack(self, rows: pa.Table) -> SimpleNamespace:
        """Unpack rows into one array per record field."""
        fields = {
            name: from_binary_array(rows[name], dtype)[0]
            for name, dtype in self._fields.items()
        }
        return SimpleNamespace(**fields)

    def relayed(
        self, buckets: Buckets, packed_df: DataFrame, combine: Combiner | None = None
    ) -> DataFrame:
        """Run the relay stage, if needed, so that each packed row targets a single ``bucket``."""

        def forward_records(rows: pa.Table) -> ColumnBatch:
            range_start = rows["bucket"][0].as_py() // buckets.span * buckets.span
            targets = (
                from_binary_array(rows["onward"], np.uint16)[0].astype(np.int32)
                + range_start
            )
            records = self.unpack(rows)
            targets, fields = (
                combine(targets, records) if combine else (targets, vars(records))
            )
            return self._rows(targets, 1, fields)

        return (
            map_groups(packed_df, ["bucket"], forward_records, self.schema)
            if buckets.span > 1
            else packed_df
        )

    def per_bucket(
        self,
        buckets: Buckets,
        packed_df: DataFrame,
        func: Callable[[SimpleNamespace], ColumnBatch],
        schema: str,
        combine: Combiner | None = None,
    ) -> DataFrame:
        """Shuffle packed rows and apply ``func`` to the records of each bucket."""
        routed_df = self.relayed(buckets, packed_df, combine)
        return map_groups(
            routed_df, ["bucket"], lambda rows: func(self.unpack(rows)), schema
        )

    def _rows(
        self, targets: np.ndarray, span: int, fields: Mapping[str, np.ndarray]
    ) -> ColumnBatch:
        """Build one packed row for each non-empty range of ``span`` buckets."""
        range_ids = targets // span
        order = np.argsort(range_ids, kind="stable")
        starts = np.flatnonzero(mark_run_starts(range_ids[order]))
        bounds = np.append(starts, len(order))
        row_buckets = range_ids[order[starts]] * span
        values = {
            name: fields[name].astype(dtype, copy=False)[order]
            for name, dtype in self._fields.items()
        }
        if span > 1:
            values["onward"] = (targets[order] % span).astype(np.uint16)
            # Each range has as many relays as buckets. Choose one with an order-independent
            # checksum, because a retried task may receive its records in a different order.
            checksums = (
                np.add.reduceat(array.astype(np.uint64), starts)
                for array in values.values()
            )
            row_buckets = row_buckets + mix(sum(map(mix, checksums))) % span
        columns = {
            name: to_binary_array(array, bounds) for name, array in values.items()
        }
        return {
            "bucket": row_buckets,
            "onward": pa.nulls(len(starts), pa.binary()),
            **columns,
        }
