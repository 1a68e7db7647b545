"""Pack examples into training sequences using vector bin packing.

A sequence has three limits: tokens, segments, and loss tokens (those that contribute to the loss).
It is filled greedily with the example whose demand has the greatest dot product with the remaining
capacity, both normalised by the limits (Panigrahy et al., 2011). A sequence with unused loss-token
capacity thus favours an example with a long answer, and one without favours a long prompt.

Each task tokenises and packs its own partition, a few thousand rows at a time, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import lengths_to_offsets, from_list_array, to_binary_array
from flightloom.llm.runtime import ColumnBatch, chunk_ranges, map_partitions
from flightloom.llm.tokens import CachingEncoder, shared_encoder
from flightloom.operators.relational import with_pushdown_barrier

_POOL_BYTES = 4 * 1024 * 1024
_PIECE_SCHEMA = (
    "start long, length long, example_tokens long, sequence_id long, offset long,"
    " loss_tokens long, ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence.

    If no example fits a gap of at least ``min_cut`` tokens, one is split and its prefix fills the
    gap. With None, only examples that exceed a limit on their own are split.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    min_cut: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be positive")


def plan_pieces(
    bounds: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Pack the examples ``bounds[i]:bounds[i + 1]`` of one token array.

    Returns rows of ``begin, end, sequence_id, offset, loss_tokens``, sorted by ``begin``.
    """
    cumulative_loss = lengths_to_offsets(loss_mask)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    weights = 1.0 / capacity**2

    def find_piece_end(begin: int, end: int, remaining: np.ndarray) -> int:
        loss_limit_end = (
            cumulative_loss.searchsorted(cumulative_loss[begin] + remaining[2], "right")
            - 1
        )
        return min(end, begin + remaining[0], loss_limit_end)

    items = []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        while begin < end:
            items.append((begin, begin := find_piece_end(begin, end, capacity)))
    begins, ends = np.array(items, np.int64).reshape(-1, 2).T
    demand = np.array(
        [
            ends - begins,
            np.ones_like(ends),
            cumulative_loss[ends] - cumulative_loss[begins],
        ]
    )
    demand = demand.astype(float)
    pieces = []
    n_pending = len(items)
    sequence_id = 0

    while n_pending:
        remaining = capacity.copy()
        while n_pending and remaining[0] and remaining[1]:
            # A packed item has no demand left and scores 0, like one that does not fit.
            scores = (
                (remaining * weights)
                @ demand
                * ((demand[0] <= remaining[0]) & (demand[2] <= remaining[2]))
            )
            item = scores.argmax()
            if not scores[item]:
                item = demand[0].argmax()
            begin, end = begins[item], find_piece_end(
                begins[item], ends[item], remaining
            )
            fits = end == ends[item]
            if not fits and (
                limits.min_cut is None or end - begin < max(limits.min_cut, 1)
            ):
                break
            loss_tokens = cumulative_loss[end] - cumulative_loss[begin]
            pieces.append(
                (begin, end, sequence_id, limits.tokens - remaining[0], loss_tokens)
            )
            remaining -= (end - begin, 1, loss_tokens)
            demand[:, item] -= (end - begin, fits, loss_tokens)
            begins[item], n_pending = end, n_pending - fits
        sequence_id += 1
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def _iter_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["parts"].flatten()).to_numpy()
        )
        row_bytes = np.diff(
            byte_offsets[lengths_to_offsets(batch["parts"].value_lengths().to_numpy())]
        )
        yield from (
            batch[row_range] for row_range in chunk_ranges(row_bytes, _POOL_BYTES)
        )


def _tokenise(
    pool: pa.RecordBatch, encoder: CachingEncoder, eos_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids with ``eos_id`` after every part, the loss mask and example boundaries."""
    ids, part_bounds = encoder.encode(pool["parts"].flatten())
    ids = np.insert(ids, part_bounds[1:], eos_id)
    part_bounds = part_bounds + np.arange(len(part_bounds))
    part_loss_mask, example_offsets = from_list_array(pool["bears_loss"])
    return (
        ids,
        np.repeat(part_loss_mask, np.diff(part_bounds)),
        part_bounds[example_offsets],
    )


def _pack_examples(
    examples: DataFrame, tokenizer_path: str, eos_id: int, limits: SequenceLimits
) -> DataFrame:
    """Pack rows with ``parts`` and ``bears_loss`` arrays. All other columns form the key."""
    key_schema = examples.drop("parts", "bears_loss").schema
    keys = key_schema.names
    sc = examples.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        n_sequences = 0
        for pool in _iter_pools(batches):
            ids, loss_mask, bounds = _tokenise(
                pool, shared_encoder(tokenizer_json.value), eos_id
            )
            begins, ends, sequence_ids, offsets, loss_tokens = plan_pieces(
                bounds, loss_mask, limits
            ).T
            row_idx, piece_bounds = np.searchsorted(
                bounds, begins, "right"
            ) - 1, np.append(begins, len(ids))
            yield {
                **{key: pool[key].take(row_idx) for key in keys},
                "start": begins - bounds[row_idx],
                "length": ends - begins,
                "example_tokens": np.diff(bounds)[row_idx],
                "sequence_id": (pool["partition"][0].as_py() << 32)
                + n_sequences
                + sequence_ids,
                "offset": offsets,
                "loss_tokens": loss_tokens,
                "ids": to_binary_array(ids, piece_bounds),
                "loss_mask": to_binary_array(loss_mask.view(np.uint8), piece_bounds),
            }
            n_sequences += sequence_ids.max() + 1

    utf8_parts = F.transform("parts", lambda part: F.make_valid_utf8(part))
    # Without the barrier, a projection over a local relation would give every row partition id 0.
    partition_id = with_pushdown_barrier(F.spark_partition_id().alias("partition"))
    with_partition_id = examples.withColumn("parts", utf8_parts).select(
        "*", partition_id
    )
    return map_partitions(
        with_partition_id, pack_partition, f"{key_schema.toDDL()}, {_PIECE_SCHEMA}"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(min_cut=8),
) -> DataFrame:
    """Pack every ``text``, followed by ``eos_id``. All tokens contribute to the loss.

    Returns one row per piece: ``doc_id``; its ``start`` and ``length`` within the document's
    ``example_tokens``; its ``sequence_id`` and ``offset`` (pieces are contiguous in a sequence);
    ``loss_tokens``; ``ids`` as little-endian uint32; and ``loss_mask`` with one byte per id.
    Sequence ids are unique but not consecutive. They depend on row order, so if the input comes
    from a shuffle, write the result before reusing it.

    A null or empty text yields only ``eos_id``. Long texts are split, never truncated. Duplicate
    rows and rows with a null id are packed like any other, and other columns are ignored. Ties
    between examples are broken by input order.
    """
    examples = docs.select(
        F.col("doc_id").cast("long"),
        F.array(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("parts"),
        F.array(F.lit(True)).alias("bears_loss"),
    )
    return _pack_examples(examples, tokenizer_path, eos_id, limits)


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(segments=16, loss_tokens=1536),
    loss_role: str = "assistant",
    turns_per_example: int = 256,
) -> DataFrame:
    """Pack ``conv_id, turn, role, text`` instruction data, with loss only on ``loss_role`` turns.

    An example is a conversation's turns in order, each followed by ``eos_id``. A new example,
    numbered by ``section``, starts every ``turns_per_example`` turns, so a long conversation is
    never collected into one row. The output is as in `pack_documents`, with ``conv_id`` and
    ``section`` in place of ``doc_id``.

    A null text is treated as empty, a null turn sorts first, and a null role is excluded from the
    loss. Rows are deduplicated by conversation and turn, keeping the greatest by role and text.
    """
    message = F.struct("role", F.coalesce("text", F.lit("")).alias("text"))
    deduplicated = turns.groupBy("conv_id", "turn").agg(F.max(message).alias("said"))
    section = F.floor(F.coalesce("turn", F.lit(0)) / turns_per_example).alias("section")
    sorted_turns = F.array_sort(
        F.collect_list(F.struct("turn", "said.role", "said.text"))
    )
    examples = deduplicated.groupBy("conv_id", section).agg(
        sorted_turns["text"].alias("parts"),
        F.transform(
            sorted_turns["role"], lambda role: role.eqNullSafe(loss_role)
        ).alias("bears_loss"),
    )
    return _pack_examples(examples, tokenizer_path, eos_id, limits)
