"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

A count ``c`` is quantised to the level ``1 + floor(log2 c)``, and its n-gram is inserted once for
every level up to that one. A lookup probes successive levels until one is absent. Most n-grams
occur once, so they average about two bytes each and no pruning is needed. A false positive can
only overestimate a count, which is capped by the counts of the n-gram's prefix and suffix.

The model is a table with one block per hash bucket. A small model is broadcast, so texts are scored
without a shuffle. A larger one stays distributed, and lookup requests are shuffled to its blocks.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    lengths_to_offsets,
    distinct_hashes,
    look_up,
    mix,
    concat_ranges,
    mark_run_starts,
)
from flightloom.llm.buckets import RoutedRecords, Buckets, RecordCodec
from flightloom.llm.runtime import (
    ColumnBatch,
    arrow_schema,
    materialize,
    map_groups,
    map_texts,
)
from flightloom.llm.words import split_words
from flightloom.session import session_defaults

BROADCAST_BYTES = 192 * 1024 * 1024

# Each entry sets five bits of one 64-bit cell, giving a false positive rate of about 1%.
_BITS_PER_ENTRY = 12
_NUM_HASHES = 5
_MAX_LEVEL = 64
_HASH_STEP = 0x9E3779B97F4A7C15
_END_OF_TEXT = np.uint64(0xE7037ED1A0B428DB)
_ONE = np.uint64(1)
_HALF_KEY_BITS = np.uint64(32)

_NGRAM_RECORDS = RecordCodec(key=np.uint64, count=np.int64)
_LOOKUP_REQUESTS = RecordCodec(low=np.uint32, high=np.uint32, asker=np.uint32)
_LOOKUP_RESPONSES = RecordCodec(block=np.uint32, level=np.uint8, count=np.int64)
_BLOCK_SCHEMA = (
    "bucket int, cells binary, words binary, counts binary, n_tokens long, n_words long"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Each UDF call processes only a few megabytes, so a worker that is idle for a minute has a hung
# connection. Without a timeout, Spark would wait forever instead of retrying the task.
_UDF_TIMEOUT_SETTINGS = {
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "60",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}

# Maps keys to their Bloom filter levels and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BloomModel:
    """Bloom filter blocks, each with its exact unigram counts, plus model-wide totals."""

    blocks: DataFrame
    order: int
    buckets: Buckets
    n_tokens: int
    n_words: int
    filter_bytes: int

    @property
    def size_bytes(self) -> int:
        """Upper bound on the in-memory size of the full model."""
        return self.filter_bytes + 16 * (self.n_words + self.buckets.count)


def _materialize_with_timeout(rows: DataFrame, label: str) -> DataFrame:
    with session_defaults(rows.sparkSession, _UDF_TIMEOUT_SETTINGS):
        return materialize(rows, label)


def _hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the n-gram keys for each length, each token's position in its text, and text offsets.

    Each key hashes the n-gram ending at that token. Unigram keys are odd. The end token also serves
    as the context of a text's first word, so an n-gram of length ``n`` is valid from position
    ``n - 2`` onwards.
    """
    words = split_words(texts, lower_ascii=True)
    tokens = np.insert(words.hashes(), words.bounds[1:], _END_OF_TEXT) | _ONE
    keys = [tokens]
    while len(keys) < order:
        keys.append(mix(np.roll(keys[-1], 1) * np.uint64(_HASH_STEP) + tokens) & ~_ONE)
    return (
        keys,
        concat_ranges(0, words.counts + 1),
        words.bounds + np.arange(len(words.bounds)),
    )


def _get_probe_positions(
    keys: np.ndarray, level: int, n_cells
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask for each key at the given level.

    Both are derived from the key's low 32 bits, because the high 32 bits select the block.
    """
    hashed = mix((keys << _HALF_KEY_BITS) + np.uint64(level * _HASH_STEP % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for hash_idx in range(_NUM_HASHES):
        masks |= _ONE << (hashed >> np.uint64(6 * hash_idx) & np.uint64(63))
    return ((hashed >> np.uint64(32)) * n_cells >> np.uint64(32)).view(np.int64), masks


def _count_grams(chunk: pa.RecordBatch, order: int, buckets: Buckets) -> ColumnBatch:
    keys, positions, _ = _hash_ngrams(chunk["text"], order)
    valid_keys = [
        ngram_keys[positions >= length - 2] for length, ngram_keys in enumerate(keys, 1)
    ]
    unique_keys, counts = np.unique(np.concatenate(valid_keys), return_counts=True)
    return _NGRAM_RECORDS.pack(
        buckets, buckets.of(unique_keys), key=unique_keys, count=counts
    )


def _sum_ngram_counts(targets: np.ndarray, grams: SimpleNamespace) -> RoutedRecords:
    keys, first_idx, inverse = np.unique(
        grams.key, return_index=True, return_inverse=True
    )
    return targets[first_idx], {"key": keys, "count": np.bincount(inverse, grams.count)}


def _build_block(rows: pa.Table) -> ColumnBatch:
    grams = _NGRAM_RECORDS.unpack(rows)
    keys, inverse = distinct_hashes(grams.key)
    counts = np.bincount(inverse, grams.count).astype(np.int64)
    levels = np.frexp(counts)[1]
    cells = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        np.bitwise_or.at(
            cells,
            *_get_probe_positions(keys[levels >= level], level, np.uint64(len(cells)))
        )
    is_unigram = keys & _ONE == _ONE
    return {
        "bucket": rows["bucket"][:1],
        "cells": [cells.tobytes()],
        "words": [keys[is_unigram].tobytes()],
        "counts": [counts[is_unigram].tobytes()],
        "n_tokens": [counts[is_unigram].sum()],
        "n_words": [is_unigram.sum()],
    }


def train_model(docs: DataFrame, order: int = 2) -> BloomModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in the ``text`` column.

    Texts are split on ASCII whitespace, A to Z are lower-cased, and one end token is appended. Null
    texts are treated as empty, and duplicate rows are counted each time. Counts are pre-aggregated
    in each task before the shuffle, so frequent n-grams do not cause skew.
    """
    if order < 1:
        raise ValueError("order must be positive")
    texts = docs.select(F.col("text").cast("string"))
    buckets = Buckets.for_words(texts)
    grams = map_texts(
        texts,
        partial(_count_grams, order=order, buckets=buckets),
        _NGRAM_RECORDS.schema,
    )
    grams = _NGRAM_RECORDS.relayed(buckets, grams, _sum_ngram_counts)
    blocks = _materialize_with_timeout(
        map_groups(grams, ["bucket"], _build_block, _BLOCK_SCHEMA), "language-model"
    )
    totals = blocks.agg(
        F.sum("n_tokens"), F.sum("n_words"), F.sum(F.length("cells"))
    ).first()
    return BloomModel(blocks, order, buckets, *(total or 0 for total in totals))


class _ModelBlocks:
    """In-memory model blocks for a contiguous bucket range. Missing blocks are treated as empty."""

    def __init__(self, rows: Iterable, bucket_range: range, n_cells: int, n_words: int):
        self._held = bucket_range
        self._cells = np.zeros(n_cells + 1, np.uint64)
        self._starts = np.full(len(bucket_range), n_cells)
        self._sizes = np.ones(len(bucket_range), np.uint64)
        self._words = np.empty(n_words, np.uint64)
        counts = np.empty(n_words, np.int64)
        cell_offset = word_offset = 0
        for row in rows:
            cells, words = (
                np.frombuffer(row[name], np.uint64) for name in ("cells", "words")
            )
            block_idx = bucket_range.index(row["bucket"])
            self._starts[block_idx], self._sizes[block_idx] = cell_offset, len(cells)
            self._cells[cell_offset : cell_offset + len(cells)] = cells
            self._words[word_offset : word_offset + len(words)] = words
            counts[word_offset : word_offset + len(words)] = np.frombuffer(
                row["counts"], np.int64
            )
            cell_offset = cell_offset + len(cells)
            word_offset = word_offset + len(words)
        # Counts have low cardinality, so dictionary-encode them to save memory.
        self._counts, codes = np.unique(
            counts[np.argsort(self._words)], return_inverse=True
        )
        self._counts = np.append(0, self._counts)
        self._numbers = (codes + 1).astype(np.min_scalar_type(len(self._counts)))
        self._words.sort()

    def look_up(
        self, buckets: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's level and exact unigram count from its bucket's block (see `Lookup`)."""
        block_idx = buckets.astype(int) - self._held.start
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            cell_idx, masks = _get_probe_positions(
                keys[active_idx], level, self._sizes[block_idx[active_idx]]
            )
            active_idx = active_idx[
                self._cells[self._starts[block_idx[active_idx]] + cell_idx] & masks
                == masks
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        counts = np.zeros(len(keys), np.int64)
        unigram_idx = np.flatnonzero(keys & _ONE)
        counts[unigram_idx] = self._counts[
            look_up(self._words, self._numbers, keys[unigram_idx])
        ]
        return levels, counts


def _dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = 0.75 * np.exp2(np.arange(_MAX_LEVEL + 1)) - 0.5
    midpoints[0] = 0
    return midpoints[levels]


def _score_batch(
    rows: pa.Table, lookup: Lookup, order: int, weight: float, mass: float
) -> ColumnBatch:
    keys, positions, bounds = _hash_ngrams(rows["text"], order)
    unique_keys, inverses = zip(*map(distinct_hashes, keys))
    offsets = lengths_to_offsets([len(ngram_keys) for ngram_keys in unique_keys])
    levels, counts = lookup(np.concatenate(unique_keys))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, bounds[:-1])

    current_levels, *higher_order_levels = (
        levels[offset:][inverse] for offset, inverse in zip(offsets, inverses)
    )
    unigram_counts = counts[: offsets[1]]
    probs = (_dequantize_counts(current_levels) + 0.5) / mass
    for length, ngram_levels in enumerate(higher_order_levels, 2):
        context_levels = np.roll(current_levels, 1) * (positions >= length - 2)
        current_levels = np.minimum(
            ngram_levels, np.minimum(context_levels, current_levels)
        )
        relative_freq = _dequantize_counts(current_levels) / np.maximum(
            _dequantize_counts(context_levels), 1
        )
        probs = np.where(
            context_levels > 0, weight * relative_freq + (1 - weight) * probs, probs
        )
    return {
        "doc_id": rows["doc_id"],
        "n_tokens": np.diff(bounds),
        "n_known": sum_per_text((unigram_counts > 0).astype(np.int64)[inverses[0]]),
        "base_score": sum_per_text(
            np.log10((unigram_counts + 0.5) / mass)[inverses[0]]
        ),
        "score": sum_per_text(np.log10(probs)),
    }


def _score_by_broadcast(
    texts: DataFrame, model: BloomModel, score: Callable
) -> DataFrame:
    buckets = model.buckets
    sizes = (model.filter_bytes // 8, model.n_words)
    all_blocks = _ModelBlocks(
        model.blocks.toLocalIterator(), range(buckets.count), *sizes
    )
    broadcast_blocks = texts.sparkSession.sparkContext.broadcast(all_blocks)

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return broadcast_blocks.value.look_up(buckets.of(keys), keys)

    scores = map_texts(texts, lambda chunk: score(chunk, lookup), _SCORE_SCHEMA)
    try:
        return _materialize_with_timeout(scores, "text-scores")
    finally:
        broadcast_blocks.destroy()


def _build_lookup_requests(
    batch: pa.Table, order: int, buckets: Buckets
) -> ColumnBatch:
    """Build requests for the keys that `_score_batch` will look up, in the same order."""
    keys_by_length = map(np.sort, _hash_ngrams(batch["text"], order)[0])
    keys = np.concatenate(
        [sorted_keys[mark_run_starts(sorted_keys)] for sorted_keys in keys_by_length]
    )
    high_bits = (keys >> _HALF_KEY_BITS) * (keys & _ONE)
    source_buckets = np.full(len(keys), batch["bucket"][0].as_py(), np.uint32)
    return _LOOKUP_REQUESTS.pack(
        buckets, buckets.of(keys), low=keys, high=high_bits, asker=source_buckets
    )


def _serve_lookup_requests(
    request_rows: pa.Table, block: pa.Table, text_buckets: Buckets
) -> ColumnBatch:
    """Look up the requested keys in one model block and return the packed responses.

    Keys are deduplicated first, because every batch requests the hot keys, which have the most
    levels to probe.
    """
    requests = _LOOKUP_REQUESTS.unpack(request_rows)
    rows = block.to_pylist()
    bucket = request_rows["bucket"][0].as_py()
    sizes = sum(len(row["cells"]) // 8 for row in rows), sum(
        row["n_words"] for row in rows
    )
    swapped, inverse = distinct_hashes(
        requests.low.astype(np.uint64) << _HALF_KEY_BITS | requests.high
    )
    keys = swapped << _HALF_KEY_BITS | swapped >> _HALF_KEY_BITS
    bucket_ids = np.full(len(swapped), bucket, np.uint32)
    levels, counts = _ModelBlocks(rows, range(bucket, bucket + 1), *sizes).look_up(
        bucket_ids, keys
    )
    responses = {
        "block": bucket_ids[inverse],
        "level": levels[inverse],
        "count": counts[inverse],
    }
    return _LOOKUP_RESPONSES.pack(text_buckets, requests.asker, **responses)


def _score_by_shuffle(
    texts: DataFrame, model: BloomModel, score: Callable
) -> DataFrame:
    """Score texts by shuffling each batch's distinct n-grams to the model blocks for lookup.

    The responses are cogrouped with the batch that requested them. Only unigrams, which need exact
    counts, send the high 32 bits of their key. Responses omit the key entirely, relying on each
    block to return them in request order.
    """
    order = model.order
    buckets = model.buckets
    text_buckets = Buckets.for_words(texts)
    response_schema = arrow_schema(_LOOKUP_RESPONSES.schema)
    score_schema = arrow_schema(_SCORE_SCHEMA)

    def serve_requests(request_rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(request_rows):
            return response_schema.empty_table()
        return pa.Table.from_pydict(
            _serve_lookup_requests(request_rows, block, text_buckets), response_schema
        )

    def score_with_responses(batch: pa.Table, response_rows: pa.Table) -> pa.Table:
        responses = _LOOKUP_RESPONSES.unpack(response_rows)

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            request_order = np.argsort(buckets.of(keys), kind="stable")
            response_idx = np.empty(len(keys), int)
            response_idx[request_order] = np.argsort(responses.block, kind="stable")
            return responses.level[response_idx], responses.count[response_idx]

        return pa.Table.from_pydict(score(batch, lookup), score_schema)

    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(text_buckets.count)).cast("int")
    batches = texts.withColumn("bucket", bucket)
    build_requests = partial(_build_lookup_requests, order=order, buckets=buckets)
    requests_df = _LOOKUP_REQUESTS.relayed(
        buckets,
        map_groups(batches, ["bucket"], build_requests, _LOOKUP_REQUESTS.schema),
    )
    block_groups = requests_df.groupBy("bucket").cogroup(model.blocks.groupBy("bucket"))
    responses_df = _LOOKUP_RESPONSES.relayed(
        text_buckets,
        block_groups.applyInArrow(serve_requests, _LOOKUP_RESPONSES.schema),
    )
    batch_groups = batches.groupBy("bucket").cogroup(responses_df.groupBy("bucket"))
    return _materialize_with_timeout(
        batch_groups.applyInArrow(score_with_responses, _SCORE_SCHEMA), "text-scores"
    )


def score_texts(
    docs: DataFrame,
    model: BloomModel,
    weight: float = 0.3,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each text.

    ``base_score`` uses exact unigram counts, with add-0.5 smoothing over the vocabulary plus one
    unknown word. ``score`` uses only the Bloom filter: for a known context, it interpolates the
    relative frequency (``weight``) with the lower-order estimate (``1 - weight``). The model is
    broadcast if it fits within ``broadcast_bytes``; the result is the same either way.

    A null or empty text is scored as a single end token. Duplicate rows and rows with a null id are
    scored normally, and extra columns are ignored. A model trained on no texts scores everything 0.
    """
    if not 0 <= weight < 1:
        raise ValueError("weight must be at least 0 and below 1")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    mass = model.n_tokens + 0.5 * (model.n_words + 1)
    score = partial(_score_batch, order=model.order, weight=weight, mass=mass)
    can_broadcast = model.size_bytes <= broadcast_bytes
    return (_score_by_broadcast if can_broadcast else _score_by_shuffle)(
        texts, model, score
    )
