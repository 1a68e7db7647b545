"""Substring deduplication: remove spans found in an earlier document, using fixed-block anchors.

If the earlier document is split into blocks of ``b`` words, any duplicate span of ``2b - 1`` words
covers one whole block. The search therefore has two stages, each linear in the corpus size:

1. *Probe.* The blocks of all documents form the index, and every rolling window of ``b`` words
   probes it. Both are shuffled as short hashes, since a false positive only costs a little work.
2. *Extend.* A hit and its matching block are both extended to the minimum length, with 0, 1, 2, ...
   of the added words on the left. Equal extensions are grouped by a long fingerprint, so a hit is
   checked against all its blocks at once rather than pairwise. Extensions that occur in an earlier
   document are merged into maximal spans.
"""

from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    offsets_to_row_indices,
    mark_run_starts,
    to_binary_array,
    to_list_array,
)
from flightloom.llm.buckets import RoutedRecords, Buckets, RecordCodec, mark_duplicates
from flightloom.llm.runtime import (
    ColumnBatch,
    interim_tables,
    materialize,
    map_texts,
    deduplicate_by_id,
    make_text_udf,
)
from flightloom.llm.words import split_words, hash_windows, locate_windows

MIN_WORDS = 13

_WINDOW, _BLOCK, _HIT = range(3)
_PROBE_RECORDS = RecordCodec(
    anchor=np.uint32, doc=np.int64, place=np.int32, role=np.uint8
)
_EXTENSION_RECORDS = RecordCodec(
    key=np.uint64, check=np.uint32, doc=np.int64, place=np.int32, later=np.bool_
)
_POSITION_RECORDS = RecordCodec(doc=np.int64, place=np.int32)
_SPAN_SCHEMA = "doc_id long, starts array<int>, ends array<int>"


def _emit_probes(chunk: pa.RecordBatch, block: int, buckets: Buckets) -> ColumnBatch:
    words = split_words(chunk["text"])
    row_indices, window_starts = locate_windows(words.bounds, block)
    anchors = hash_windows(words.hashes(), block)[window_starts]
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    positions = window_starts - words.bounds[row_indices]
    is_duplicate, is_redundant = mark_duplicates(anchors)
    roles = np.where(
        is_duplicate, _HIT, np.where(positions % block == 0, _BLOCK, _WINDOW)
    )
    targets = buckets.salted(anchors, is_redundant, doc_ids)
    return _PROBE_RECORDS.pack(
        buckets, targets, anchor=anchors, doc=doc_ids, place=positions, role=roles
    )


def _combine_probes(
    targets: np.ndarray, probes: SimpleNamespace, buckets: Buckets
) -> RoutedRecords:
    """Mark duplicate anchors as hits and route only the first of each to its target bucket.

    The choice of first record is deterministic across task attempts.
    """
    anchors = targets.astype(np.int64) << 32 | probes.anchor
    order = np.lexsort((probes.place, probes.doc, anchors))
    is_redundant = np.empty(len(anchors), bool)
    is_redundant[order] = ~mark_run_starts(anchors[order])
    roles = np.where(mark_duplicates(anchors)[0], _HIT, probes.role)
    return buckets.scattered(targets, is_redundant, probes.doc), vars(probes) | {
        "role": roles
    }


def _find_anchor_matches(probes: SimpleNamespace, buckets: Buckets) -> ColumnBatch:
    """Return the positions of windows that match a block, and of the matched blocks."""
    _, anchor_indices, counts = np.unique(
        probes.anchor, return_inverse=True, return_counts=True
    )
    is_indexed = np.zeros(len(counts), bool)
    is_indexed[anchor_indices[probes.role != _WINDOW]] = True
    is_hit = (is_indexed & (counts > 1))[anchor_indices] | (probes.role == _HIT)
    doc_ids = probes.doc[is_hit]
    return _POSITION_RECORDS.pack(
        buckets, buckets.of_id(doc_ids), doc=doc_ids, place=probes.place[is_hit]
    )


def _has_earlier_duplicate(
    keys: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of records whose key and checksum also occur with a smaller document id."""
    order = np.argsort(keys)
    if (
        mark_run_starts(keys[order]) != mark_run_starts(keys[order], checksums[order])
    ).any():
        order = np.lexsort((checksums, keys))
    is_run_start = mark_run_starts(keys[order], checksums[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_run_start))
    has_earlier = np.empty(len(keys), bool)
    has_earlier[order] = doc_ids[order] > min_doc_ids[np.cumsum(is_run_start) - 1]
    return has_earlier


def _emit_extensions(
    chunk: pa.RecordBatch, min_words: int, buckets: Buckets
) -> ColumnBatch:
    words = split_words(chunk["text"])
    (starts, offsets), (ends, _) = from_list_array(chunk["starts"]), from_list_array(
        chunk["ends"]
    )
    row_indices = offsets_to_row_indices(offsets)
    starts = np.maximum(starts, 0)
    lengths = np.maximum(
        np.minimum(ends, words.counts[row_indices] - min_words + 1) - starts, 0
    )
    row_indices = np.repeat(row_indices, lengths)
    positions = concat_ranges(starts, lengths)
    hashes = words.hashes()
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    window_starts = words.bounds[row_indices] + positions
    keys, checksums = (
        hash_windows(hashes, min_words, variant)[window_starts] for variant in (0, 1)
    )
    has_earlier = _has_earlier_duplicate(keys, checksums, doc_ids)
    fields = {
        "key": keys,
        "check": checksums,
        "doc": doc_ids,
        "place": positions,
        "later": has_earlier,
    }
    return _EXTENSION_RECORDS.pack(
        buckets, buckets.salted(checksums, has_earlier, doc_ids), **fields
    )


def _combine_extensions(
    targets: np.ndarray, found: SimpleNamespace, buckets: Buckets
) -> RoutedRecords:
    has_earlier = found.later | _has_earlier_duplicate(
        found.key, found.check, found.doc
    )
    return buckets.scattered(targets, has_earlier, found.doc), vars(found) | {
        "later": has_earlier
    }


def _confirm_duplicates(found: SimpleNamespace, buckets: Buckets) -> ColumnBatch:
    has_earlier = found.later | _has_earlier_duplicate(
        found.key, found.check, found.doc
    )
    doc_ids = found.doc[has_earlier]
    return _POSITION_RECORDS.pack(
        buckets, buckets.of_id(doc_ids), doc=doc_ids, place=found.place[has_earlier]
    )


def _merge_spans(found: SimpleNamespace, before: int, after: int) -> ColumnBatch:
    """Merge each document's ranges ``[place - before, place + after)`` into maximal spans."""
    doc_ids, row_indices = np.unique(found.doc, return_inverse=True)
    row_indices, positions = np.divmod(
        np.sort((row_indices << 32) + found.place), 1 << 32
    )
    is_span_start = mark_run_starts(row_indices) | (
        np.diff(positions, prepend=0) > before + after
    )
    offsets = np.searchsorted(row_indices[is_span_start], np.arange(len(doc_ids) + 1))
    return {
        "doc_id": doc_ids,
        "starts": to_list_array(positions[is_span_start] - before, offsets),
        "ends": to_list_array(positions[np.roll(is_span_start, -1)] + after, offsets),
    }


def _find_spans_in_unique_docs(docs_df: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    block = (min_words + 1) // 2
    buckets = Buckets.for_words(texts_df)
    with interim_tables(docs_df.sparkSession, "anchors") as checkpoint:
        probes_df = map_texts(
            texts_df,
            partial(_emit_probes, block=block, buckets=buckets),
            _PROBE_RECORDS.schema,
        )
        reducer, combiner = (
            partial(func, buckets=buckets)
            for func in (_find_anchor_matches, _combine_probes)
        )
        hits_df = _PROBE_RECORDS.per_bucket(
            buckets, probes_df, reducer, _POSITION_RECORDS.schema, combiner
        )
        merge_candidates = partial(_merge_spans, before=min_words - block, after=1)
        candidates_df = checkpoint(
            _POSITION_RECORDS.per_bucket(
                buckets, hits_df, merge_candidates, _SPAN_SCHEMA
            )
        )

        extend = partial(_emit_extensions, min_words=min_words, buckets=buckets)
        extensions_df = map_texts(
            texts_df.join(candidates_df, "doc_id"), extend, _EXTENSION_RECORDS.schema
        )
        reducer, combiner = (
            partial(func, buckets=buckets)
            for func in (_confirm_duplicates, _combine_extensions)
        )
        duplicates_df = _EXTENSION_RECORDS.per_bucket(
            buckets, extensions_df, reducer, _POSITION_RECORDS.schema, combiner
        )
        merge_duplicates = partial(_merge_spans, before=0, after=min_words)
        return materialize(
            _POSITION_RECORDS.per_bucket(
                buckets, duplicates_df, merge_duplicates, _SPAN_SCHEMA
            ),
            "repeated-spans",
        )


def find_duplicate_spans(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the maximal spans that `remove_duplicate_spans` would remove.

    Each row has a ``doc_id`` and the word offsets ``start`` and ``end``.
    """
    spans_df = _find_spans_in_unique_docs(deduplicate_by_id(docs_df), min_words)
    return spans_df.select(
        "doc_id", F.inline(F.arrays_zip("starts", "ends")).alias("start", "end")
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> ColumnBatch:
    words = split_words(texts)
    (starts, offsets), (ends, _) = from_list_array(starts), from_list_array(ends)
    row_indices = offsets_to_row_indices(offsets)
    start_words = words.bounds[row_indices] + starts
    end_words = words.bounds[row_indices] + ends
    # Also remove a span's trailing whitespace, or its leading whitespace if it ends the text.
    at_end = end_words == words.bounds[row_indices + 1]
    byte_starts = np.where(
        at_end & (starts > 0), words.ends[start_words - 1], words.starts[start_words]
    )
    byte_ends = np.where(
        at_end,
        words.offsets[row_indices + 1] - 1,
        words.starts.take(end_words, mode="clip"),
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        words.offsets[1:] - 1
    ] = False
    sizes = (
        np.diff(words.offsets)
        - 1
        - np.bincount(row_indices, byte_ends - byte_starts, len(texts)).astype(int)
    )
    cleaned_texts = to_binary_array(
        words.data[keep_mask], lengths_to_offsets(sizes)
    ).view(pa.large_string())
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(row_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
    }


def _with_spans_removed(docs_df: DataFrame, min_words: int) -> DataFrame:
    """Return each cleaned document as the struct ``row``, with the UDF result as ``cut``."""
    docs_df = deduplicate_by_id(docs_df)
    spans_df = _find_spans_in_unique_docs(docs_df, min_words)
    remove_spans_udf = make_text_udf(
        docs_df.sparkSession, _remove_spans, "text string, n_words long, n_removed long"
    )
    nested_df = docs_df.select(F.struct("*").alias("row"))
    joined_df = nested_df.join(
        spans_df, F.col("row.doc_id") == spans_df["doc_id"], "left"
    ).select(
        "row",
        remove_spans_udf(F.col("row.text").cast("string"), "starts", "ends").alias(
            "cut"
        ),
    )
    return joined_df.withColumn(
        "row", F.col("row").withField("text", F.col("cut.text"))
    )


def remove_duplicate_spans(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from ``text`` all runs of ``min_words`` words also found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original
    input, and repetition within a single document is kept. The remaining text keeps its whitespace.
    The columns ``n_words`` and ``n_removed`` are added or replaced; all others are preserved.

    A null text stays null and has no words. Rows are deduplicated by id, keeping the greatest
    text. A row with a null id keeps its full text and does not affect other rows.
    """
    count_cols = ["n_words", "n_removed"]
    cleaned_df = _with_spans_removed(docs_df.drop(*count_cols), min_words)
    return cleaned_df.select(
        "row.*", *(F.col("cut")[name].alias(name) for name in count_cols)
    )


def deduplicate_substrings(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove spans as `remove_duplicate_spans` does, returning only the input columns.

    Documents that have all their words removed are dropped.
    """
    cleaned_df = _with_spans_removed(docs_df, min_words)
    return cleaned_df.where("cut.n_removed = 0 OR cut.n_removed < cut.n_words").select(
        "row.*"
    )
