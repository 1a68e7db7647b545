"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Texts are normalised to templates that replace such words with typed placeholders: "Mia ran 5 miles"
becomes "NAME ran NUMBER UNIT". Sliding windows over the document templates are hash-joined with
those of the items. Windows aligned with an item match if they fill its slots consistently: values
repeated in the item are repeated in the document, and distinct names stay distinct. The verbatim
lower-cased words are matched in the same way, to detect copies that have lost the capitalisation
used to identify names. A window that is mostly placeholders would match any numeric table, so it
counts only when aligned with an *anchor* window (the ``sound`` column), which is at least half
literal words.

A *boilerplate* window is one shared by many items, such as part of an instruction. Joining on it
would pair all those items with every document that contains it. Documents with the same boilerplate
match signature are therefore evaluated once, using the smallest ``doc_id`` as their representative.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    lengths_to_offsets,
    isin_hashes,
    mix,
    concat_ranges,
    mark_run_starts,
    to_list_array,
)
from flightloom.llm.runtime import (
    ColumnBatch,
    CheckpointFn,
    interim_tables,
    materialize,
    map_texts,
    aggregate_by_key,
)
from flightloom.llm.words import (
    DIGIT,
    UPPER,
    Words,
    extract_normalised_words,
    hash_windows,
    hash_word_list,
)
from flightloom.operators.relational import with_pushdown_barrier

WINDOW_WORDS = 8
MIN_WORDS = 13
BOILERPLATE_ITEM_THRESHOLD = 32

_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_PLACEHOLDERS = mix(np.arange(4, dtype=np.uint64))

# English words for numbers.
_NUMBER_WORDS = hash_word_list(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen"
)
# Units of length, mass, volume, time, money and so on. Only treated as units after a number.
_UNIT_WORDS = hash_word_list(
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches"
    " foot feet ft yard yards mile miles mph mg g kg gram grams kilogram kilograms ounce ounces oz"
    " pound pounds lb lbs ton tons ml l liter liters litre litres gallon gallons cup cups second"
    " seconds minute minutes hour hours day days week weeks month months year years cent cents"
    " dollar dollars euro euros yen percent degree degrees watt watts volt volts kb mb gb"
)
# Common sentence starters, which are not treated as names when capitalised.
_COMMON_WORDS = hash_word_list(
    "a an the this that these those i you he she it we they his her its their there each every all"
    " some no if when while after before then so but and or as at by for from in of on to with how"
    " what which who where why is are was were do does did can find calculate compute given let"
)

# A Bloom filter (16 MiB regardless of benchmark size) prunes non-matching windows before the join.
_FILTER_BITS = 1 << 27
_FILTER_SHIFTS = (0, 18, 37)

_PAIR_COLUMNS = ["doc_id", "item_id", "item_words"]
_WINDOW_KEYS = ["verbatim", "key"]
_OCCURRENCE_KEYS = [*_WINDOW_KEYS, "at"]
_WINDOW_SCHEMA = (
    "id long, verbatim boolean, key long, place long, first_word long, last_word long,"
    " n_words long, slots array<long>, sound boolean"
)


def _classify_slots(
    hashes: np.ndarray, initials: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    slot_types = np.full(len(hashes), _LITERAL, np.uint8)
    slot_types[(initials == UPPER) & ~isin_hashes(hashes, _COMMON_WORDS)] = _NAME
    is_number = (initials == DIGIT) | isin_hashes(hashes, _NUMBER_WORDS)
    slot_types[is_number] = _NUMBER
    after_number = np.flatnonzero(np.roll(is_number, 1) & ~is_text_start)
    slot_types[after_number[isin_hashes(hashes[after_number], _UNIT_WORDS)]] = _UNIT
    return slot_types


def _build_template_view(
    ids: pa.Array,
    words: Words,
    hashes: np.ndarray,
    slot_types: np.ndarray,
    is_text_start: np.ndarray,
    width: int,
    select_windows: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Build the template windows chosen by ``select_windows``.

    Consecutive words of the same slot type, such as "Mary Ann" or "3.5", are merged into one slot.
    """
    token_starts = np.flatnonzero(
        (slot_types == _LITERAL) | mark_run_starts(slot_types) | is_text_start
    )
    slot_types = slot_types[token_starts]
    hashes = np.add.reduceat(hashes, token_starts)
    is_slot = slot_types != _LITERAL
    bounds = np.searchsorted(token_starts, words.bounds)
    keys = hash_windows(np.where(is_slot, _PLACEHOLDERS[slot_types], hashes), width)

    positions = select_windows(keys)
    slot_offsets = lengths_to_offsets(is_slot)
    row_idx = np.searchsorted(bounds, positions, "right") - 1
    n_slots = slot_offsets[positions + width] - slot_offsets[positions]
    in_bounds = positions + width <= bounds[row_idx + 1]
    positions = positions[in_bounds]
    row_idx = row_idx[in_bounds]
    n_slots = n_slots[in_bounds]

    slot_values = (hashes[is_slot] << np.uint64(2) | slot_types[is_slot]).view(np.int64)
    window_ends = np.append(token_starts, words.bounds[-1])[positions + width]
    columns = {
        "id": ids.take(row_idx),
        "key": keys[positions].view(np.int64),
        "place": positions - bounds[row_idx],
        "first_word": token_starts[positions] - words.bounds[row_idx],
        "last_word": window_ends - 1 - words.bounds[row_idx],
        "n_words": words.counts[row_idx],
        "slots": to_list_array(
            slot_values[concat_ranges(slot_offsets[positions], n_slots)],
            lengths_to_offsets(n_slots),
        ),
        "sound": 2 * n_slots <= width,
    }
    return pa.table(columns)


def _extract_template_windows(
    texts: DataFrame, width: int, select_windows: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Extract verbatim and template windows from ``id, text`` rows.

    ``select_windows`` takes the window keys and returns the indices of those to keep.
    """

    def extract_windows(chunk: pa.RecordBatch) -> ColumnBatch:
        words, initials = extract_normalised_words(chunk["text"])
        hashes = words.hashes()
        is_text_start = np.zeros(len(initials), bool)
        is_text_start[words.bounds[:-1][words.counts > 0]] = True
        slot_types = _classify_slots(hashes, initials, is_text_start)
        verbatim, templated = (
            _build_template_view(
                chunk["id"],
                words,
                hashes,
                view_types,
                is_text_start,
                width,
                select_windows,
            )
            for view_types in (np.zeros_like(slot_types), slot_types)
        )
        # A template window without slots would duplicate the verbatim window.
        has_slot = pc.greater(pc.list_value_length(templated["slots"]), 0)
        windows = pa.concat_tables([verbatim, templated.filter(has_slot)])
        columns = {
            name: windows[name].combine_chunks() for name in windows.column_names
        }
        return {**columns, "verbatim": np.arange(len(windows)) < len(verbatim)}

    return map_texts(
        texts.selectExpr("bigint(id) AS id", "string(text) AS text"),
        extract_windows,
        _WINDOW_SCHEMA,
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    shifted = (F.shiftrightunsigned("key", shift) for shift in _FILTER_SHIFTS)
    bits = [key.bitwiseAND(_FILTER_BITS - 1) for key in shifted]
    cells = (
        item_windows.select(F.explode(F.array(*bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_FILTER_BITS // 64, "<i8")
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter.view(np.uint8)


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    candidate_idx = np.arange(len(keys))
    for shift in _FILTER_SHIFTS:
        bits = (keys[candidate_idx] >> np.uint64(shift)).view(np.int64) & (
            _FILTER_BITS - 1
        )
        candidate_idx = candidate_idx[(bloom_filter[bits >> 3] >> (bits & 7)) & 1 == 1]
    return candidate_idx


def _is_consistent_substitution(slot_pairs: Column) -> Column:
    """Check that distinct (item value, document value) pairs form a consistent substitution.

    Each item value must map to a single document value, and distinct names must stay distinct.
    """
    name_pairs = F.filter(slot_pairs, lambda pair: pair["was"].bitwiseAND(3) == _NAME)
    is_single_valued = F.size(F.array_distinct(slot_pairs["was"])) == F.size(slot_pairs)
    return is_single_valued & (
        F.size(F.array_distinct(name_pairs["now"])) == F.size(name_pairs)
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _find_alignments(matches: DataFrame, coverage: Column) -> DataFrame:
    """Return consistent alignments that have an anchor window, with their coverage in ``covered``.

    Non-anchor windows can extend an alignment but never invalidate it.
    """
    slot_pairs = F.arrays_zip("was", "now")
    is_anchor = F.col("sound")
    alignments = matches.groupBy(
        *_PAIR_COLUMNS, "verbatim", F.col("at") - F.col("place")
    ).agg(
        F.bool_or(is_anchor).alias("anchored"),
        _collect_array_union(coverage).alias("covered"),
        _collect_array_union(slot_pairs).alias("fillings"),
        _collect_array_union(F.when(is_anchor, coverage)).alias("sound_covered"),
        _collect_array_union(F.when(is_anchor, slot_pairs)).alias("sound_fillings"),
    )
    full_coverage = F.when(
        _is_consistent_substitution(F.col("fillings")), F.col("covered")
    )
    anchored = alignments.where(
        F.col("anchored") & _is_consistent_substitution(F.col("sound_fillings"))
    )
    return anchored.withColumn(
        "covered", full_coverage.otherwise(F.col("sound_covered"))
    )


def _find_leaks_in_matches(matches: DataFrame, min_words: int) -> DataFrame:
    """Return the document-item pairs whose consistent window matches cover enough words."""
    alignments = _find_alignments(matches, F.sequence("first_word", "last_word"))
    n_matched = F.size(_collect_array_union(F.col("covered")))
    n_verbatim = F.size(
        _collect_array_union(F.when(F.col("verbatim"), F.col("covered")))
    )
    pairs = alignments.groupBy(*_PAIR_COLUMNS).agg(
        n_matched.cast("long").alias("matched_words"),
        (n_verbatim < n_matched).alias("reworded"),
    )
    return pairs.where(
        F.col("matched_words") >= F.least("item_words", F.lit(min_words))
    )


def _compute_match_signatures(doc_windows: DataFrame) -> DataFrame:
    """Hash each document's windows into a signature invariant to shifts and renamed slot values."""
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("verbatim", "at", "key", "now"))
    )
    slot_values = with_pushdown_barrier(
        F.array_distinct(F.flatten("held.now")).alias("values")
    )

    def normalise_window(window: Column) -> Column:
        offset = F.when(~window["verbatim"], window["at"] - F.col("held")[0]["at"])
        value_codes = F.transform(
            window["now"], lambda value: F.array_position("values", value)
        )
        return F.struct(window["key"], offset, value_codes).cast("string")

    signature = F.sha2(
        F.array_join(F.transform("held", normalise_window), ""), 256
    ).alias("shape")
    windows_by_doc = doc_windows.groupBy("doc_id").agg(sorted_windows.alias("held"))
    return windows_by_doc.select("*", slot_values).select("doc_id", signature)


def _get_contributing_windows(matches: DataFrame) -> DataFrame:
    """Return the document windows that contribute to each document-item pair."""
    alignments = _find_alignments(matches, F.array(F.struct(*_OCCURRENCE_KEYS)))
    return alignments.select(*_PAIR_COLUMNS, F.inline("covered"))


def _find_leaks_with_boilerplate(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    boilerplate: DataFrame,
    checkpoint: CheckpointFn,
    min_words: int,
) -> DataFrame:
    """Find leaks via rare windows, then assign each remaining boilerplate window to its closest item."""
    rare_windows = item_windows.join(boilerplate, _WINDOW_KEYS, "left_anti")
    candidate_pairs = (
        doc_windows.join(rare_windows, _WINDOW_KEYS)
        .select("doc_id", "item_id")
        .distinct()
    )
    matches = candidate_pairs.join(item_windows, "item_id").join(
        doc_windows, ["doc_id", *_WINDOW_KEYS]
    )
    direct_leaks = checkpoint(_find_leaks_in_matches(matches, min_words))

    doc_boilerplate = doc_windows.join(boilerplate, _WINDOW_KEYS, "left_semi")
    # Only windows with slots need to be aligned by position.
    doc_boilerplate = checkpoint(
        doc_boilerplate.withColumn("at", F.expr("IF(verbatim, 0, at)")).distinct()
    )
    leaked_item_windows = direct_leaks.select("doc_id", "item_id").join(
        item_windows, "item_id"
    )
    matches = leaked_item_windows.join(doc_boilerplate, ["doc_id", *_WINDOW_KEYS])
    assigned = (
        _get_contributing_windows(matches)
        .select("doc_id", *_OCCURRENCE_KEYS, F.lit(False).alias("open"))
        .distinct()
    )
    # An assigned window cannot select another item, but still counts towards that item's coverage.
    doc_boilerplate = checkpoint(
        doc_boilerplate.join(assigned, ["doc_id", *_OCCURRENCE_KEYS], "left").fillna(
            {"open": True}
        )
    )
    unresolved = doc_boilerplate.join(
        doc_boilerplate.where("open").select("doc_id"), "doc_id", "left_semi"
    )
    signatures = checkpoint(
        _compute_match_signatures(
            unresolved.withColumn("key", F.xxhash64("key", "open"))
        )
    )
    representatives = signatures.groupBy("shape").agg(F.min("doc_id").alias("doc_id"))

    matches = doc_boilerplate.join(representatives, "doc_id", "left_semi").join(
        item_windows, _WINDOW_KEYS
    )
    unassigned = _get_contributing_windows(matches).join(
        doc_boilerplate.where("open"), ["doc_id", *_OCCURRENCE_KEYS], "left_semi"
    )
    rank_key = F.struct(F.col("item_words") - F.col("matched_words"), "item_id")
    closest_item = F.min_by(F.struct(*direct_leaks.columns[1:]), rank_key).alias("leak")
    candidate_leaks = unassigned.join(
        _find_leaks_in_matches(matches, min_words), _PAIR_COLUMNS
    )
    best_matches = (
        candidate_leaks.groupBy("doc_id", *_OCCURRENCE_KEYS)
        .agg(closest_item)
        .join(representatives, "doc_id")
    )
    leaks_by_signature = aggregate_by_key(
        best_matches, ["shape"], F.collect_set("leak").alias("leaks")
    )
    return direct_leaks.unionByName(
        signatures.join(leaks_by_signature, "shape").select("doc_id", F.inline("leaks"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
    stock_items: int = BOILERPLATE_ITEM_THRESHOLD,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs where the document contains the benchmark item.

    Matching windows must cover ``min_words`` of the item's words, or all of a shorter item. Case
    and punctuation are ignored. ``matched_words`` and ``item_words`` report the coverage, and
    ``reworded`` is true if part of it matched only as a template. Each text is scanned once in
    full, and only windows that pass a fixed-size Bloom filter are shuffled.

    Windows shared by more than ``stock_items`` items are boilerplate. They count towards coverage
    as usual, but do not produce a pair for every item. A boilerplate window not accounted for by an
    item found through rarer windows is assigned to the matching item with the fewest unmatched words.

    Null texts, rows with a null id, and items of fewer than ``window_words`` words never match.
    An item whose template has no anchor window can only match verbatim.
    Ties and items with duplicate text resolve to the smallest id. Rows that share a ``doc_id`` are
    evaluated together, and extra columns are ignored.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("id")).dropna()
    with interim_tables(docs.sparkSession, "templates") as checkpoint:
        item_windows = checkpoint(
            _extract_template_windows(
                items, window_words, lambda keys: np.arange(len(keys))
            )
        )
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows)
        )
        texts = docs.select(F.col("doc_id").alias("id"), "text").dropna()
        doc_windows = _extract_template_windows(
            texts,
            window_words,
            lambda keys: _probe_bloom_filter(keys, broadcast_filter.value),
        )

        doc_windows = doc_windows.selectExpr(
            "id AS doc_id", *_WINDOW_KEYS, "place AS at", "slots AS now"
        )
        item_windows = item_windows.withColumnsRenamed(
            {"id": "item_id", "n_words": "item_words", "slots": "was"}
        )
        item_counts = item_windows.groupBy(*_WINDOW_KEYS).agg(
            F.count_distinct("item_id").alias("items")
        )
        boilerplate = item_counts.where(F.col("items") > stock_items)
        if boilerplate.isEmpty():
            leaks = _find_leaks_in_matches(
                doc_windows.join(item_windows, _WINDOW_KEYS), min_words
            )
        else:
            leaks = _find_leaks_with_boilerplate(
                checkpoint(doc_windows),
                item_windows,
                checkpoint(boilerplate),
                checkpoint,
                min_words,
            )
        return materialize(leaks, "benchmark-leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    leaks = find_leaks(docs, benchmark, window_words, min_words).select("doc_id")
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")
