"""Exact Jaccard similarity self-join on word shingles, using prefix and bitmap filtering.

1. Prune documents that have too many unshared shingles to reach the similarity threshold.
   Deduplicate identical shingle sets, keeping one representative of each.
2. Prefix filter: with shingles sorted by ascending frequency, two similar sets must share a prefix
   shingle. A *tile* is a (shingle, size band) block, and comparisons happen only within a tile.
3. Bitmap filter: each set has a signature with one bit toggled per shingle. The Hamming distance
   gives an upper bound on the overlap, and only pairs that pass are intersected as sorted arrays.

`find_similar_pairs` returns every matching pair of distinct sets. Grouping only needs connectivity,
so documents are first compared with their tile's pivot, and then only with documents outside their
current group. No edge between groups is missed.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    offsets_to_row_indices,
    mark_run_starts,
    to_list_array,
)
from flightloom.llm.buckets import RoutedRecords, Buckets, RecordCodec, mark_duplicates
from flightloom.llm.components import connected_components
from flightloom.llm.runtime import (
    ColumnBatch,
    CheckpointFn,
    interim_tables,
    materialize,
    map_partitions,
    map_texts,
    deduplicate_by_id,
    aggregate_by_key,
)
from flightloom.llm.words import split_words, hash_windows, locate_windows

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Tiles are split into cells with at most roughly this many documents on each side of the join.
CELL_DOCS = 512

_BITMAP_WORDS = 16
_TILE_KEYS = ["shingle", "band"]
_ENTRY_COLUMNS = [*_TILE_KEYS, "doc_id", "size", "remaining", "resident"]
_SHINGLE_RECORDS = RecordCodec(key=np.uint32, doc=np.int64, shared=np.bool_)
_COUNT_RECORDS = RecordCodec(doc=np.int64, count=np.int32)
_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, bitmap array<long>, shingles array<long>"
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
    words = split_words(texts, lower_ascii=True)
    # Pad texts shorter than the shingle width so that they produce one shingle.
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rows, window_starts = locate_windows(offsets, width)
    keys = hash_windows(padded, width)[window_starts]
    all_rows = np.arange(len(texts) + 1)
    for start, end in itertools.pairwise(np.searchsorted(rows, all_rows).tolist()):
        keys[start:end].sort()
    distinct = mark_run_starts(rows, keys)
    return keys[distinct], np.searchsorted(rows[distinct], all_rows)


def _emit_shingles(chunk: pa.RecordBatch, width: int, buckets: Buckets) -> ColumnBatch:
    """Emit each distinct shingle once per chunk, so that frequent shingles do not skew a bucket."""
    keys, offsets = compute_shingle_sets(chunk["text"], width)
    shared, duplicate = mark_duplicates(keys)
    keys = keys[~duplicate]
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))[~duplicate]
    return _SHINGLE_RECORDS.pack(
        buckets, buckets.of(keys), key=keys, doc=doc_ids, shared=shared[~duplicate]
    )


def _merge_shingles(targets: np.ndarray, shingles: SimpleNamespace) -> RoutedRecords:
    shared, duplicate = mark_duplicates(targets.astype(np.int64) << 32 | shingles.key)
    fields = vars(shingles) | {"shared": shingles.shared | shared}
    return targets[~duplicate], {
        name: values[~duplicate] for name, values in fields.items()
    }


def _count_unshared_shingles(
    shingles: SimpleNamespace, buckets: Buckets
) -> ColumnBatch:
    """Count the shingles unique to each document. A 32-bit key collision can only undercount."""
    unshared = ~(shingles.shared | mark_duplicates(shingles.key)[0])
    doc_ids, counts = np.unique(shingles.doc[unshared], return_counts=True)
    return _COUNT_RECORDS.pack(
        buckets, buckets.of_id(doc_ids), doc=doc_ids, count=counts
    )


def _sum_unshared_counts(tallies: SimpleNamespace) -> ColumnBatch:
    doc_ids, doc_indices = np.unique(tallies.doc, return_inverse=True)
    return {
        "doc_id": doc_ids,
        "own": np.bincount(doc_indices, tallies.count).astype(np.int64),
    }


def _compute_signatures(chunk: pa.RecordBatch, width: int, percent: int) -> ColumnBatch:
    keys, offsets = compute_shingle_sets(chunk["text"], width)
    sizes = np.diff(offsets)
    shared_counts = sizes - chunk["own"].fill_null(0).to_numpy()
    has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    is_candidate = has_id & (sizes > 0) & (100 * shared_counts >= percent * sizes)
    keys, offsets = keys[np.repeat(is_candidate, sizes)], lengths_to_offsets(
        sizes * is_candidate
    )

    bitmap_offsets = lengths_to_offsets(is_candidate * _BITMAP_WORDS)
    bitmaps = np.zeros(bitmap_offsets[-1], np.uint64)
    word, bit = np.divmod(keys % np.uint64(64 * _BITMAP_WORDS), np.uint64(64))
    np.bitwise_xor.at(
        bitmaps,
        bitmap_offsets[offsets_to_row_indices(offsets)] + word.astype(int),
        1 << bit,
    )
    shingle_sets = (
        keys[start:end] for start, end in itertools.pairwise(offsets.tolist())
    )
    return {
        "doc_id": chunk["doc_id"],
        "size": sizes,
        "digest": [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ],
        "bitmap": to_list_array(bitmaps.view(np.int64), bitmap_offsets),
        "shingles": to_list_array(keys.view(np.int64), offsets),
    }


def _build_signature_table(
    docs: DataFrame, checkpoint: CheckpointFn, width: int, percent: int
) -> DataFrame:
    """Compute each document's set size, plus shingles, digest and bitmap for match candidates."""
    if width < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingles need a word, and min_percent must lie between 1 and 100"
        )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = Buckets.for_words(texts)
    emit_fn = partial(_emit_shingles, width=width, buckets=buckets)
    shingles = map_texts(texts.dropna(), emit_fn, _SHINGLE_RECORDS.schema)
    count_fn = partial(_count_unshared_shingles, buckets=buckets)
    counts = _SHINGLE_RECORDS.per_bucket(
        buckets, shingles, count_fn, _COUNT_RECORDS.schema, _merge_shingles
    )
    unshared = checkpoint(
        _COUNT_RECORDS.per_bucket(
            buckets, counts, _sum_unshared_counts, "doc_id long, own long"
        )
    )
    signature_fn = partial(_compute_signatures, width=width, percent=percent)
    return checkpoint(
        map_texts(
            texts.join(unshared, "doc_id", "left"), signature_fn, _SHINGLE_SET_SCHEMA
        )
    )


class _TileJoin:
    """Tiled similarity self-join over the output of `_build_signature_table`."""

    def __init__(
        self,
        signatures: DataFrame,
        checkpoint: CheckpointFn,
        percent: int,
        cell_docs: int,
    ):
        self._sets = signatures.where("digest IS NOT NULL")
        self._save = checkpoint
        self._percent = percent
        self._cell_docs = cell_docs

    def links(self) -> DataFrame:
        """Return all matches between distinct sets, and each duplicate with its representative."""
        duplicates, entries = self._copies_and_entries()
        pairs = self._cell_pairs(self._unsettled(entries, groups=duplicates.limit(0)))
        return self._verified(pairs).union(duplicates.withColumn("jaccard", F.lit(1.0)))

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every document with at least one match."""
        duplicates, entries = self._copies_and_entries()

        # Use the document with the fewest rarer shingles as pivot: it is nearest its group's centre.
        singletons = entries.withColumn("group", F.col("doc_id"))
        rarer_count = F.expr("size - remaining")
        groups = self._merge(
            duplicates, self._pivot_pairs(singletons, F.col("resident"), rarer_count)
        )
        max_unmerged = float("inf")
        for iteration in itertools.count():
            entries = self._unsettled(entries, groups)
            prev_max = max_unmerged
            max_unmerged = entries.selectExpr("max(members - main.members)").first()[0]
            if max_unmerged is None:
                return groups
            if max_unmerged <= self._cell_docs or max_unmerged > 0.9 * prev_max:
                return self._merge(groups, self._cell_pairs(entries))
            outside_main = F.expr("group != main.group")
            hash_order = F.xxhash64("doc_id", F.lit(iteration))
            pairs = self._pivot_pairs(
                entries, F.col("resident") & outside_main, hash_order
            )
            groups = self._merge(groups, pairs)

    def _copies_and_entries(self) -> tuple[DataFrame, DataFrame]:
        """Map duplicates to their representative (``first``) and build `_entries` for the rest."""
        representatives = aggregate_by_key(
            self._sets, ["digest"], F.min("doc_id").alias("first")
        )
        duplicates = self._sets.join(representatives, "digest").where("doc_id != first")
        duplicates = self._save(duplicates.select("doc_id", "first"))
        return duplicates, self._entries(
            self._sets.join(duplicates, "doc_id", "left_anti")
        )

    def _enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold, given the sum of both set sizes."""
        return overlap * (100 + self._percent) >= total_size * self._percent

    def _entries(self, signatures: DataFrame) -> DataFrame:
        """Build the prefix index, with one row per document and tile.

        ``remaining`` counts the shingles from the tile's shingle onwards. A document probes every
        size band that could hold a smaller match. It is ``resident`` (indexed) in the tiles where
        a match of equal or greater size could find it.
        """
        postings = signatures.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        doc_freqs = self._save(postings.groupBy("shingle").count().where("count > 1"))
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        by_doc = postings.join(doc_freqs, "shingle").groupBy("doc_id", "size")
        shared_count = F.size("shared")
        min_overlap = F.expr(f"(size * {self._percent} + 99) DIV 100")
        prefix = F.slice(
            "shared",
            1,
            F.greatest(shared_count - min_overlap + 1, F.lit(0)).cast("int"),
        )
        prefixes = by_doc.agg(rarest_first.alias("shared")).select(
            "doc_id",
            "size",
            shared_count.alias("shared"),
            F.posexplode(prefix).alias("place", "shingle"),
        )
        min_band = F.floor(F.log2(min_overlap))
        doc_band = F.floor(F.log2("size"))
        entries = prefixes.withColumn("band", F.explode(F.sequence(min_band, doc_band)))
        remaining = F.col("shared") - F.col("place")
        resident = (F.col("band") == doc_band) & self._enough(
            remaining, 2 * F.col("size")
        )
        entries = entries.withColumns(
            {"remaining": remaining.cast("long"), "resident": resident}
        )
        return self._save(entries.select(*_ENTRY_COLUMNS))

    def _worth_comparing(self) -> Column:
        """Check that entries ``a`` and ``b`` are in different groups and pass the positional filter.

        The overlap bound assumes that this is the first shingle they share.
        """
        max_overlap = F.least("a.remaining", "b.remaining")
        return F.expr("a.group != b.group") & self._enough(
            max_overlap, F.expr("a.size + b.size")
        )

    def _bitmaps_allow(self) -> Column:
        """Build the bitmap filter: each differing bit implies a shingle in only ``a`` or ``b``."""
        popcounts = (
            f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_WORDS)
        )
        hamming_distance = F.expr(" + ".join(popcounts))
        total_size = F.expr("a.size + b.size")
        return self._enough(total_size - hamming_distance, 2 * total_size)

    def _pivot_pairs(
        self, entries: DataFrame, eligible: Column, order: Column
    ) -> DataFrame:
        """Pair each entry with its tile's pivot, the first eligible entry by ``order``."""
        fields = ["doc_id", "size", "remaining", "group"]
        pivot = F.min(F.struct(order.alias("order"), *fields)).alias("b")
        pivots = aggregate_by_key(entries.where(eligible), _TILE_KEYS, pivot)
        joined = entries.select(*_TILE_KEYS, F.struct(*fields).alias("a")).join(
            pivots, _TILE_KEYS
        )
        return joined.where(self._worth_comparing()).select("a.doc_id", "b.doc_id")

    def _unsettled(self, entries: DataFrame, groups: DataFrame) -> DataFrame:
        """Return the entries of multi-group tiles, with counts for the largest (``main``) group."""
        assigned = entries.select(*_ENTRY_COLUMNS).join(
            groups.toDF("doc_id", "group"), "doc_id", "left"
        )
        assigned = assigned.withColumn("group", F.coalesce("group", "doc_id"))
        group_counts = assigned.groupBy(*_TILE_KEYS, "group").agg(
            F.count("*").alias("members"), F.count_if("resident").alias("residents")
        )
        tiles = aggregate_by_key(
            group_counts,
            _TILE_KEYS,
            F.max(F.struct("members", "residents", "group")).alias("main"),
            F.sum("members").alias("members"),
            F.sum("residents").alias("residents"),
        ).where("residents > 0 AND members > main.members")
        return self._save(assigned.join(tiles, _TILE_KEYS))

    def _cell_pairs(self, entries: DataFrame) -> DataFrame:
        """Generate the cross-group candidate pairs that pass the bitmap filter.

        Each tile is joined in two parts: residents outside the main group against all entries, and
        residents inside it against entries outside it. Each part is salted into a grid of cells.
        """
        with_bitmaps = entries.join(self._sets.select("doc_id", "bitmap"), "doc_id")
        replicated = with_bitmaps.withColumn(
            "outer", F.explode(F.array(F.lit(True), F.lit(False)))
        )
        outer = F.col("outer")
        outside_main = F.expr("group != main.group")
        resident_count = F.expr("IF(outer, residents - main.residents, main.residents)")
        probe_count = F.expr("IF(outer, members, members - main.members)")
        n_rows = F.ceil(resident_count / self._cell_docs)
        n_cols = F.ceil(probe_count / self._cell_docs)
        entry = F.struct("doc_id", "size", "remaining", "group", "bitmap")

        def assign_salt(n_salts: Column) -> Column:
            return F.pmod(F.xxhash64("doc_id"), F.greatest(n_salts, F.lit(1)))

        def explode_salts(n_salts: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_salts - 1))

        smaller = replicated.where(F.col("resident") & (outer == outside_main)).select(
            *_TILE_KEYS,
            outer,
            assign_salt(n_rows).alias("row"),
            explode_salts(n_cols).alias("column"),
            entry.alias("b"),
        )
        larger = replicated.where((outer | outside_main) & (n_rows > 0)).select(
            *_TILE_KEYS,
            outer,
            explode_salts(n_rows).alias("row"),
            assign_salt(n_cols).alias("column"),
            entry.alias("a"),
        )
        in_order = F.expr(
            "b.size < a.size OR (b.size = a.size AND b.doc_id < a.doc_id)"
        )
        joined = larger.join(smaller, [*_TILE_KEYS, "outer", "row", "column"])
        candidates = joined.where(
            in_order & self._worth_comparing() & self._bitmaps_allow()
        )
        return candidates.select("a.doc_id", "b.doc_id")

    def _merge(self, edges: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compute connected components over known ``edges`` and ``pairs`` that pass verification."""
        return connected_components(
            edges.union(self._verified(pairs).drop("jaccard")), self._save
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct ``pairs`` that match, as ``first``, ``second`` and ``jaccard``."""
        signatures = self._sets.select("doc_id", F.struct("size", "bitmap", "shingles"))
        candidates = (
            pairs.toDF("first", "second")
            .distinct()
            .join(signatures.toDF("first", "a"), "first")
            .join(signatures.toDF("second", "b"), "second")
            .where(self._bitmaps_allow())
            .selectExpr("first", "second", "a.shingles AS left", "b.shingles AS right")
        )
        overlap_fn = partial(_compute_overlaps, percent=self._percent)
        return map_partitions(
            candidates, overlap_fn, "first long, second long, jaccard double"
        )


def _compute_overlaps(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = from_list_array(
            batch["left"]
        ), from_list_array(batch["right"])
        overlaps = np.empty(len(batch), np.int64)
        for i in range(len(batch)):
            left_set = left[left_offsets[i] : left_offsets[i + 1]].view(np.uint64)
            right_set = right[right_offsets[i] : right_offsets[i + 1]].view(np.uint64)
            nearest = left_set.take(left_set.searchsorted(right_set), mode="clip")
            overlaps[i] = np.count_nonzero(nearest == right_set)
        union_sizes = np.diff(left_offsets) + np.diff(right_offsets) - overlaps
        is_match = 100 * overlaps >= percent * union_sizes
        pair_ids = {name: batch[name].filter(is_match) for name in ("first", "second")}
        yield {**pair_ids, "jaccard": (overlaps / union_sizes)[is_match]}


def _group_unique_docs(
    docs: DataFrame, width: int, percent: int, cell_docs: int
) -> DataFrame:
    with interim_tables(docs.sparkSession, "tiles") as checkpoint:
        signatures = _build_signature_table(docs, checkpoint, width, percent)
        groups = (
            _TileJoin(signatures, checkpoint, percent, cell_docs)
            .components()
            .toDF("doc_id", "group")
        )
        result = signatures.join(groups, "doc_id", "left").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(group, doc_id) AS component_id"
        )
        return materialize(result, "similar-documents")


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    cell_docs: int = CELL_DOCS,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and the smallest id in its connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``
    percent. Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    ``shingle_words`` words yields one shingle; a null or wordless text yields none and never matches.

    Rows are deduplicated by id, keeping the greatest text. A row with a null id never matches and
    has a null ``component_id``. Other columns are ignored.
    """
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _group_unique_docs(unique_docs, shingle_words, min_percent, cell_docs)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    cell_docs: int = CELL_DOCS,
) -> DataFrame:
    """Return matching pairs as ids ``first`` < ``second``, with their ``jaccard`` similarity.

    Documents with identical sets are represented by the smallest id. Each duplicate appears once,
    as that id's ``second`` with a ``jaccard`` of 1. Every match between distinct sets is returned,
    so the output can be quadratic in the size of a near-duplicate group. Matching, nulls and
    duplicate ids follow the same rules as `find_similarity_groups`.
    """
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with interim_tables(docs.sparkSession, "tiles") as checkpoint:
        signatures = _build_signature_table(
            unique_docs, checkpoint, shingle_words, min_percent
        )
        pairs = _TileJoin(signatures, checkpoint, min_percent, cell_docs).links()
        ordered_ids = {
            "first": F.least("first", "second"),
            "second": F.greatest("first", "second"),
        }
        return materialize(pairs.withColumns(ordered_ids), "similar-pairs")


def count_links(pairs: DataFrame) -> DataFrame:
    """Count the matches (``n_links``) of each ``doc_id`` in the output of `find_similar_pairs`.

    The counts include pairs that were omitted by collapsing duplicates into one representative.
    """
    doc_ids = pairs.select(
        F.explode(F.array("first", "second")).alias("doc_id")
    ).distinct()
    duplicates = pairs.where("jaccard = 1").selectExpr("second AS doc_id", "first")
    members = doc_ids.join(duplicates, "doc_id", "left").withColumn(
        "first", F.coalesce("first", "doc_id")
    )
    sizes = aggregate_by_key(members, ["first"], F.count("*")).toDF("second", "size")
    edges = pairs.where("jaccard < 1").select("first", "second")
    self_loops = sizes.select("second", "second")
    neighbours = (
        edges.union(edges.select("second", "first"))
        .union(self_loops)
        .join(sizes, "second")
    )
    totals = aggregate_by_key(
        neighbours, ["first"], (F.sum("size") - 1).alias("n_links")
    )
    return members.join(totals, "first").select("doc_id", "n_links")


def deduplicate_by_similarity(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group from `find_similarity_groups`.

    Rows with a null id are also kept. Retained rows are returned unchanged.
    """
    docs = deduplicate_by_id(docs)
    groups = _group_unique_docs(docs, shingle_words, min_percent, CELL_DOCS)
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
