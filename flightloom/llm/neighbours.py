"""Near-duplicate embedding detection with NN-descent (Dong et al., 2011).

Every vector keeps a short list of its nearest known neighbours. Random-hyperplane LSH seeds the
lists, and each iteration then compares a vector's neighbours pairwise, until the graph converges.
A *link* is a pair whose cosine similarity reaches the threshold. A list that holds only links
doubles in capacity. If it is still full at the maximum capacity, its whole connected component is
*saturated* (``crowded``), and its links are counted exactly without materialising a row per pair.
Finally, recall is audited by brute force on a sample of probe vectors. If it is too low, the graph
is reseeded and refined further.

A link between two vectors in the same LSH bucket (``cell``) is always found, whatever its size.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.arrays import from_list_array, mark_run_starts
from flightloom.llm.components import connected_components, find_local_components
from flightloom.llm.runtime import (
    ColumnBatch,
    CheckpointFn,
    hash_fraction,
    interim_tables,
    materialize,
    map_groups,
    map_partitions,
    deduplicate_by_id,
    aggregate_by_key,
)
from flightloom.session import shuffle_partitions

_LOG = logging.getLogger(__name__)

# Number of vector elements that a task holds in memory at once when comparing buckets.
_BATCH_COMPONENTS = 1_000_000
_MIN_BATCH_ROWS = 300
# Chunks of ``block_rows`` rows per block of a large bucket. A task compares one chunk at a time.
_BLOCK_STRIPS = 8
# Probe samples double in size, up to this multiple of the initial sample size.
_MAX_DRAW = 8

_NEIGHBOUR_SCHEMA = "id long, other long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent search parameters. Only ``threshold`` changes what counts as a link."""

    threshold: float = 0.98
    neighbours: int = 6
    max_neighbours: int = 48
    # Target LSH bucket size, and target false-negative rate for pairs exactly at the threshold.
    seed_cell: int = 64
    seed_miss: float = 0.001
    max_steps: int = 10
    block_rows: int = 512
    # The audit's initial sample size. It grows until enough probes have links but no full list.
    audit_probes: int = 1000
    audit_linked: int = 50
    min_recall: float = 0.98
    max_seedings: int = 4


def _normalise_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise equal-length vectors in double precision, scaling first to avoid overflow."""
    vectors = from_list_array(column)[0].astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _dot(left_col: str, right_col: str) -> Column:
    products = F.zip_with(left_col, right_col, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _with_unit_vector(rows: DataFrame, vector_col: str, unit_col: str) -> DataFrame:
    """Add a unit vector column, as in `_normalise_vectors`. A zero vector gives null elements."""

    def divide(array_col: str, divisor: Column) -> Column:
        divisors = F.array_repeat(divisor.cast("double"), F.size(array_col))
        return F.zip_with(array_col, divisors, lambda x, y: F.try_divide(x, y))

    scaled = rows.withColumn(
        unit_col, divide(vector_col, F.array_max(F.transform(vector_col, F.abs)))
    )
    return scaled.withColumn(
        unit_col, divide(unit_col, F.sqrt(_dot(unit_col, unit_col)))
    )


def _group_batches_by(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        batch = batch.sort_by(key_col)
        keys, starts, counts = np.unique(
            batch[key_col].to_numpy(), True, return_counts=True
        )
        yield from zip(keys.tolist(), map(batch.slice, starts, counts))


def _compute_lsh_signatures(
    batches: Iterator[pa.RecordBatch], seeding: int
) -> Iterator[ColumnBatch]:
    """Yield a vector's signature over ``bits`` random hyperplanes for each of its ``tables``."""
    for dimensions, rows in _group_batches_by(batches, "dimensions"):
        vectors = _normalise_vectors(rows["vector"])
        bits = rows["bits"].to_numpy()
        tables = rows["tables"].to_numpy()
        for table in range(tables.max()):
            planes = np.random.default_rng([seeding, table]).normal(
                size=(bits.max(), dimensions)
            )
            signatures = (vectors @ planes.T > 0) @ (1 << np.arange(bits.max())) & (
                (1 << bits) - 1
            )
            in_table = table < tables
            columns = {name: rows[name].filter(in_table) for name in ("id", "space")}
            yield {
                **columns,
                "table": np.full(in_table.sum(), table),
                "sides": signatures[in_table],
            }


def _compare_cells(rows: pa.Table, descent: NNDescentConfig) -> ColumnBatch:
    """Return each vector's best candidates in its bucket, plus spanning edges with a null cosine.

    The spanning edges keep a component connected even when its links overflow the neighbour lists.
    """
    rows = rows.sort_by([("cell", "ascending"), ("id", "ascending")])
    ids = rows["id"].to_numpy()
    min_cosines = rows["floor"].to_numpy()
    vectors = _normalise_vectors(rows["vector"])
    starts = np.flatnonzero(mark_run_starts(rows["cell"].to_numpy()))
    sizes = np.diff(starts, append=len(ids))
    candidates = []
    links = []
    for size in np.unique(sizes):
        members = starts[sizes == size, None] + np.arange(size)
        cosines = vectors[members] @ vectors[members].transpose(0, 2, 1)
        cosines[:, np.arange(size), np.arange(size)] = -np.inf
        sorted_cosines = np.sort(cosines, axis=2)[:, :, ::-1]
        neighbour_cutoff = sorted_cosines[:, :, [min(descent.neighbours, size) - 1]]
        link_cutoff = sorted_cosines[:, :, [min(descent.max_neighbours, size) - 1]]
        linked = cosines >= descent.threshold
        member_ids = ids[members]
        improves = (cosines >= neighbour_cutoff) & (
            cosines > min_cosines[members][:, :, None]
        )
        bucket, src, dst = np.nonzero(improves | linked & (cosines >= link_cutoff))
        candidates.append(
            (
                member_ids[bucket, src],
                member_ids[bucket, dst],
                cosines[bucket, src, dst],
            )
        )
        bucket, src, dst = np.nonzero(np.triu(linked))
        links.append(
            find_local_components(member_ids[bucket, src], member_ids[bucket, dst])
        )
    nodes, roots = find_local_components(*map(np.concatenate, zip(*links)))
    candidates.append((nodes, roots, np.full(len(nodes), np.nan)))
    sources, targets, cosines = map(np.concatenate, zip(*candidates))
    return {
        "id": sources,
        "other": targets,
        "cosine": pa.array(cosines, from_pandas=True),
    }


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> None:
    """Merge the roots of linked rows in place, without enumerating every link of a dense matrix."""
    while (unmerged := linked & (roots[left, None] != roots[right])).any():
        row_idx = np.flatnonzero(unmerged.any(axis=1))
        col_idx = np.flatnonzero(unmerged.any(axis=0))
        sources = left[np.append(row_idx, unmerged[:, col_idx].argmax(axis=0))]
        targets = right[np.append(unmerged[row_idx].argmax(axis=1), col_idx)]
        nodes, new_roots = find_local_components(roots[sources], roots[targets])
        root_map = np.arange(len(roots))
        root_map[nodes] = new_roots
        roots[:] = root_map[roots]


def _find_block_edges(rows: pa.Table, descent: NNDescentConfig) -> ColumnBatch:
    """Return the links between two blocks, or within one, plus spanning edges with a null cosine.

    A saturated component is counted later, so it emits only its spanning edges, flagged ``full``.
    """
    ids = rows["id"].to_numpy()
    blocks = rows["block"].to_numpy()
    vectors = _normalise_vectors(rows["vector"])
    roots = np.arange(len(rows))
    left, right = (
        np.flatnonzero(blocks == rows[side][0].as_py()) for side in ("low", "high")
    )
    right_matrix = vectors[right].T
    is_full = np.zeros(len(rows), bool)
    candidates = []
    for chunk in np.split(
        left, range(descent.block_rows, len(left), descent.block_rows)
    ):
        cosines = vectors[chunk] @ right_matrix
        linked = cosines >= descent.threshold
        matched = np.flatnonzero(linked.any(axis=1))
        chunk, linked = chunk[matched], linked[matched] & (
            chunk[matched, None] != right
        )
        _merge_components(roots, chunk, right, linked)
        is_full[chunk] = linked.sum(axis=1) >= descent.max_neighbours
        src, dst = np.nonzero(linked & ~is_full[chunk, None])
        candidates.append((chunk[src], right[dst], cosines[matched[src], dst]))
    src, dst, cosines = map(np.concatenate, zip(*candidates))
    saturated = np.isin(roots, roots[is_full])
    unsaturated = ~saturated[src]
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    src = src[unsaturated]
    dst = dst[unsaturated]
    cosines = cosines[unsaturated]
    sources = np.concatenate([src, dst, non_roots])
    targets = np.concatenate([dst, src, roots[non_roots]])
    cosines = np.concatenate([cosines, cosines, np.full(len(non_roots), np.nan)])
    return {
        "id": ids[sources],
        "other": ids[targets],
        "cosine": pa.array(cosines, from_pandas=True),
        "full": saturated[sources],
    }


def _map_block_pairs(
    members: DataFrame,
    block_size: int,
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each fringe (non-core) block paired with every block of its component."""
    is_core, id_hash = F.col("core"), F.xxhash64("id")
    fringe_blocks = F.ceil(F.col("fringe") / block_size)
    core_blocks = F.ceil(F.col("cores") / block_size)
    block = F.when(is_core, fringe_blocks + F.pmod(id_hash, core_blocks)).otherwise(
        F.pmod(id_hash, fringe_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_core, fringe_blocks).otherwise(fringe_blocks + core_blocks) - 1,
    )
    replicated = (
        members.where(fringe_blocks > 0)
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("meets"))
        .withColumns(
            {"low": F.least("block", "meets"), "high": F.greatest("block", "meets")}
        )
    )
    # Repartition, or Spark would reuse the join's partitioning and give one task a whole component.
    pair_keys = ["component", "low", "high"]
    return map_groups(replicated.repartition(*pair_keys), pair_keys, func, schema)


def _count_block_neighbours(rows: pa.Table, threshold: float) -> ColumnBatch:
    """Count each vector's linked neighbours in the other block, or in its own for a self-pair."""
    vectors = _normalise_vectors(rows["vector"])
    weights = rows["weight"].to_numpy()
    blocks = rows["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == rows[side][0].as_py()) for side in ("low", "high")
    )
    linked = (vectors[left] @ vectors[right].T >= threshold) & (left[:, None] != right)
    degrees, weighted_degrees = np.zeros((2, len(rows)), np.int64)
    degrees[left], weighted_degrees[left] = linked.sum(axis=1), linked @ weights[right]
    degrees[right], weighted_degrees[right] = linked.sum(axis=0), weights[left] @ linked
    return {"id": rows["id"], "partners": degrees, "links": weighted_degrees}


def _count_probe_neighbours(
    batches: Iterator[pa.RecordBatch], probes: dict[int, tuple], threshold: float
) -> Iterator[ColumnBatch]:
    for space, rows in _group_batches_by(batches, "space"):
        if space in probes:
            probe_ids, probe_vectors = probes[space]
            chunk_size = _BATCH_COMPONENTS // len(probe_ids) + 1
            for start in range(0, len(rows), chunk_size):
                chunk = rows.slice(start, chunk_size)
                linked = (
                    probe_vectors @ _normalise_vectors(chunk["vector"]).T >= threshold
                )
                counts = (linked & (probe_ids[:, None] != chunk["id"].to_numpy())).sum(
                    axis=1
                )
                yield {"id": probe_ids[counts > 0], "partners": counts[counts > 0]}


class _NeighbourGraph:
    """Approximate k-NN graph over distinct vectors: ``id, space, dimensions, weight, vector``."""

    def __init__(
        self, vectors: DataFrame, checkpoint: CheckpointFn, descent: NNDescentConfig
    ):
        self._vectors = vectors
        self._save = checkpoint
        self._descent = descent
        self._count, self._dimensions = vectors.agg(
            F.count("*"), F.max("dimensions")
        ).first()
        self._lists = vectors.limit(0).selectExpr("id", "id AS other", "0D AS cosine")
        self._ties: list[DataFrame] = []
        self._is_link = F.col("cosine") >= descent.threshold

    def search(self) -> tuple[DataFrame, float | None]:
        """Return ``id, component, partners, links`` per linked vector, and the audited recall."""
        for seeding in range(self._descent.max_seedings):
            self._seed(seeding)
            for _ in range(self._descent.max_steps):
                before = self._lists
                self._refine(*self._neighbourhoods())
                if self._has_settled(before):
                    break
            summary = self._summarise()
            if seeding == 0:
                true_degrees = self._true_partners(summary)
            recall = self._recall(summary, true_degrees)
            if recall is None or recall >= self._descent.min_recall:
                break
        else:
            _LOG.warning("the neighbour graph has a recall of only %.3f", recall)
        return summary, recall

    def _seed_cells(self, seeding: int) -> tuple[DataFrame, float]:
        """Assign vectors to LSH buckets. Later seedings use more bits to split dense regions."""
        descent = self._descent
        collision_prob = 1 - math.acos(min(descent.threshold, 0.9999)) / math.pi
        bits = F.ceil(F.log2(F.count("*") / descent.seed_cell) * (1 + seeding))
        bits = F.least(F.greatest(bits, F.lit(0)), F.lit(40))
        tables = F.ceil(
            math.log(descent.seed_miss) / F.log1p(-F.pow(F.lit(collision_prob), bits))
        )
        tables = F.coalesce(tables, F.lit(1)).alias("tables")
        lsh_params = self._save(
            self._vectors.groupBy("space").agg(bits.alias("bits"), tables)
        )
        signatures = map_partitions(
            self._vectors.join(lsh_params, "space"),
            partial(_compute_lsh_signatures, seeding=seeding),
            "id long, space long, table long, sides long",
        )
        buckets = signatures.select(
            F.xxhash64("space", "table", "sides").alias("cell"), "id"
        )
        return self._save(buckets), lsh_params.agg(F.max("tables")).first()[0] or 1

    def _seed(self, seeding: int) -> None:
        """Find all links within each bucket. Other neighbours come from bounded sub-buckets."""
        buckets, max_tables = self._seed_cells(seeding)
        n_splits = F.ceil(F.count("*") / (4 * self._descent.seed_cell)).alias("parts")
        large_buckets = self._save(
            buckets.groupBy("cell").agg(n_splits).where("parts > 1")
        )
        salt = F.pmod(F.xxhash64("id", "cell"), F.coalesce("parts", F.lit(1)))
        with_splits = buckets.join(large_buckets, "cell", "left")
        self._refine(
            with_splits.select(F.xxhash64("cell", salt).alias("cell"), "id"), max_tables
        )
        if not large_buckets.isEmpty():
            self._link_cells(buckets.join(large_buckets, "cell", "left_semi"))

    def _link_cells(self, buckets: DataFrame) -> None:
        """Compare large buckets blockwise. A saturated core needs only its spanning edges."""
        descent, is_core = self._descent, F.col("core")
        members = buckets.withColumnRenamed("cell", "component").join(
            self._vectors, "id"
        )
        members = self._mark_cores(members)
        core_size = F.when(
            F.count_if(is_core) > descent.max_neighbours, F.count_if(is_core)
        )
        totals = aggregate_by_key(
            members,
            ["component"],
            core_size.otherwise(0).alias("cores"),
            (F.count("*") - core_size.otherwise(0)).alias("fringe"),
            F.min(F.when(is_core, F.col("id"))).alias("other"),
        )
        members = members.join(totals, "component").withColumn(
            "core", F.expr("core AND cores > 0")
        )
        spanning_edges = members.where("core").selectExpr(
            "id", "other", "double(NULL)", "true"
        )
        find_edges = partial(_find_block_edges, descent=descent)
        schema = f"{_NEIGHBOUR_SCHEMA}, full boolean"
        candidates = _map_block_pairs(
            members, _BLOCK_STRIPS * descent.block_rows, find_edges, schema
        )
        self._accept(candidates.union(spanning_edges))

    def _nearest(self, candidates: DataFrame) -> DataFrame:
        nearest_first = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
        ranked = candidates.withColumn("place", F.row_number().over(nearest_first))
        return ranked.where(F.col("place") <= self._descent.max_neighbours)

    def _neighbourhoods(self) -> tuple[DataFrame, float]:
        """Build a bucket per vector: itself, its neighbours and its nearest reverse neighbours."""
        reverse_edges = self._nearest(
            self._lists.selectExpr("other AS id", "id AS other", "cosine")
        )
        reverse_edges = reverse_edges.where(
            self._is_link | (F.col("place") <= self._descent.neighbours)
        )
        edges = self._lists.union(reverse_edges.drop("place"))
        members = F.array_union(F.collect_set("other"), F.array("id")).alias("members")
        buckets = (
            edges.groupBy("id")
            .agg(members)
            .selectExpr("id AS cell", "explode(members) AS id")
        )
        return buckets, 2 * self._lists.count() / max(self._count, 1) + 1

    def _refine(self, buckets: DataFrame, buckets_per_vector: float) -> None:
        """Compare the members of each bucket pairwise and update the neighbour lists."""
        descent = self._descent
        n_rows = int(self._count * buckets_per_vector)
        min_batches = min(
            2 * shuffle_partitions(buckets.sparkSession), n_rows // _MIN_BATCH_ROWS
        )
        n_batches = max(
            n_rows * (self._dimensions or 0) // _BATCH_COMPONENTS + 1, min_batches
        )
        min_cosine = F.when(F.count("*") >= descent.neighbours, F.min("cosine")).alias(
            "floor"
        )
        cutoffs = self._lists.groupBy("id").agg(min_cosine)
        members = buckets.join(self._vectors.join(cutoffs, "id", "left"), "id").select(
            F.pmod(F.xxhash64("cell"), F.lit(n_batches)).alias("batch"),
            *("dimensions", "cell", "id", "vector"),
            F.coalesce("floor", F.lit(-2.0)).alias("floor"),
        )
        compare = partial(_compare_cells, descent=descent)
        candidates = map_groups(
            members, ["batch", "dimensions"], compare, _NEIGHBOUR_SCHEMA
        )
        self._accept(candidates.withColumn("full", F.lit(False)))

    def _accept(self, candidates: DataFrame) -> None:
        """Store the spanning edges and merge the best other candidates into the neighbour lists."""
        descent = self._descent
        candidates = self._save(candidates)
        self._ties.append(candidates.where("cosine IS NULL").drop("cosine"))

        by_pair = self._lists.union(candidates.drop("full").dropna()).groupBy(
            "id", "other"
        )
        ranked = self._nearest(by_pair.agg(F.max("cosine").alias("cosine")))
        n_links = F.count_if(self._is_link).over(Window.partitionBy("id"))
        neighbours = ranked.withColumn("links", n_links)
        doublings = F.greatest(
            F.ceil(F.log2((F.col("links") + 1) / descent.neighbours)), F.lit(0)
        )
        neighbours = neighbours.where(
            F.col("place") <= descent.neighbours * F.pow(F.lit(2), doublings)
        )
        self._lists = self._save(neighbours.select("id", "other", "cosine"))

    def _has_settled(self, before: DataFrame) -> bool:
        """Check convergence: lists with spare capacity have gained at most 0.1% more links."""
        combined = before.withColumn("old", F.lit(True)).union(
            self._lists.select("*", F.lit(False))
        )
        count_exprs = (
            F.count_if("old").alias("had"),
            F.count_if(~F.col("old")).alias("has"),
        )
        link_counts = combined.where(self._is_link).groupBy("id").agg(*count_exprs)
        below_capacity = link_counts.where(F.col("had") < self._descent.max_neighbours)
        old_count, new_count = below_capacity.agg(F.sum("had"), F.sum("has")).first()
        return not new_count or new_count <= 1.001 * old_count

    def _summarise(self) -> DataFrame:
        descent = self._descent
        links = self._lists.where(self._is_link).select("id", "other")
        spanning_edges = reduce(DataFrame.union, self._ties)
        components = connected_components(
            spanning_edges.drop("full").distinct(), self._save
        )
        components = components.toDF("id", "component")
        is_full = (F.count("*") >= descent.max_neighbours).alias("full")
        full_flags = (
            links.groupBy("id")
            .agg(is_full)
            .union(spanning_edges.where("full").select("id", "full"))
        )
        members = components.join(full_flags.distinct(), "id", "left")
        saturation_flags = aggregate_by_key(
            members, ["component"], (F.count_if("full") > 0).alias("crowded")
        )
        components = self._save(components.join(saturation_flags, "component"))

        partial_counts = (
            links.union(links.select("other", "id"))
            .distinct()
            .join(components.where("NOT crowded"), "id")
            .join(self._vectors.selectExpr("id AS other", "weight"), "other")
            .selectExpr("id", "1L AS partners", "weight AS links")
        )
        if not (saturated := components.where("crowded")).isEmpty():
            partial_counts = partial_counts.union(
                self._count_crowds(saturated.join(self._vectors, "id"))
            )
        totals = partial_counts.groupBy("id").agg(
            *(F.sum(c).alias(c) for c in ("partners", "links"))
        )
        return self._save(components.drop("crowded").join(totals, "id"))

    def _mark_cores(self, members: DataFrame) -> DataFrame:
        """Flag vectors within half the threshold angle of their component centroid as ``core``."""
        members = _with_unit_vector(members, "vector", "unit")
        by_dimension = members.select("component", F.posexplode("unit")).groupBy(
            "component", "pos"
        )
        sum_vector = F.sort_array(F.collect_list(F.struct("pos", "total")))[
            "total"
        ].alias("sum")
        sums = aggregate_by_key(
            by_dimension.agg(F.sum("col").alias("total")), ["component"], sum_vector
        )
        with_centroid = members.join(
            _with_unit_vector(sums, "sum", "centre"), "component"
        )
        min_cosine = math.cos(math.acos(self._descent.threshold) / 2) + 1e-9
        is_core = F.coalesce(_dot("unit", "centre") >= min_cosine, F.lit(False)).alias(
            "core"
        )
        return self._save(
            with_centroid.select("id", "component", "weight", "vector", is_core)
        )

    def _count_crowds(self, members: DataFrame) -> DataFrame:
        """Return partial ``partners`` and ``links`` counts for members of saturated components.

        Core vectors all link by the triangle inequality, so any number of close duplicates takes
        linear time. Only the fringe is compared, blockwise, with the whole component.
        """
        members = self._mark_cores(members)
        block_size = self._descent.block_rows
        totals = aggregate_by_key(
            members,
            ["component"],
            F.count_if("core").alias("cores"),
            F.sum(F.when(F.col("core"), F.col("weight"))).alias("core_weight"),
            F.count_if(~F.col("core")).alias("fringe"),
        )
        members = members.join(totals, "component")
        core_counts = members.where("core").selectExpr(
            "id", "cores - 1", "core_weight - weight"
        )

        count_neighbours = partial(
            _count_block_neighbours, threshold=self._descent.threshold
        )
        schema = "id long, partners long, links long"
        return _map_block_pairs(members, block_size, count_neighbours, schema).union(
            core_counts
        )

    def _true_partners(self, summary: DataFrame) -> dict[int, int]:
        """Sample probes and return the exact degree of each one that has links.

        The first sample covers all vectors; later ones exclude those known to have a full list.
        The rarer other links are, the more probes are needed, up to every vector.
        """
        descent = self._descent
        position = hash_fraction("id") * self._count
        at_capacity = summary.where(F.col("partners") >= descent.max_neighbours)
        true_degrees, population, start, end = (
            {},
            self._vectors,
            0,
            descent.audit_probes,
        )
        while start < min(end, self._count):
            true_degrees |= self._partners_of(
                population.where((position >= start) & (position < end))
            )
            if (
                sum(n < descent.max_neighbours for n in true_degrees.values())
                >= descent.audit_linked
            ):
                break
            population = self._vectors.join(at_capacity, "id", "left_anti")
            start = end
            end = end + min(end, _MAX_DRAW * descent.audit_probes)
        return true_degrees

    def _partners_of(self, sample: DataFrame) -> dict[int, int]:
        """Compute degrees for a bounded sample by brute force, omitting vectors with no links."""
        sample_table = sample.toArrow().combine_chunks()
        threshold = self._descent.threshold
        probes = self._vectors.sparkSession.sparkContext.broadcast(
            {
                space: (rows["id"].to_numpy(), _normalise_vectors(rows["vector"]))
                for space, rows in _group_batches_by(sample_table.to_batches(), "space")
            }
        )
        counts = map_partitions(
            self._vectors,
            lambda batches: _count_probe_neighbours(batches, probes.value, threshold),
            "id long, partners long",
        )
        degrees = dict(counts.groupBy("id").sum("partners").collect())
        probes.unpersist()
        return degrees

    def _recall(self, summary: DataFrame, true_degrees: dict[int, int]) -> float | None:
        """Return the mean per-probe recall, or None if no probe has links.

        Probes with enough links to fill a list are averaged separately and the lower mean is
        returned, so that a saturated component cannot mask missed pairs.
        """
        if not true_degrees:
            return None
        found_degrees = dict(
            summary.where(F.col("id").isin(list(true_degrees)))
            .select("id", "partners")
            .collect()
        )
        recalls = defaultdict(list)
        for probe_id, degree in true_degrees.items():
            is_full = degree >= self._descent.max_neighbours
            recalls[is_full].append(min(found_degrees.get(probe_id, 0) / degree, 1))
        return min(map(fmean, recalls.values()))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def group_similar_embeddings(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Group ``vec_id, embedding, label`` rows whose cosine similarity reaches the threshold.

    Returns one row per vector: ``vec_id``, ``n_links`` (direct links), ``component_id`` (the
    smallest id in its connected component), ``kept`` (whether it has that id), and the run's
    ``audited_recall``. Cosines are exact in double precision, so links may be missed but there are
    no false positives. Recall is undefined, and so null, if no two distinct vectors link.

    Only vectors with the same label and dimension are compared. Rows with a null label, or a vector
    that is null, zero or has a null or non-finite element, have no links. Identical vectors are
    searched once and all link to each other. Rows are deduplicated by id, keeping the greatest
    vector. A row with a null id is kept, with no links and a null component. Other columns are
    ignored.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    valid_rows = (
        deduplicated.dropna()
        .where(_is_valid_vector(F.col("embedding")))
        .select(
            F.col("vec_id").cast("long"),
            F.xxhash64("label", F.size("embedding")).alias("space"),
            F.col("embedding").alias("vector"),
        )
    )
    with interim_tables(embeddings.sparkSession, "neighbours") as checkpoint:
        distinct_vectors = valid_rows.groupBy("space", "vector").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("weight")
        )
        vectors = checkpoint(
            distinct_vectors.withColumn("dimensions", F.size("vector"))
        )
        summary, recall = _NeighbourGraph(vectors, checkpoint, descent).search()

        with_summary = vectors.join(summary, "id", "left")
        assignments = valid_rows.join(with_summary, ["space", "vector"]).selectExpr(
            "vec_id",
            "weight - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS first",
        )
        result = deduplicated.select(F.col("vec_id").cast("long")).join(
            assignments, "vec_id", "left"
        )
        result = result.selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(first, vec_id) AS component_id",
            "vec_id <=> coalesce(first, vec_id) AS kept",
        )
        result = result.withColumn("audited_recall", F.lit(recall).cast("double"))
        return materialize(result, "similar-embeddings")
