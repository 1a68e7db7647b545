"""Connected components of a graph given as an edge list of ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.runtime import (
    ColumnBatch,
    CheckpointFn,
    map_partitions,
    aggregate_by_key,
)

# Graphs with at most this many edges (16 bytes each) are processed in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, checkpoint: CheckpointFn, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with the smallest id in its component.

    Large graphs are contracted recursively: each node merges into the member of its neighbourhood
    with the lowest random rank. Each round removes a constant fraction of the nodes, so even long
    chains converge quickly. High-degree nodes only go through partial aggregations and joins that
    Spark can split to handle skew.
    """
    return _label_components(
        checkpoint(edges.toDF("a", "b").where("a != b")),
        checkpoint,
        max_task_edges,
        depth=0,
    )


def _label_components(
    edges: DataFrame, checkpoint: CheckpointFn, max_task_edges: int, depth: int
) -> DataFrame:
    if edges.count() <= max_task_edges:
        return checkpoint(
            map_partitions(
                edges.coalesce(1),
                _label_components_in_task,
                "node long, component long",
            )
        )

    def rank_node(col_name: str):
        return F.struct(
            F.xxhash64(col_name, F.lit(depth)).alias("rank"),
            F.col(col_name).alias("id"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("first"),
    )
    leaders = checkpoint(
        endpoints.groupBy("node").agg(F.min("first")["id"].alias("leader"))
    )
    contracted = (
        edges.join(leaders.toDF("a", "new_a"), "a")
        .join(leaders.toDF("b", "new_b"), "b")
        .where("new_a != new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
    roots = _label_components(
        checkpoint(contracted), checkpoint, max_task_edges, depth + 1
    ).toDF("leader", "root")
    members = leaders.join(roots, "leader", "left").select(
        "node", F.coalesce("root", "leader").alias("root")
    )
    component_ids = aggregate_by_key(
        members, ["root"], F.min("node").alias("component")
    )
    return checkpoint(members.join(component_ids, "root").select("node", "component"))


def _label_components_in_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, components = find_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield {"node": nodes, "component": components}


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids of an in-memory graph and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]
