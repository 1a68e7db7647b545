"""Tests for NN-descent, validated against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from flightloom.llm import neighbours
from flightloom.llm.neighbours import NNDescentConfig, group_similar_embeddings
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(cluster_sizes, noise):
    rng = np.random.default_rng(1)
    centres = np.repeat(
        rng.normal(size=(len(cluster_sizes), 24)), cluster_sizes, axis=0
    )
    return rng.permutation(centres + rng.normal(scale=noise, size=centres.shape))


def table(spark, vectors, labels):
    return create_df(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def reference_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_groups_pairs_dense_clusters_duplicates_and_chains(spark):
    arc = np.zeros((12, 24))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(12) * 0.15), np.sin(np.arange(12) * 0.15)
    vectors = generate_clustered_vectors([1] * 500 + [2] * 60 + [11, 30, 300], 0.11)
    dense_cluster = -generate_clustered_vectors([200], 0.01)
    vectors = np.vstack(
        [vectors, arc, dense_cluster, dense_cluster[:9], vectors[:40], vectors[:5]]
    )
    labels = (np.arange(len(vectors)) % 37 == 0).astype(int)
    adjacency = reference_adjacency_matrix(vectors, labels)
    group_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), group_ids[n], n == group_ids[n], 1.0) for n in group_ids
    ]
    assert adjacency.sum(axis=1).max() > NNDescentConfig().max_neighbours
    assert_rows_equal(
        group_similar_embeddings(
            table(spark, vectors, labels), NNDescentConfig(block_rows=70)
        ),
        expected,
    )


def test_descent_recovers_from_poor_seeding_and_audit_reports_recall(spark):
    vectors = generate_clustered_vectors([8] * 80, 0.08)
    labels = np.zeros(640, int)
    expected_links = reference_adjacency_matrix(vectors, labels).sum()
    recalls = []
    for steps in (0, 3):
        config = NNDescentConfig(
            seed_cell=8, seed_miss=0.3, max_steps=steps, max_seedings=1
        )
        rows = group_similar_embeddings(table(spark, vectors, labels), config).collect()
        recalls.append(sum(row.n_links for row in rows) / expected_links)
        assert rows[0].audited_recall == pytest.approx(recalls[-1], abs=0.01)
    assert recalls[0] < 0.98 < recalls[1] <= 1


def test_finds_all_links_within_large_seed_cell(spark):
    rng = np.random.default_rng(2)
    cone = 1 + rng.normal(scale=0.25, size=(1500, 96))
    near_duplicates = cone[:60] + rng.normal(scale=0.12, size=(60, 96))
    # A dense cluster, plus increasingly noisy vectors that end up below the similarity threshold.
    noise = np.append(np.full(300, 0.01), np.linspace(0.08, 0.25, 300))[:, None]
    vectors = np.vstack([cone, near_duplicates, 1 + noise * rng.normal(size=(600, 96))])
    labels = np.repeat([0, 1], [1560, 600])
    adjacency = reference_adjacency_matrix(vectors, labels)
    group_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    config = NNDescentConfig(max_steps=0, max_seedings=1, block_rows=30)
    result_df = group_similar_embeddings(table(spark, vectors, labels), config)
    assert result_df.where("vec_id < 60 AND n_links > 0").count() == 60
    assert_rows_equal(
        result_df,
        [
            (n, adjacency[n].sum(), group_ids[n], n == group_ids[n], 1.0)
            for n in group_ids
        ],
    )


def test_full_neighbour_lists_do_not_cause_early_convergence(spark):
    vectors_df = create_df(spark, "id long, dimensions int", [])
    graph = neighbours._NeighbourGraph(vectors_df, lambda df: df, NNDescentConfig())
    full_lists_df = spark.range(48 * 500).selectExpr(
        "id DIV 48 AS id", "id AS other", "0.99D AS cosine"
    )
    graph._lists = full_lists_df.union(
        create_df(spark, "id long, other long, cosine double", [(-1, -2, 0.99)])
    )
    assert not graph._has_settled(full_lists_df)
    assert graph._has_settled(graph._lists)


def test_dense_cluster_does_not_bias_audited_recall(spark):
    sparse = generate_clustered_vectors([2] * 150 + [4] * 20, 0.1)
    vectors = np.vstack([sparse, generate_clustered_vectors([2500], 0.01)])
    labels = np.repeat([0, 1], [len(sparse), 2500])
    config = NNDescentConfig(
        neighbours=3,
        seed_cell=4,
        seed_miss=0.3,
        max_steps=2,
        max_seedings=1,
        audit_probes=3000,
    )
    rows = group_similar_embeddings(table(spark, vectors, labels), config).collect()
    expected_links = reference_adjacency_matrix(sparse, labels[: len(sparse)]).sum(
        axis=1
    )
    recall = np.mean(
        [
            row.n_links / links
            for row, links in zip(sorted(rows), expected_links)
            if links
        ]
    )
    assert rows[0].audited_recall == pytest.approx(recall)
    assert recall < 1


def test_audit_samples_until_rare_links_are_found(spark):
    vectors = generate_clustered_vectors([1] * 600 + [2] * 8, 0.1)
    labels = np.zeros(616, int)
    config = NNDescentConfig(
        seed_cell=2, seed_miss=0.9, max_steps=0, max_seedings=1, audit_probes=8
    )
    rows = group_similar_embeddings(table(spark, vectors, labels), config).collect()
    recall = (
        sum(row.n_links for row in rows)
        / reference_adjacency_matrix(vectors, labels).sum()
    )
    assert 0 < recall < 1
    assert rows[0].audited_recall == pytest.approx(recall)


def test_recall_is_null_without_links(spark):
    result_df = group_similar_embeddings(table(spark, np.eye(3), np.zeros(3, int)))
    assert_rows_equal(result_df, [(n, 0, n, True, None) for n in range(3)])


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 2),
        (15, [1.0], 1),
    ]
    similar_rows = [
        (20, [1.0, 0.0], 1),
        (21, [1e300, 1e290], 1),
        (22, [1e-300, -0.0], 1),
    ]
    rows += [*similar_rows, similar_rows[0], (None, [1.0, 0.0], 1)]
    embeddings_df = with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, rows))
    expected = [(n, 0, n, True) for n in (*range(16), None)]
    expected += [(n, 2, 20, n == 20) for n in (20, 21, 22)]
    assert_rows_equal(
        group_similar_embeddings(embeddings_df).drop("audited_recall"), expected
    )


def test_handles_empty_input(spark):
    assert group_similar_embeddings(create_df(spark, EMBEDDING_SCHEMA, [])).isEmpty()
