"""Test embedding similarity links and connected components against a brute-force pairwise comparison."""

import math

import numpy as np

from tests.llm.support import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from visitmart.llm.corpus import staged
from visitmart.llm.crowds import collapse_dense_cells
from visitmart.llm.embedding_dedup import link_embeddings
from visitmart.llm.nn_descent import NNDescentConfig, _sample_exact_neighbour_counts

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(cluster_specs, dimensions=32):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=dimensions) + rng.normal(0, noise, (size, dimensions))
        for size, noise in cluster_specs
    ]
    return rng.permutation(np.vstack(clusters))


def expected_adjacency(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def make_embeddings_df(spark, vectors, labels):
    return spark.createDataFrame(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )


def test_links_match_brute_force(spark):
    """Cover duplicates, a dense cluster with borderline outliers, saturated neighbour lists, pairs and singletons."""
    cluster_with_outliers = np.vstack(
        [
            make_clustered_vectors([(300, noise)])[:count]
            for count, noise in [(300, 0.01), (40, 0.4)]
        ]
    )
    vectors = np.vstack(
        [
            cluster_with_outliers,
            -make_clustered_vectors(
                [(200, 0), (150, 0.25), *[(2, 0.25)] * 60, *[(1, 0)] * 300]
            ),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = expected_adjacency(vectors, labels)
    roots = reference_connected_components(
        range(len(vectors)), list(zip(*np.nonzero(np.triu(adjacency))))
    )
    result = link_embeddings(
        make_embeddings_df(spark, vectors, labels),
        descent=NNDescentConfig(leaf_size=64, tile_side=32, tolerance=0),
    )
    expected = {
        vec_id: (adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    }
    assert (
        collect_by_id(result, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )


def test_dense_clusters_collapse_to_few_nodes_that_bound_their_members(spark):
    """Use two dense clusters, each with internal cosine similarity near 0.99, that are close enough to share cells."""
    vectors = make_clustered_vectors([(3000, 0.1)], dimensions=64)
    vectors[:1000, 0] += 3
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        (vec_id, 0, unit_vector)
        for vec_id, unit_vector in enumerate(normalized.tolist())
    ]
    vectors_df = staged(
        spark.createDataFrame(rows, "vec_id long, scope long, unit array<double>")
    )
    nodes, members = collapse_dense_cells(vectors_df, 0.18, 64, staged)
    node_stats = collect_by_id(nodes, "vector", "radius", "size", key="node")
    node_by_vec_id = collect_by_id(members, "node", key="vec_id")
    assert len(node_stats) < 200 and sorted(node_by_vec_id) == list(range(3000))
    for node, (vector, radius, size) in node_stats.items():
        member_ids = [
            vec_id
            for vec_id, assigned_node in node_by_vec_id.items()
            if assigned_node == node
        ]
        assert (min(member_ids), len(member_ids)) == (node, size)
        assert (
            np.linalg.norm(normalized[member_ids] - vector, axis=1).max() - 1e-6
            <= radius
            <= 0.18
        )


def test_near_threshold_pairs_are_unaffected_by_rounding(spark):
    rng = np.random.default_rng(0)
    cosines = 0.93 + np.array([-1e-3, -1e-12, 1e-12, 1e-3] * 10)
    vectors = []
    for cosine in cosines:
        direction, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        vectors += [
            direction,
            cosine * direction + math.sqrt(1 - cosine**2) * orthogonal,
        ]
    result = link_embeddings(
        make_embeddings_df(spark, np.array(vectors), np.zeros(len(vectors), int))
    )
    assert collect_by_id(result, "n_links", key="vec_id") == dict(
        enumerate(np.repeat(cosines > 0.93, 2).astype(int))
    )


def test_search_continues_until_audit_reaches_min_recall(spark):
    vectors = make_clustered_vectors([(2, 0.15)] * 300)
    labels = np.zeros(len(vectors), int)
    weak_config = NNDescentConfig(
        neighbours=2, trees=1, leaf_size=32, tolerance=1, min_recall=0.9
    )
    rows = link_embeddings(
        make_embeddings_df(spark, vectors, labels), descent=weak_config
    ).collect()
    recall = (
        sum(row.n_links for row in rows) / expected_adjacency(vectors, labels).sum()
    )
    assert recall >= 0.9 and math.isclose(rows[0].audited_recall, recall, abs_tol=0.01)


def test_audited_recall_is_null_without_similar_pairs(spark):
    result = link_embeddings(make_embeddings_df(spark, np.eye(8), np.zeros(8, int)))
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert {row.audited_recall for row in result.collect()} == {None}


def test_large_cluster_does_not_inflate_audited_recall(spark):
    vectors = make_clustered_vectors([(100, 0.1), *[(2, 0.2)] * 200])
    labels = np.zeros(len(vectors), int)
    weak_config = NNDescentConfig(neighbours=2, trees=1, leaf_size=32, max_rounds=2)
    rows = link_embeddings(
        make_embeddings_df(spark, vectors, labels), descent=weak_config, crowd=1000
    ).collect()
    neighbour_counts = expected_adjacency(vectors, labels).sum(axis=1)
    recall = np.mean(
        [
            row.n_links / neighbour_counts[row.vec_id]
            for row in rows
            if neighbour_counts[row.vec_id]
        ]
    )
    assert recall < 0.9 and math.isclose(rows[0].audited_recall, recall, abs_tol=0.03)


def test_audit_sample_size_scales_with_row_count(spark):
    columns = [
        "id AS node",
        "id DIV 2 AS scope",
        "array(127Y, 0Y) AS vector",
        "0D AS radius",
    ]
    neighbour_counts = collect_by_id(
        _sample_exact_neighbour_counts(
            spark.range(200_000).selectExpr(*columns), 0.3, NNDescentConfig()
        ),
        "partners",
        key="node",
    )
    assert 3700 < len(neighbour_counts) < 4300 and set(neighbour_counts.values()) == {1}


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    rows += [(30, [1.0, 1.0], 1), (30, [1.0, 1.0], 1)]
    rows += [(31, [1e300, 1e300], 1), (32, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    result = link_embeddings(
        with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "node", "kept", "scope"
        )
    )
    expected = {
        vec_id: (0, vec_id) for vec_id in [*range(12), 20, 21, 22, 23]
    } | dict.fromkeys([30, 31, 32], (2, 30))
    assert collect_by_id(result, "n_links", "component_id", key="vec_id") == expected
