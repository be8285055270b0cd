"""Tests for LSH-based embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_components
from tests.support import collect_sorted_rows, table
from weekwave.llm.embedding_dedup import (
    HashFamily,
    find_near_duplicate_vectors,
    plan_comparisons,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``unit_vectors``."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise(
        noise - (noise * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = normalise(vectors) @ normalise(vectors).T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**8])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(0)
    family = HashFamily.for_recall(n_vectors, 0.95, 0.99)
    vectors = normalise(rng.standard_normal((1000, 64)))
    near_collisions, far_collisions = (
        family.buckets(vectors)
        == family.buckets(rotate_to_cosine(vectors, cosine, rng))
        for cosine in (0.95, 0.0)
    )
    assert near_collisions.any(axis=1).mean() >= 0.975
    assert far_collisions.mean() <= 0.5 / n_vectors + 1e-5


def test_neighbour_counts_and_components_match_brute_force(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    base_vectors = normalise(rng.standard_normal((200, 32)))
    chain = [base_vectors[0]]
    for _ in range(25):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cluster = rotate_to_cosine(np.tile(base_vectors[1], (120, 1)), 0.975, rng)
    above_threshold = rotate_to_cosine(base_vectors[2:40], 0.9501, rng)
    below_threshold = rotate_to_cosine(base_vectors[40:80], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                chain,
                cluster,
                cluster[:30],
                7 * cluster[:5],
                above_threshold,
                below_threshold,
            ]
        )
    )

    expected = brute_force_duplicates(vectors)
    embeddings = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(embeddings, recall=0.999999, chunk_vectors=25)
        )
        == expected
    )

    actual = collect_sorted_rows(find_near_duplicate_vectors(embeddings))
    assert all(row[1] <= expected_row[1] for row, expected_row in zip(actual, expected))
    assert sum(row[1] for row in actual) >= 0.97 * sum(
        expected_row[1] for expected_row in expected
    )


def test_edges_among_core_and_border_vectors_are_counted_once(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    centre_a = normalise(rng.standard_normal(8))
    centre_b = rotate_to_cosine(centre_a, 0.94, rng)
    cluster_specs = [
        (centre_a, 0.999, 90),
        (centre_a, 0.9875, 40),
        (centre_a, 0.96, 20),
        (centre_b, 0.998, 60),
        (-centre_a, 0.995, 50),
    ]
    clusters = np.vstack(
        [
            rotate_to_cosine(np.tile(centre, (n, 1)), cosine, rng)
            for centre, cosine, n in cluster_specs
        ]
    )
    vectors = rng.permutation(
        np.vstack([clusters, clusters[::7], 1e-30 * clusters[::11]])
    )
    embeddings = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings, recall=0.999999, chunk_vectors=20)
    ) == brute_force_duplicates(vectors)


def test_dense_cluster_cost_is_linear_in_size(spark):
    rng, cluster_size = np.random.default_rng(3), 3000
    centre = normalise(rng.standard_normal(32))
    unit_vectors = np.vstack(
        [
            rotate_to_cosine(np.tile(centre, (cluster_size, 1)), 0.995, rng),
            rotate_to_cosine(centre, 0.96, rng),
        ]
    )
    vectors_df = table(
        spark,
        f"{VECTORS_SCHEMA}, copies long",
        [(i, vector, 1) for i, vector in enumerate(unit_vectors.tolist())],
    )
    family = HashFamily.for_recall(len(unit_vectors), 0.95, 0.99)
    tiles, cores = plan_comparisons(vectors_df, family, 0.95, chunk_vectors=20)
    assert [size for _, size in cores.groupBy("core").count().collect()] == [
        cluster_size
    ]
    assert tiles.count() <= 1.1 * family.n_tables * len(unit_vectors)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0, 0.0]),
    ]
    embeddings = table(
        spark,
        VECTORS_SCHEMA,
        [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 2.0])],
    )
    result = collect_sorted_rows(find_near_duplicate_vectors(embeddings))
    assert result == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(14)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]


def test_id_with_multiple_vectors_uses_only_one(spark):
    vector_2d, vector_3d = [1.0, 2.0], [3.0, 1.0, 2.0]
    embeddings = table(
        spark,
        VECTORS_SCHEMA,
        [
            (1, None),
            (1, vector_2d),
            (1, vector_3d),
            (2, [1.0, 2.01]),
            (3, [3.0, 1.0, 2.01]),
        ],
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(embeddings)) in (
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
        [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False)],
    )
