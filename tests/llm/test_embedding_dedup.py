"""Test near-duplicate embedding pairs and clusters against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tests.comparing import rows
from tests.llm.samples import reference_connected_components, table
from topuplens.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    normalize_rows,
)
from topuplens.llm.embedding_dedup import MIN_COSINE, find_near_duplicate_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(rng, vectors, angles):
    """Normalize each vector and rotate it by its angle in a random direction."""
    unit_vectors = normalize_rows(vectors)
    directions = rng.normal(size=vectors.shape)
    directions = normalize_rows(
        directions
        - unit_vectors * (unit_vectors * directions).sum(axis=1, keepdims=True)
    )
    angles = np.reshape(angles, (-1, 1))
    return unit_vectors * np.cos(angles) + directions * np.sin(angles)


@pytest.mark.parametrize("chunk_vectors", [1024, 12])
def test_duplicates_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, chunk_vectors
):
    rng = np.random.default_rng(1)
    max_angle = math.acos(MIN_COSINE)
    base_vectors = rng.normal(size=(40, 24))
    chain = [base_vectors[:1]]
    for _ in range(8):
        chain.append(rotate_vectors(rng, chain[-1], 0.9 * max_angle))
    # Two tight clusters separated by the threshold angle, so only some cross-cluster pairs match.
    centres = np.vstack(
        [base_vectors[1:2], rotate_vectors(rng, base_vectors[1:2], max_angle)]
    )
    vector_groups = [
        base_vectors,
        rotate_vectors(rng, base_vectors, max_angle + rng.choice([-1e-7, 1e-7], 40)),
        *chain,
        rotate_vectors(rng, centres.repeat(15, axis=0), 0.02),
        rotate_vectors(
            rng, base_vectors[2:3].repeat(50, axis=0), rng.uniform(0.1, 0.3, 50)
        ),
        base_vectors[3:4].repeat(60, axis=0) * rng.choice([1, 1e-3], (60, 1)),
    ]
    vectors = rng.permutation(np.vstack(vector_groups))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= MIN_COSINE) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    embeddings_df = table(spark, EMBEDDING_SCHEMA, zip(roots, vectors.tolist(), labels))
    assert rows(
        find_near_duplicate_vectors(embeddings_df, chunk_vectors=chunk_vectors)
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_invalid_vectors_never_match_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    input_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    input_rows += [
        (1, [1e300, 0.0], 0),
        (1, [1e300, 0.0], 0),
        (2, [1e-300, 0.0], 0),
        (2, None, 0),
    ]
    input_rows += [
        (3, [1.0, 0.0, 0.0], 0),
        (4, [1.0], None),
        (5, [1.0], None),
        (None, [1.0, 0.0], 0),
    ]
    assert rows(
        find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, input_rows))
    ) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, *range(10, 22))),
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron([[1, 1], [1, -1]], matrix)
    columns = np.random.default_rng(2).normal(size=(16, 3))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns / 4)


@pytest.mark.parametrize("buckets", [1, 10**4, 10**6])
def test_tuned_lsh_maintains_recall_and_separates_distant_vectors(buckets):
    rng = np.random.default_rng(3)
    angle = math.acos(MIN_COSINE)
    index = CrossPolytopeLSH.tuned(50, buckets, angle, recall=0.99, seed=0)
    vectors = normalize_rows(rng.normal(size=(2000, 50)))

    def collision_rate(other_vectors):
        collisions = (
            index.buckets(vectors)[..., None]
            == index.buckets(other_vectors)[..., None, :]
        )
        return collisions.any(axis=(1, 2, 3)).mean()

    assert collision_rate(rotate_vectors(rng, vectors, angle)) > 0.98
    assert collision_rate(vectors[::-1]) < (0.1 if buckets == 1 else 0.01)
