"""Tests that LSH near-duplicate search finds each brute-force pair exactly once, and none below the threshold."""

import math

import numpy as np
import pytest

from shelfrank.llm.cross_polytope import CrossPolytope, hadamard, visits
from shelfrank.llm.embedding_dedup import EmbeddingParams, cluster_embedding_duplicates
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
TINY_BUCKETS = EmbeddingParams(bucket_rows=1, block_rows=25)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    vectors = l2_normalize(vectors)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(6):
        matrix = np.kron([[1, 1], [1, -1]], matrix)
    assert np.array_equal(hadamard(np.eye(64)), matrix)


@pytest.mark.parametrize("bits", [7, 12, 22])
def test_maintains_recall_across_bucket_counts(bits):
    rng = np.random.default_rng(5)
    hasher = CrossPolytope(64, bits, 4, 1, 0).with_recall(0.99, 0.93)
    vectors = rng.standard_normal((3000, 48)) * (rng.random((3000, 48)) < 0.5)

    def compute_collision_rate(others: np.ndarray) -> float:
        left = hasher.probes(vectors)
        right = hasher.probes(others)
        collisions = [
            visits(left[:, n], right[:, n]) | visits(right[:, n], left[:, n])
            for n in range(hasher.n_tables)
        ]
        return np.any(collisions, axis=0).mean()

    assert compute_collision_rate(make_vectors_at_cosine(vectors, 0.93, rng)) > 0.98
    assert (
        compute_collision_rate(np.roll(vectors, 1, axis=0))
        < 12 * hasher.n_tables / 2**bits + 0.002
    )
    assert np.array_equal(hasher.probes(vectors)[7:8], hasher.probes(vectors[7:8]))


@pytest.mark.parametrize(
    "params", [EmbeddingParams(), TINY_BUCKETS], ids=["whole", "split"]
)
def test_clusters_match_brute_force(spark, like_a_large_corpus, params):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((80, 64))
    chain = [rng.standard_normal(64)]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.95, rng))
    cluster = make_vectors_at_cosine(np.tile(originals[0], (120, 1)), 0.965, rng)
    near = make_vectors_at_cosine(originals[:40], 0.9301, rng)
    far = make_vectors_at_cosine(originals[40:], 0.9299, rng)
    vectors = np.vstack(
        [originals, near * 1e30, far * 1e-30, chain, cluster, [originals[0]] * 50]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = l2_normalize(vectors.astype(float))
    expected = find_connected_components(
        ids, (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    )

    df = table(spark, VECTOR_SCHEMA, zip(ids, vectors.tolist(), labels.tolist()))
    result_df = cluster_embedding_duplicates(
        with_clashing_columns(df, "n_links", "node", "identity", "kept"), params
    )
    assert collect_sorted(result_df) == sort_rows(
        (n, degree, min_id, n == min_id) for n, (degree, min_id) in zip(ids, expected)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0] * 300, 1),
    ]
    duplicates = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1.0, -0.0], 1),
        (None, [2.0, 0.1], 1),
    ]
    expected = [
        *((n, 0, n, True) for n, *_ in singletons),
        *((n, 3, 30, n == 30) for n, *_ in duplicates),
    ]
    assert collect_sorted(
        cluster_embedding_duplicates(
            table(spark, VECTOR_SCHEMA, singletons + duplicates)
        )
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert cluster_embedding_duplicates(table(spark, VECTOR_SCHEMA, [])).collect() == []
