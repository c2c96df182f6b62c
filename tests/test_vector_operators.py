"""Numerical operators match dense linear algebra, whether or not the catalog is small enough to broadcast."""

from dataclasses import replace

import numpy as np
import pytest

from shelfrank.operators.cell_search import approximate_top_k, approximate_neighbors
from shelfrank.operators.checks import DataError
from shelfrank.operators.factorization import start_factorization
from shelfrank.operators.overlap import find_jaccard_neighbors, find_neighbors_per_tile
from shelfrank.operators.random_walk import compute_random_walk_scores
from shelfrank.operators.vector_search import VectorSearch
from shelfrank.sources.files import list_names
from shelfrank.sources.scratch import get_shared_folder
from tests import brute_force
from tests.comparison import get_physical_plan
from tests.helpers import collect_sorted, table

SEARCH = VectorSearch("query", "item", 5, "place")
TILED_SEARCH = replace(SEARCH, max_broadcast_items=0, tile_rows=12)

broadcast_or_tiled = pytest.mark.parametrize(
    "search", [SEARCH, TILED_SEARCH], ids=["broadcast", "tiled"]
)
broadcast_or_joined = pytest.mark.parametrize(
    "limit", [1000, 0], ids=["broadcast", "joined"]
)


@pytest.fixture(scope="module")
def vectors():
    """Return queries and items in two groups with many tied scores, plus a third query group with no items."""
    rng = np.random.default_rng(0)
    queries = [
        (
            n - 5,
            n % 3,
            rng.integers(-1, 2, 3).astype(float).tolist(),
            rng.choice(45, n, replace=False).tolist(),
        )
        for n in range(46)
    ]
    return queries, [
        (int(n), int(n % 2), rng.integers(-1, 2, 3).astype(float).tolist())
        for n in rng.permutation(40)
    ]


@pytest.fixture(scope="module")
def sides(spark, vectors):
    queries_df = table(
        spark,
        "query bigint, shelf int, factors array<float>, excluded array<bigint>",
        vectors[0],
    )
    return queries_df, table(
        spark, "item bigint, shelf int, factors array<float>", vectors[1]
    )


@pytest.fixture(scope="module")
def strengths():
    """Return a user-product interaction matrix with edge cases.

    One product has every user, one has no users, and one user interacts with every product but that empty one.
    """
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 5, (40, 15)) * (rng.random((40, 15)) < 0.25)
    matrix[0], matrix[:, 0], matrix[:, -1] = 500, 2, 0
    return matrix


def make_interactions_df(spark, strengths):
    rows = [
        (int(user), int(product), int(strengths[user, product]))
        for user, product in np.argwhere(strengths)
    ]
    return table(spark, "user_id bigint, product_id bigint, strength bigint", rows)


def rank_top_k(scored_pairs, count=SEARCH.count):
    """Rank (key, candidate, score) triples and return the top ``count`` per key."""
    ranked_by_key = {}
    for key, candidate, score in sorted(
        scored_pairs, key=lambda triple: (-triple[2], triple[1])
    ):
        ranked_by_key.setdefault(key, []).append((candidate, score))
    return sorted(
        (key, rank, *entry)
        for key, ranked in ranked_by_key.items()
        for rank, entry in enumerate(ranked[:count], start=1)
    )


def compute_expected_scores(queries, items, same_shelf=False):
    return [
        (query, item, np.dot(query_vector, item_vector))
        for query, shelf, query_vector, excluded in queries
        for item, item_shelf, item_vector in items
        if item not in excluded and (shelf == item_shelf or not same_shelf)
    ]


@broadcast_or_tiled
def test_best_items(search, vectors, sides):
    result_df = search.best_items(sides[0], sides[1].drop("shelf"))
    assert collect_sorted(result_df, "query", "place", "item", "score") == rank_top_k(
        compute_expected_scores(*vectors)
    )


@broadcast_or_tiled
def test_every_query_gets_top_k_within_its_group(search, vectors, sides):
    rows = replace(search, within="shelf").best_lists(*sides).collect()
    assert len(rows) == len(vectors[0])
    actual = sorted((row.query, *match) for row in rows for match in row.matches)
    assert actual == rank_top_k(compute_expected_scores(*vectors, same_shelf=True))


@broadcast_or_tiled
def test_best_queries(search, vectors, sides):
    result_df = search.best_queries(sides[0].coalesce(2), sides[1].drop("shelf"))
    expected = rank_top_k(
        (item, query, score) for query, item, score in compute_expected_scores(*vectors)
    )
    assert collect_sorted(result_df, "item", "place", "query", "score") == expected


def test_small_catalog_search_avoids_shuffle(sides):
    assert "Exchange" not in get_physical_plan(
        SEARCH.best_items(sides[0], sides[1].drop("shelf"))
    )


@broadcast_or_tiled
def test_approximate_top_k_returns_full_lists_with_exact_scores(search, vectors, sides):
    result_df = approximate_top_k(search, sides[0], sides[1].drop("shelf"), recall=0.5)
    rows = collect_sorted(result_df, "query", "place", "item", "score")
    scores = compute_expected_scores(*vectors)
    assert [row[:2] for row in rows] == [row[:2] for row in rank_top_k(scores)]
    assert {(query, item, score) for query, _, item, score in rows} <= set(scores)


def test_approximate_top_k_is_same_for_broadcast_and_tiled_search(spark):
    rng = np.random.default_rng(4)
    query_vectors, item_vectors = (
        rng.integers(-9, 9, (count, 6)).astype(float).tolist() for count in (150, 400)
    )
    queries = [
        (n, vector, rng.choice(400, n % 20).tolist())
        for n, vector in enumerate(query_vectors)
    ]
    queries = table(
        spark, "query bigint, factors array<float>, excluded array<bigint>", queries
    )
    items = table(spark, "item bigint, factors array<float>", enumerate(item_vectors))
    broadcast, tiled = (
        collect_sorted(
            approximate_top_k(search, queries, items, recall=0.8),
            "query",
            "item",
            "score",
        )
        for search in (SEARCH, TILED_SEARCH)
    )
    exact = collect_sorted(SEARCH.best_items(queries, items), "query", "item", "score")
    assert (
        broadcast == tiled and 0.8 <= len(set(broadcast) & set(exact)) / len(exact) < 1
    )


@broadcast_or_tiled
def test_approximate_neighbors_with_many_duplicate_points(spark, search):
    matrix = np.random.default_rng(2).normal(size=(600, 4)).astype(np.float32)
    matrix[:200] = matrix[0]
    points_df = table(
        spark, "query bigint, factors array<float>", enumerate(matrix.tolist())
    )
    neighbors = approximate_neighbors(
        replace(search, tile_rows=50), points_df
    ).toPandas()

    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 9 * np.eye(600)
    assert neighbors.groupby("query")["item"].nunique().tolist() == [5] * 600
    assert neighbors["score"].to_numpy() == pytest.approx(
        cosines[neighbors["query"], neighbors["item"]], abs=1e-6
    )
    assert neighbors["score"].mean() > np.sort(cosines)[:, -5:].mean() - 0.01


@pytest.mark.parametrize(
    "limit, gram_copies",
    [(1000, 99), (1000, 0), (0, 0)],
    ids=["one job", "summed", "joined"],
)
def test_sweeps_match_brute_force(spark, strengths, limit, gram_copies, monkeypatch):
    monkeypatch.setattr(
        "shelfrank.operators.factorization.MAX_GRAM_COPIES", gram_copies
    )
    monkeypatch.setattr("shelfrank.operators.factorization.MAX_USERS_PER_BLOCK", 3)
    monkeypatch.setattr("shelfrank.operators.factorization.MIN_PAIRS_PER_TASK", 10)
    product_factors = np.random.default_rng(3).normal(size=(15, 6))
    initial_factors_df = table(
        spark,
        "product_code bigint, factors array<double>",
        enumerate(product_factors.tolist()),
    )
    pairs_df = make_interactions_df(spark, strengths).withColumnRenamed(
        "product_id", "product_code"
    )
    factorization = start_factorization(pairs_df, initial_factors_df, 0.1, limit)
    for _ in range(2):
        user_factors, product_factors, loss = brute_force.sweep(
            strengths, product_factors, 0.1
        )
        assert factorization.sweep() == pytest.approx(loss, rel=1e-4)

    _, fitted_users, seen_codes = zip(
        *collect_sorted(factorization.users(), "user_id", "factors", "seen_codes")
    )
    _, fitted_products = zip(*collect_sorted(factorization.products()))
    assert np.array(fitted_users) == pytest.approx(user_factors, abs=1e-3)
    assert np.array(fitted_products) == pytest.approx(product_factors, abs=1e-3)
    assert list(seen_codes) == [np.flatnonzero(row).tolist() for row in strengths]


def test_large_catalog_sweeps_do_not_leak_scratch_tables(spark, strengths):
    initial_factors_df = table(
        spark,
        "product_code bigint, factors array<double>",
        enumerate(np.eye(15, 3).tolist()),
    )
    pairs_df = make_interactions_df(spark, strengths).withColumnRenamed(
        "product_id", "product_code"
    )
    factorization = start_factorization(pairs_df, initial_factors_df, 0.1, 0)
    table_counts = []
    for _ in range(2):
        factorization.sweep()
        table_counts.append(len(list_names(spark, get_shared_folder(spark))))
    assert table_counts[0] == table_counts[1]


def test_strengths_below_one_are_rejected(spark):
    pairs_df = table(
        spark, "user_id bigint, product_code bigint, strength double", [(1, 1, 0.5)]
    )
    with pytest.raises(DataError, match="at least 1"):
        start_factorization(
            pairs_df,
            table(spark, "product_code bigint, factors array<float>", [(1, [1.0])]),
            0.1,
        )


@pytest.mark.parametrize("tile_size", [64, 4])
def test_jaccard_neighbors(spark, strengths, tile_size):
    overlap = (strengths > 0).T.astype(int) @ (strengths > 0)
    edges_df = make_interactions_df(spark, strengths).drop("strength")
    jaccard = overlap / np.maximum(
        overlap.diagonal()[:, None] + overlap.diagonal() - overlap, 1
    )
    top_k = rank_top_k(
        ((a, b, jaccard[a, b]) for a, b in np.argwhere(overlap >= 3) if a != b), count=2
    )
    assert collect_sorted(find_jaccard_neighbors(edges_df, 2, 3, tile_size)) == [
        (a, rank, b, overlap[a, b], score) for a, rank, b, score in top_k
    ]
    assert find_neighbors_per_tile(edges_df, 2, 3, tile_size).count() <= 2 * 14 * -(
        -14 // tile_size
    )


@broadcast_or_joined
def test_random_walk_scores_match_stationary_distribution(spark, strengths, limit):
    result_df = compute_random_walk_scores(
        make_interactions_df(spark, strengths).drop("strength"),
        tolerance=1e-4,
        max_broadcast_products=limit,
    )
    scores = np.array(
        [score for _, score in collect_sorted(result_df, "product_id", "score")]
    )
    assert (
        np.abs(
            scores - brute_force.compute_stationary_distribution(strengths[:, :-1] > 0)
        ).sum()
        < 1e-4
    )
