"""Brute-force reference implementations of connected components and near-duplicate clustering."""

import string
from fractions import Fraction

import numpy as np

from tests.helpers import sort_rows
from tests.llm.corpus import split_words


def find_connected_components(ids: list, adjacency: np.ndarray) -> list[tuple]:
    """Return each node's degree and the minimum ID in its connected component, given an adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    min_ids = [
        min((ids[n] for n in np.flatnonzero(row) if ids[n] is not None), default=None)
        for row in reachable
    ]
    return list(zip((adjacency.sum(axis=1) - adjacency.diagonal()).tolist(), min_ids))


def shingles_of(text: str | None) -> set:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_all_pairs(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Cluster (doc_id, text) rows by Jaccard similarity, returning (doc_id, shingle count, component ID, degree)."""
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles_of(text) for _, text in rows]
    intersection = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    union = intersection.diagonal()[:, None] + intersection.diagonal() - intersection
    adjacency = (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    results = zip(ids, shingle_sets, find_connected_components(ids, adjacency))
    return sort_rows(
        (doc_id, len(shingles), min_id, degree)
        for doc_id, shingles, (degree, min_id) in results
    )
