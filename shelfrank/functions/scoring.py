"""Score a batch of query vectors against a bounded set of item vectors within a task."""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    flatten,
    parent_row_indices,
    to_matrix,
    normalize_rows,
)

_SCORES_PER_CHUNK = 1 << 19

# Parallel arrays of query row indices, item row indices and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_k_per_row(scores: np.ndarray, k: int) -> Matches:
    """Return each row's top ``k`` finite scores, descending, with ties in column order. Overwrites ``scores``."""
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int64)
    values = np.empty(columns.shape)
    for rank in range(columns.shape[1]):
        columns[:, rank] = top_columns = scores.argmax(axis=1)
        values[:, rank] = scores[rows, top_columns]
        scores[rows, top_columns] = -np.inf
    is_valid = values > -np.inf
    return np.nonzero(is_valid)[0], columns[is_valid], values[is_valid]


class ItemScorer:
    """Scores items by dot product. Items are sorted by key so that ties go to the smaller key."""

    def __init__(self, items: pa.Table, key: str):
        self.items = items.sort_by(key)
        self.keys = np.asarray(self.items[key])
        self.vectors = self.vectors_of(self.items)
        self.chunk_rows = max(16, _SCORES_PER_CHUNK // max(1, len(self.keys)))
        first_seen: dict[bytes, int] = {}
        first_rows = np.array(
            [
                first_seen.setdefault(vector.tobytes(), row)
                for row, vector in enumerate(self.vectors)
            ]
        )
        self._copies = np.flatnonzero(first_rows != np.arange(len(first_rows)))
        self._originals = first_rows[self._copies]

    def vectors_of(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the ``factors`` of queries or items as the matrix used in the dot product."""
        return to_matrix(rows["factors"])

    def excluded(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and item row indices of excluded pairs. Unknown keys are ignored."""
        keys, lengths = flatten(queries["excluded"])
        item_indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        is_known = self.keys[item_indices] == keys
        return parent_row_indices(lengths)[is_known], item_indices[is_known]

    def scores(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return the query-by-item score matrix, with excluded pairs set to negative infinity."""
        if not queries.num_rows or not len(self.keys):
            return np.empty((queries.num_rows, len(self.keys)))
        scores = self.vectors_of(queries) @ self.vectors.T
        # Summation order can vary between columns of a matrix product, but duplicate vectors must tie exactly.
        scores[:, self._copies] = scores[:, self._originals]
        scores[self.excluded(queries)] = -np.inf
        return scores

    def best_items(self, queries: pa.RecordBatch, k: int) -> Matches:
        """Return the top ``k`` items for each query, ordered by query and rank."""
        return top_k_per_row(self.scores(queries), k)


class CosineScorer(ItemScorer):
    """Scores items by cosine similarity."""

    def vectors_of(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return normalize_rows(super().vectors_of(rows))
