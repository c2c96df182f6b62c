"""Vectorized executor-side helpers for converting list columns between Arrow and numpy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten(column: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), np.asarray(lengths, dtype=np.int64)


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and list lengths. This is the inverse of ``flatten``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(column: ListColumn) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix."""
    values, lengths = flatten(column)
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError(f"vectors differ in length: {lengths.min()} to {width}")
    return values.astype(np.float64).reshape(len(lengths), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one vector per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def runs(*sorted_keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal values in all key arrays."""
    key_changed = np.any([keys[1:] != keys[:-1] for keys in sorted_keys], axis=0)
    bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(sorted_keys[0])]
    return [
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if stop > start
    ]


def positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty chunks of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
