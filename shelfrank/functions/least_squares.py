"""Per-task linear algebra for implicit-feedback matrix factorization (Hu, Koren and Volinsky, 2008).

With the factor vectors ``y`` of one side fixed, each vector ``x`` of the other side solves the normal equations

    (Y^T Y + lambda I + sum((c - 1) y y^T)) x = sum(c y)

where the sums run over its observed pairs and ``c`` is a pair's confidence. Tasks exchange these sums as partial
aggregates: the right-hand side, and the Gram matrix ``W^T W = sum((c - 1) y y^T)``, stored as the rows of ``W`` or as
its upper triangle, whichever is smaller. This bounds a task's state per key regardless of how many pairs the key has.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    from_matrix,
    split_batches,
    parent_row_indices,
    positions_within_groups,
    runs,
    to_matrix,
)

NORMAL_EQUATIONS_SCHEMA = "key bigint, target array<double>, gram binary"
SOLUTION_SCHEMA = (
    "key bigint, factors array<double>, explained double, shared_trace double"
)

_PAIRS_PER_STEP = 1024
_VECTORS_PER_STEP = 1024
_KEYS_PER_BATCH = 64
_INT48 = np.dtype([("low", "<u2"), ("high", "<i4")])
_MAX_INT48 = (1 << 47) - 1
_MIN_SCALE = np.finfo(np.float64).tiny


class BasketSolver:
    """Computes exact factor vectors for baskets whose members are rows of ``fixed_factors``.

    After whitening by the shared ``Y^T Y + lambda I``, the solution for a basket whose confidences are all 1 is the
    sum of its members. The n members with higher confidence correct it through an n-by-n system (Woodbury identity).
    """

    def __init__(self, fixed_factors: np.ndarray, regularization: float):
        self._whitener = np.linalg.inv(
            np.linalg.cholesky(
                fixed_factors.T @ fixed_factors
                + regularization * np.eye(fixed_factors.shape[1])
            )
        )
        self._whitened = fixed_factors @ self._whitener.T

    def solve(
        self, sizes: np.ndarray, indices: np.ndarray, confidences: np.ndarray
    ) -> np.ndarray:
        """Return one factor vector per basket. ``sizes`` splits ``indices`` into consecutive baskets."""
        rank = len(self._whitener)
        solutions = _weighted_sums(
            self._whitened, sizes, indices, np.ones_like(confidences)
        )
        for baskets, rows, scales in _roots(
            self._whitened, sizes, indices, confidences
        ):
            rows_t = rows.transpose(0, 2, 1)
            base_sums = solutions[baskets, :, None]
            num_rows = rows.shape[1]
            if num_rows < rank:
                vectors = base_sums + rows_t @ np.linalg.solve(
                    rows @ rows_t + np.eye(num_rows), scales - rows @ base_sums
                )
            else:
                vectors = np.linalg.solve(
                    rows_t @ rows + np.eye(rank), base_sums + rows_t @ scales
                )
            solutions[baskets] = vectors[..., 0]
        # Transform in chunks to avoid holding a second copy of the vectors in memory.
        for chunk in np.array_split(solutions, 1 + len(solutions) // _VECTORS_PER_STEP):
            chunk[:] = chunk @ self._whitener
        return solutions


def _group_by_size(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the basket indices and pair indices for batches of equal-sized baskets, which NumPy can stack."""
    starts = np.cumsum(sizes) - sizes
    by_size = np.argsort(sizes, kind="stable")
    for run in runs(sizes[by_size]):
        size = sizes[by_size[run.start]]
        step = 1 + _PAIRS_PER_STEP // (1 + size)
        for offset in range(run.start, run.stop, step):
            baskets = by_size[offset : min(offset + step, run.stop)]
            yield baskets, starts[baskets, None] + np.arange(size)


def _weighted_sums(
    factors: np.ndarray, sizes: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sums = np.empty((len(sizes), factors.shape[1]))
    for baskets, pairs in _group_by_size(sizes):
        sums[baskets] = (
            weights[pairs][:, None] @ factors.take(indices[pairs], axis=0)
        )[:, 0]
    return sums


def _roots(
    factors: np.ndarray, sizes: np.ndarray, indices: np.ndarray, confidences: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of basket indices, their ``W`` matrices and row scales. Pairs with confidence 1 add no row."""
    is_weighted = confidences > 1
    indices = indices[is_weighted]
    scales = np.sqrt(confidences[is_weighted] - 1)[:, None]
    for baskets, pairs in _group_by_size(
        np.bincount(parent_row_indices(sizes)[is_weighted], minlength=len(sizes))
    ):
        yield baskets, factors.take(indices[pairs], axis=0) * scales[pairs], scales[
            pairs
        ]


class GramFormat:
    """Encodes a Gram matrix as a flat array: its upper triangle, or the concatenated rows of ``W`` if shorter."""

    def __init__(self, rank: int):
        self._rank = rank
        self._upper = np.flatnonzero(np.triu(np.ones((rank, rank))))

    def plus_rows(self, gram: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the flat encoding of ``gram + rows^T rows``. A triangular ``gram`` is updated in place."""
        if gram.size + rows.size < self._upper.size:
            return np.concatenate([gram, rows.ravel()])
        triangle = self._triangle_of([gram])
        triangle += (rows.T @ rows).take(self._upper)
        return triangle

    def total(self, packed: pa.Array) -> np.ndarray:
        """Sum a column of packed ``gram`` values into a square matrix."""
        upper = np.zeros((self._rank, self._rank))
        upper.put(
            self._upper,
            self._triangle_of([_unpack(gram) for gram in packed.to_pylist()]),
        )
        return upper + upper.T - np.diag(upper.diagonal())

    def _triangle_of(self, grams: list[np.ndarray]) -> np.ndarray:
        triangles = [gram for gram in grams if gram.size == self._upper.size]
        if row_encoded := [gram for gram in grams if gram.size < self._upper.size]:
            rows = np.concatenate(row_encoded).reshape(-1, self._rank)
            triangles.append((rows.T @ rows).take(self._upper))
        return sum(triangles[1:], triangles[0])


def _pack(values: np.ndarray) -> bytes:
    """Quantize values to a shared scale followed by 48-bit integers, since a matrix needs no per-entry exponent.

    The error is below 4e-15 of the largest entry, comparable to summing the doubles in a different order.
    """
    scale = max(np.abs(values).max(initial=0) / _MAX_INT48, _MIN_SCALE)
    quantized = np.rint(values / scale).astype(np.int64)
    parts = np.empty(len(values), _INT48)
    parts["low"], parts["high"] = quantized & 0xFFFF, quantized >> 16
    return scale.tobytes() + parts.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    scale = np.frombuffer(packed, count=1)
    parts = np.frombuffer(packed, _INT48, offset=8)
    return (parts["high"] * 65536.0 + parts["low"]) * scale


class NormalEquationAccumulator:
    """Buffers a task's partial aggregates per key until they are flushed. ``size`` counts the buffered values."""

    def __init__(self, rank: int):
        self.size = 0
        self._format = GramFormat(rank)
        self._held: dict[int | None, tuple[int, np.ndarray, np.ndarray]] = {}

    def add(self, key: int | None, target: np.ndarray, rows: np.ndarray) -> None:
        """Add ``target`` to a key's right-hand side and ``rows`` to its matrix ``W``."""
        if key not in self._held:
            self._held[key] = 0, np.zeros_like(target), np.empty(0)
            self.size += target.size
        num_rows, target_sum, previous_gram = self._held[key]
        gram = self._format.plus_rows(previous_gram, rows)
        self._held[key] = num_rows + len(rows), target_sum + target, gram
        self.size += gram.size - previous_gram.size

    def add_pairs(
        self,
        keys: np.ndarray,
        factors: np.ndarray,
        indices: np.ndarray,
        confidences: np.ndarray,
    ) -> None:
        """Accumulate observed pairs, where pair i consists of ``keys[i]`` and the vector ``factors[indices[i]]``."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        indices = indices[order]
        confidences = confidences[order]
        # Process hot keys in chunks, since gathering all of their vectors at once would copy most of ``factors``.
        starts = np.flatnonzero(positions_within_groups(keys) % _VECTORS_PER_STEP == 0)
        keys, sizes = keys[starts], np.diff(starts, append=len(keys))
        targets = _weighted_sums(factors, sizes, indices, confidences)
        for baskets, stacked_rows, _ in _roots(factors, sizes, indices, confidences):
            for key, target, rows in zip(
                keys[baskets].tolist(), targets[baskets], stacked_rows
            ):
                self.add(key, target, rows)

    def release(self, max_size: int = 0) -> Iterator[pa.RecordBatch]:
        """Flush ``NORMAL_EQUATIONS_SCHEMA`` batches until at most ``max_size`` values remain buffered.

        Keys with the fewest rows are evicted first, since they benefit least from further aggregation.
        """
        eviction_stack = (
            sorted(self._held, key=lambda key: -self._held[key][0])
            if self.size > max_size
            else []
        )
        while self.size > max_size:
            evicted = []
            while self.size > max_size and len(evicted) < _KEYS_PER_BATCH:
                _, target, gram = self._held.pop(key := eviction_stack.pop())
                self.size -= target.size + gram.size
                evicted.append((key, target, _pack(gram)))
            keys, targets, grams = zip(*evicted)
            columns = (
                pa.array(keys, pa.int64()),
                from_matrix(np.array(targets)),
                pa.array(grams, pa.binary()),
            )
            yield pa.record_batch(list(columns), ["key", "target", "gram"])


def solve_normal_equations(
    batches: Iterable[pa.RecordBatch], shared_gram: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Merge partial aggregates, which must be sorted by key, and solve each key's normal equations.

    ``shared_gram`` is the term common to all keys. Rows with a null key come first and are added to it.
    Two extra columns are used to compute the loss: ``explained``, the loss reduction relative to a zero
    vector, and ``shared_trace``, which includes the squared norms of the fixed factors.
    """
    solutions = []
    for key, partials in groupby(
        _sums_per_batch(batches, len(shared_gram)), key=itemgetter(0)
    ):
        system, target = shared_gram, 0
        for _, gram, partial_target in partials:
            system = system + gram
            target = target + partial_target
        if key is None:
            shared_gram = system
            continue
        vector = np.linalg.solve(system, target)
        solutions.append((key, vector, vector @ target))
        if len(solutions) == _KEYS_PER_BATCH:
            yield _solution_batch(solutions, shared_gram)
            solutions = []
    if solutions:
        yield _solution_batch(solutions, shared_gram)


def _sums_per_batch(batches: Iterable[pa.RecordBatch], rank: int) -> Iterator[tuple]:
    gram_format = GramFormat(rank)
    for batch in split_batches(batches, _PAIRS_PER_STEP):
        keys = batch["key"]
        targets = to_matrix(batch["target"])
        for run in runs(np.asarray(keys.is_null()), np.asarray(keys.fill_null(0))):
            yield keys[run.start].as_py(), gram_format.total(
                batch["gram"][run]
            ), targets[run].sum(axis=0)


def _solution_batch(solutions: list[tuple], shared_gram: np.ndarray) -> pa.RecordBatch:
    keys, vectors, explained = zip(*solutions)
    return pa.record_batch(
        {
            "key": pa.array(keys, pa.int64()),
            "factors": from_matrix(np.array(vectors)),
            "explained": np.array(explained),
            "shared_trace": np.full(len(keys), shared_gram.trace()),
        }
    )
