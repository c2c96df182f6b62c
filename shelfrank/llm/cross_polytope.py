"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is rotated by three passes of random sign flips and a fast Hadamard transform, then hashed to the nearest
signed axis. A table's code concatenates several such hashes. A vector probes its primary bucket and the next closest.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MIN_WIDTH = 64

_PASSES = 3
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with ``n_tables`` tables of ``2 ** bits`` buckets, for vectors padded to ``width``, a power of two."""

    width: int
    bits: int
    n_probes: int
    n_tables: int
    seed: int

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes indexed by vector, table and probe. The first probe is the vector's primary bucket.

        Only element-wise arithmetic is used, so the codes are deterministic across batches and machines.
        """
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = rescale_rows(vectors).T
        rng = np.random.default_rng(self.seed)
        return np.stack(
            [self._probe_table(padded, rng) for _ in range(self.n_tables)], axis=1
        )

    def with_recall(self, recall: float, cosine: float) -> "CrossPolytope":
        """Return a copy with enough tables to reach ``recall`` at similarity ``cosine``, and more for closer pairs.

        Rotation makes the collision probability depend only on the angle, so it is estimated on synthetic pairs.
        """
        rng = np.random.default_rng([self.seed, 1])
        planes = np.linalg.qr(rng.standard_normal((_CALIBRATION_PAIRS, self.width, 2)))[
            0
        ]
        single_table = replace(self, n_tables=1)
        left, right = (
            single_table.probes(planes @ [c, math.sqrt(1 - c * c)])[:, 0]
            for c in (1, cosine)
        )
        miss_rate = np.mean(~(visits(left, right) | visits(right, left)))
        miss_rate = np.clip(
            miss_rate, 1 / _CALIBRATION_PAIRS, 1 - 1 / _CALIBRATION_PAIRS
        )
        return replace(
            self, n_tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def _probe_table(self, padded: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        codes = np.zeros((padded.shape[1], 1), np.int64)
        costs = np.zeros((padded.shape[1], 1), np.float32)
        bits_per_hash = self.width.bit_length()
        for bit_offset in range(0, self.bits, bits_per_hash):
            bits = min(bits_per_hash, self.bits - bit_offset)
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_PASSES, self.width, 1)):
                rotated = hadamard(rotated * signs)
            vertices, penalties = _nearest_vertices(
                rotated[: 1 << (bits - 1)].T, self.n_probes
            )
            codes = (codes[:, :, None] << bits | vertices[:, None]).reshape(
                len(codes), -1
            )
            costs = (costs[:, :, None] + penalties[:, None]).reshape(len(costs), -1)
            top_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes = np.take_along_axis(codes, top_probes, 1)
            costs = np.take_along_axis(costs, top_probes, 1)
        return codes


def padded_width(dimension: int) -> int:
    """Return the zero-padded vector width: ``dimension`` rounded up to a power of two, at least ``MIN_WIDTH``."""
    return max(1 << (dimension - 1).bit_length(), MIN_WIDTH)


def visits(query_codes: np.ndarray, index_codes: np.ndarray) -> np.ndarray:
    """Return, per row, whether the query's probes in one table include the indexed vector's primary bucket."""
    return (query_codes == index_codes[:, :1]).any(axis=1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 to avoid overflow and underflow when squaring. Powers of two are exact."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Walsh-Hadamard transform of each column in O(width log width)."""
    width, n_columns = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, n_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, n_columns)


def _nearest_vertices(rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest signed axes and their squared score differences from the nearest."""
    scores = np.hstack([rotated, -rotated])
    rows = np.arange(len(rotated))
    vertices, top_scores = [], []
    for _ in range(min(k, scores.shape[1])):
        vertices.append(scores.argmax(axis=1))
        top_scores.append(scores[rows, vertices[-1]])
        scores[rows, vertices[-1]] = -np.inf
    return np.stack(vertices, axis=1), np.square(
        np.stack(top_scores, axis=1) - top_scores[0][:, None]
    )
