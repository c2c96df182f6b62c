"""PartEnum (Arasu, Ganti and Kaushik, 2006): sets meeting a similarity threshold always share a signature.

Sets are assigned to bands by size, and also generate signatures for the next band if it could contain a similar set.
Each band partitions the shingle domain into groups, and each group into three parts. For every two-part subset of a
group, the set's shingles in that subset are hashed into a signature.

Similar sets differ in at most k shingles, and changing all of a group's signatures requires two differences. Each
band has more than k / 2 groups, so at least one signature always matches. Using extra groups allows prefix filtering
to drop the least selective signatures: signatures are ordered by content alone, and each set emits the shortest prefix
that k differences cannot change entirely. The highest-ranked signature shared by two similar sets is therefore in
both prefixes.
"""

import math
from fractions import Fraction

import numpy as np

from shelfrank.llm.shingles import find_sorted_indices, splitmix64

_PARTS = 3
_FIRST_BAND = 5
_GROUPS_PER_DIFFERENCE = 0.7
_SPARE_GROUPS = 6


class PartEnum:
    """Generates signatures for sorted shingle sets at a given Jaccard ``threshold``.

    ``common_shingles`` is a sorted array of shingles that make a signature less selective. The recall guarantee
    holds for any choice of array, provided that the same one is used for all sets.
    """

    def __init__(self, threshold: Fraction, common_shingles: np.ndarray):
        self._threshold = threshold
        self._common = common_shingles

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signatures of a non-empty shingle set."""
        is_rare = find_sorted_indices(self._common, shingles) < 0
        max_distance = self._most_differences(len(shingles))
        bands = range(
            _size_band(len(shingles)), _size_band(len(shingles) + max_distance) + 1
        )
        return np.concatenate(
            [
                self._sign_in_band(shingles, is_rare, max_distance, band)
                for band in bands
            ]
        )

    def _most_differences(self, size: int) -> int:
        return size * self._threshold.denominator // self._threshold.numerator - size

    def _sign_in_band(
        self, shingles: np.ndarray, is_rare: np.ndarray, max_distance: int, band: int
    ) -> np.ndarray:
        n_groups = (
            math.ceil(_GROUPS_PER_DIFFERENCE * self._most_differences(1 << band))
            + _SPARE_GROUPS
        )
        n_parts = n_groups * _PARTS
        part_ids = ((shingles >> 32) * np.uint64(n_parts) >> 32).astype(np.int64)

        def sum_by_subset(values: np.ndarray) -> np.ndarray:
            """Sum the values in each group, leaving out one part at a time."""
            sums = np.zeros(n_parts, values.dtype)
            np.add.at(sums, part_ids, values)
            sums = sums.reshape(_PARTS, n_groups)
            return (sums.sum(axis=0) - sums).ravel()

        subset_ids = np.arange(band << 32, (band << 32) + n_parts, dtype=np.uint64)
        signatures = sum_by_subset(splitmix64(shingles)) + splitmix64(subset_ids)
        selectivity = sum_by_subset((is_rare.astype(np.int64) << 32) + 1)
        order = np.lexsort((signatures, -selectivity))
        ranks = np.empty(n_parts, np.int64)
        ranks[order] = np.arange(n_parts)
        # One difference changes all but one of a group's signatures, so the group's first and last signatures each
        # add one to the number of differences needed to change the entire prefix.
        ranks = ranks.reshape(_PARTS, n_groups)
        boundary_ranks = np.concatenate([ranks.min(axis=0), ranks.max(axis=0)])
        return signatures[
            order[: np.partition(boundary_ranks, max_distance)[max_distance] + 1]
        ]


def _size_band(size: int) -> int:
    """Return the band b with 2^(b - 1) < size <= 2^b. The first band also covers all smaller sizes."""
    return max((size - 1).bit_length(), _FIRST_BAND)
