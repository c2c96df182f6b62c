"""Build word shingle sets as sorted 64-bit hashes and compute their intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfrank.llm.batches import sizes_to_offsets

_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of all ``shingle_size``-word shingles in each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words produces
    one shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[codes[is_word]]
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]

    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    n_windows = len(padded) - shingle_size + 1
    window_hashes = np.zeros(n_windows, np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    ):
        window_hashes += padded[position : position + n_windows] * multiplier
    n_words = np.diff(offsets)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(n_words))
    ends = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    return [
        sorted_distinct(window_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = sorted_array.searchsorted(values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` shingle sets.

    If ``right`` is None, compare ``left`` with itself and keep only the entries above the diagonal.
    """
    if right is None:
        sorted_hashes = np.sort(np.concatenate(left))
        shared = sorted_distinct(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
    else:
        shared = np.intersect1d(
            *(sorted_distinct(np.concatenate(side)) for side in (left, right)),
            assume_unique=True
        )
    sets = [*left, *(right or ())]
    row_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    col_indices = find_sorted_indices(shared, np.concatenate(sets))
    sizes = np.zeros((len(left), len(right or left)), np.int64)
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, len(shared), chunk_size):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, len(shared) - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[-sizes.shape[1] :].T).astype(
            np.int64
        )
    return np.triu(sizes, 1) if right is None else sizes
