"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the packing plan is computed from the length histogram, which has at
most ``capacity`` entries regardless of corpus size. Each chunk is then assigned a slot by its rank among chunks of the
same length. The result is equivalent to one global best-two-fit run, rather than a separate run per partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from shelfrank.functions.expressions import create_small_dataframe
from shelfrank.llm.batches import binary_array, bounded_slices, sizes_to_offsets
from shelfrank.llm.tokenizer import SharedTokenizer
from shelfrank.session import shuffle_partitions
from shelfrank.sources.scratch import materialize

_CHUNK_COLUMNS = ("doc_id", "piece", "start", "length", "tokens")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
# Target size of each salted group when ranking chunks of the same length.
_PIECES_PER_GROUP = 200


def pack_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize and pack documents, returning the ``tokenize_into_chunks`` rows with ``sequence_id`` and ``offset``.

    Each sequence holds at most ``capacity`` tokens, with no gaps between chunks. Sequence ids are unique but not
    consecutive. A null text is treated as empty and yields one chunk containing only ``eos_id``. Duplicate rows are
    packed separately, rows with a null ``doc_id`` are kept, and other columns are ignored. Empty input produces no
    chunks. Chunks of equal length are assigned in a deterministic order.
    """
    chunks = tokenize_into_chunks(documents, tokenizer_path, eos_id, capacity)
    chunks = materialize(chunks.withColumn("serial", monotonically_increasing_id()))
    packed_chunks, n_sequences = _place(
        chunks.filter(col("length") < capacity), capacity
    )
    full_chunks = chunks.filter(col("length") == capacity).selectExpr(
        *_CHUNK_COLUMNS, f"{n_sequences}L + serial", "0L"
    )
    return packed_chunks.union(full_chunks)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens``, plus chunk ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "tokens"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.tokens, X'', (joined, part) -> concat(joined, part)) AS tokens",
        )
    )


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``tokens`` (uint32). Only documents longer than
    ``capacity`` are split. The first chunk holds the remainder, and all later chunks are full.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            token_ids, doc_offsets = tokenizer.encode(batch["text"], eos_id)
            doc_lengths = np.diff(doc_offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(chunk_counts)[doc_idx]
            )
            ends = (
                doc_lengths[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            doc_ids = batch["doc_id"].take(doc_idx)
            tokens = binary_array(token_ids, sizes_to_offsets(lengths))
            yield pa.record_batch(
                [doc_ids, chunk_idx.astype(np.int32), ends - lengths, lengths, tokens],
                _CHUNK_COLUMNS,
            )

    texts = documents.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, tokens binary",
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack items from a length histogram, yielding each bin pattern (counts by length) and how many bins use it.

    Each bin is filled greedily with the longest items that fit. If it holds more than one item, the smallest is
    replaced by the best-fitting pair of unpacked items, provided that this leaves less unused space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        greedy_pattern = _fill_greedily(remaining, capacity)
        pattern = _replace_smallest(greedy_pattern, remaining, capacity)
        # The pattern repeats as long as enough items remain for both the greedy and replacement steps.
        required = greedy_pattern | pattern
        n_bins = (
            min(
                int(remaining[length] - required[length]) // count
                for length, count in pattern.items()
            )
            + 1
        )
        remaining[list(pattern)] -= n_bins * np.array(list(pattern.values()))
        yield pattern, n_bins


def _fill_greedily(remaining: np.ndarray, capacity: int) -> Counter:
    items = Counter()
    free_space = capacity
    max_length = capacity
    while (candidates := np.flatnonzero(remaining[: max_length + 1])).size:
        length = int(candidates[-1])
        items[length] = min(int(remaining[length]), free_space // length)
        free_space -= length * items[length]
        max_length = min(free_space, length - 1)
    return items


def _replace_smallest(items: Counter, remaining: np.ndarray, capacity: int) -> Counter:
    smallest = min(items)
    free_space = (
        capacity - sum(length * count for length, count in items.items()) + smallest
    )
    unpacked = remaining.copy()
    unpacked[list(items)] -= list(items.values())
    lengths = np.flatnonzero(unpacked)
    shorter = lengths[2 * lengths <= free_space]
    if items.total() == 1 or not shorter.size:
        return items
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    pair_lengths = np.where(
        (longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0
    )
    if pair_lengths.max() <= smallest:
        return items
    # Break ties by choosing the most balanced pair, which saves the smallest items for the smallest gaps.
    best_idx = np.flatnonzero(pair_lengths == pair_lengths.max())[-1]
    return (
        items
        - Counter([smallest])
        + Counter([int(shorter[best_idx]), int(longer[best_idx])])
    )


def _place(chunks: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Add a zero-based ``sequence_id`` and an ``offset`` to materialized chunks. Also return the sequence count."""
    histogram = dict(chunks.groupBy("length").count().collect())
    slots, ranks, n_sequences = [], Counter(), 0
    for pattern, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + count * n_bins,
                    count,
                    n_sequences,
                    offset,
                )
            )
            ranks[length] += count * n_bins
            offset += length * count
        n_sequences += n_bins

    # Each bin pattern nearly exhausts some length, so the slot count scales with capacity rather than corpus size.
    schema = ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    plan = create_small_dataframe(
        chunks.sparkSession, (dict(zip(_SLOT_COLUMNS, slot)) for slot in slots), schema
    )
    joined = _rank_chunks_within_length(chunks, histogram).join(
        broadcast(plan), "length"
    )
    packed_chunks = joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        *_CHUNK_COLUMNS,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return packed_chunks, n_sequences


def _rank_chunks_within_length(
    chunks: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length, salting to avoid partition skew on frequent lengths."""
    max_salts = shuffle_partitions(chunks.sparkSession)
    counts = (
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    n_salts = ", ".join(
        str(min(count // _PIECES_PER_GROUP + 1, max_salts)) for count in counts
    )
    salted = chunks.withColumn(
        "salt",
        expr(f"pmod(xxhash64(serial), get(array({n_salts}), CAST(length AS int)))"),
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    groups = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", group_offset.alias("earlier"))
    )
    rank_in_group = (
        row_number().over(
            Window.partitionBy("length", "salt").orderBy("doc_id", "serial")
        )
        - 1
    )
    return salted.join(groups, ["length", "salt"]).withColumn(
        "rank", col("earlier") + rank_in_group
    )
