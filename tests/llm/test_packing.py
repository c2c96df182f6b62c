"""Tests that histogram-based packing matches item-by-item best-two-fit and preserves every token."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.packing import best_two_fit, pack_documents, assemble_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

CAPACITY, END = 64, 2


def pack_item_by_item(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        items = []
        for length in list(unpacked):
            if sum(items) + length <= capacity:
                items.append(length)
                unpacked.remove(length)
        free_space = capacity - sum(items[:-1])
        better_pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if items[-1] < sum(pair) <= free_space
        ]
        if len(items) > 1 and better_pairs:
            pair = max(better_pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter([*unpacked, items.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            items += pair
        bins.append(sorted(items))
    return bins


def pack_by_histogram(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        sorted(items.elements())
        for items, n in best_two_fit(Counter(lengths), capacity)
        for _ in range(n)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=9))
def test_histogram_packing_matches_item_by_item_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert pack_by_histogram(lengths, 30) == pack_item_by_item(lengths, 30)


def test_replacing_smallest_item_uses_fewer_bins_than_greedy_packing():
    assert pack_by_histogram([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_packing_plan_does_not_grow_with_corpus_size():
    counts = np.random.default_rng(0).integers(1, 10**9, 1023).tolist()
    assert len(list(best_two_fit(dict(enumerate(counts, start=1)), 1024))) < 4 * 1024


def test_every_token_is_packed_once_without_gaps(
    spark, tokenizer_path, encode, at_either_scale, monkeypatch
):
    monkeypatch.setattr("shelfrank.llm.packing._PIECES_PER_GROUP", 3)
    boundary_texts = [" a" * (CAPACITY - 1), " a" * CAPACITY, " a" * (2 * CAPACITY - 1)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                *(generate_prose(n, n % 25) for n in range(150)),
            ]
        )
    ]
    rows += [(None, "no id"), *[(5, "a repeated row")] * 90]
    docs_df = with_clashing_columns(
        documents(spark, rows), "length", "offset", "serial", "rank"
    )
    packed_df = pack_documents(docs_df, tokenizer_path, END, CAPACITY)
    pieces, expected = packed_df.collect(), Counter()
    for doc_id, text in rows:
        ids = [*encode(text), END]
        for piece, end in enumerate(
            range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)
        ):
            start = max(end - CAPACITY, 0)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1
    assert (
        Counter((p.doc_id, p.piece, p.start, p.length, bytes(p.tokens)) for p in pieces)
        == expected
    )

    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    for parts in by_sequence.values():
        assert [part.offset for part in parts] == list(
            accumulate((part.length for part in parts[:-1]), initial=0)
        )
    bins = sorted(
        sorted(part.length for part in parts) for parts in by_sequence.values()
    )
    assert bins == sorted(
        pack_item_by_item([piece.length for piece in pieces], CAPACITY)
    )
    sequences = {
        row.sequence_id: bytes(row.tokens)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sequences == {
        seq_id: b"".join(part.tokens for part in parts)
        for seq_id, parts in by_sequence.items()
    }


def test_handles_empty_input(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path, END).collect() == []
