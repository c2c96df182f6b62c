"""Tests that the Jaccard join matches brute force and that its signatures are selective, with no false negatives."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import jaccard_blocks
from shelfrank.llm.jaccard_blocks import JaccardParams
from shelfrank.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shelfrank.llm.part_enum import PartEnum
from shelfrank.llm.shingles import shingle_sets
from tests.helpers import collect_sorted
from tests.llm.brute_force import cluster_all_pairs, shingles_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_clashing_columns,
)

NO_SHINGLES = np.zeros(0, np.uint64)


def corpus() -> list[tuple]:
    words = [f"w{n}" for n in range(400)]
    base = generate_prose("base", 120)
    boilerplate = generate_prose("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE  two\nTHREE four",
        "É x",
        "é x",
        *(" ".join(words[:n]) for n in (8, 9, 83, 84, 104, 129, 130)),
        *(" ".join(words[start : start + 100]) for start in range(150, 300, 9)),
        *(replace_random_words(base, n, 1 + n % 4) for n in range(90)),
        *[base] * 40,
        *(f"{boilerplate} {generate_prose(n, n)}" for n in range(1, 60, 2)),
        *(
            replace_random_words(generate_prose("long", 6000), n, 70 * n)
            for n in range(3)
        ),
    ]
    ids = (np.random.default_rng(0).permutation(len(texts)) * 2**33 - 2**36).tolist()
    return [
        *zip(ids, texts),
        (None, base),
        (None, "no id"),
        *[(1, "a repeated row")] * 3,
        (1, "the same id"),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.fractions(Fraction(1, 3), 1, max_denominator=20),
    st.floats(0, 1),
    st.integers(0, 9999),
)
def test_sets_at_threshold_share_a_signature(n_shared, threshold, left_fraction, seed):
    rng = np.random.default_rng(seed)
    n_different = int(n_shared / threshold) - n_shared
    universe = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
    offset = round(left_fraction * n_different)
    # When all shared shingles are common, the differing shingles change exactly the top-ranked signatures.
    for common in (
        NO_SHINGLES,
        universe[offset : offset + n_shared],
        rng.choice(universe, n_shared // 2),
    ):
        scheme = PartEnum(threshold, np.unique(common))
        assert set(scheme.sign(np.sort(universe[: offset + n_shared]))) & set(
            scheme.sign(np.sort(universe[offset:]))
        )


def test_known_boilerplate_does_not_create_candidate_pairs():
    boilerplate = generate_prose("passage", 60)
    common, *sets = shingle_sets(
        pa.array(
            [
                boilerplate,
                *(f"{generate_prose(n, 90)} #{n} {boilerplate}" for n in range(300)),
            ]
        ),
        5,
    )
    counts = Counter(
        signature
        for shingles in sets
        for signature in PartEnum(Fraction(4, 5), common).sign(shingles).tolist()
    )
    assert max(counts.values()) == 1


@given(
    st.lists(
        st.none() | st.text("aAbé \n\t\x0b\u00a0", max_size=30), min_size=1, max_size=4
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), 5)]
    expected = list(map(shingles_of, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_clusters_match_brute_force(spark):
    df = with_clashing_columns(
        documents(spark, corpus()), "n_shingles", "row_key", "node", "signature"
    )
    assert collect_sorted(
        cluster_near_duplicates(df, count_links=True)
    ) == cluster_all_pairs(corpus())


@pytest.mark.parametrize(
    "threshold, count_links", [(Fraction(4, 5), False), (Fraction(1, 2), True)], ids=str
)
def test_splitting_large_groups_preserves_results(
    spark, like_a_large_corpus, monkeypatch, threshold, count_links
):
    monkeypatch.setattr("shelfrank.llm.jaccard_blocks._SETS_PER_PRODUCT", 7)
    monkeypatch.setattr("shelfrank.llm.shingles._MATRIX_CELLS", 2000)
    monkeypatch.setattr(
        "shelfrank.operators.skew.shuffle_partitions", lambda spark: 200
    )
    params = JaccardParams(threshold=threshold, block_bytes=15_000)
    result_df = cluster_near_duplicates(
        documents(spark, corpus()).repartition(3), params, count_links
    )
    assert collect_sorted(result_df) == [
        row[: len(result_df.columns)] for row in cluster_all_pairs(corpus(), threshold)
    ]


def test_comparison_cost_is_linear_in_near_duplicate_group_size(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)
    links_among = jaccard_blocks._links_among
    monkeypatch.setattr(
        jaccard_blocks,
        "_links_among",
        lambda *args: n_compared.add(len(args[0])) or links_among(*args),
    )
    df = documents(
        spark,
        [(n, replace_random_words(generate_prose(0, 200), n, 1)) for n in range(1000)],
    )
    result_df = cluster_near_duplicates(df, JaccardParams(block_bytes=40_000))
    assert collect_sorted(result_df.groupBy("component_id").count()) == [(0, 1000)]
    assert 1000 < n_compared.value < 6 * 1000


def test_deduplication_keeps_one_full_row_per_cluster(spark, at_either_scale):
    text = generate_prose(0, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
        *[(7, "twice")] * 2,
        (7, "same id"),
        (8, None),
        (9, None),
    ]
    df = with_clashing_columns(documents(spark, rows), "row_key", "row", "leads")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        rows[1],
        (7, "same id"),
        (7, "twice"),
        (8, None),
        (9, None),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
