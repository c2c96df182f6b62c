"""Tests that per-source mixing targets respect the weights and caps, and that hash-based sampling meets them."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from shelfrank.llm.mixing import (
    MixParams,
    mix,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.comparison import get_physical_plan
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)

# Sorted by Unicode code point, which differs from UTF-16 order.
SOURCES = ["", "Z", "a", "big", "é", "\uffff", "😀", None]
ROWS = [
    (n, "w " * (1 + n % 9), None, "big" if n % 3 == 0 else SOURCES[n % 8])
    for n in range(2400)
]
WEIGHTS = round_robin_weights([5, 2, 1])


def targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        shares = {
            source: weights[source] * per_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source, share in shares.items()
                if share > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_sampled_source_sizes_approximate_targets(spark, at_either_scale):
    rows = [
        *ROWS,
        *((-1 - n, text, None, "big") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    expected_targets = targets(source_sizes, dict(zip(SOURCES, [5, 2, 1] * 3)))
    plan_rows = plan_mix(documents(spark, rows), WEIGHTS).collect()
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(expected_targets[row.source])
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        sampled_sizes[row.source] += row.size * row.copies
    assert len(plan_rows) == len(rows) and sampled_sizes == pytest.approx(
        expected_targets, rel=0.02
    )


def test_single_document_source_rounds_copies_to_nearest_integer(spark):
    for budget, copies in ((1.3, 1), (1.7, 2)):
        assert (
            plan_mix(documents(spark, ROWS[:1]), WEIGHTS, MixParams(budget))
            .first()
            .copies
            == copies
        )


def test_fractional_sampling_matches_rate_regardless_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'one' AS source", "'word' AS text"
    )
    plans = [
        plan_mix(df, WEIGHTS, MixParams(budget=1.3, attempts=1))
        for df in (docs_df, docs_df.repartition(7))
    ]
    first, second = (collect_sorted(plan_df, "doc_id", "copies") for plan_df in plans)
    assert first == second and sum(
        copies for _, copies in first
    ) / 20_000 == pytest.approx(1.3, abs=0.01)
    assert "Python" not in get_physical_plan(
        plans[0]
    ) and "Arrow" not in get_physical_plan(plans[0])


def test_mix_replicates_full_rows_according_to_plan(spark, at_either_scale):
    df = documents(spark, [*ROWS[:200], *[(None, "a repeated row")] * 2])
    df = with_clashing_columns(df, "size", "rate", "copies", "weight", "source_key")
    mixed_df = mix(df, WEIGHTS)
    expected_counts = Counter()
    for doc_id, copies in collect_sorted(plan_mix(df, WEIGHTS), "doc_id", "copies"):
        expected_counts[doc_id] += copies
    assert (
        mixed_df.dtypes == df.dtypes
        and Counter(row.doc_id for row in mixed_df.collect()) == +expected_counts
    )


def test_handles_named_weights_custom_sizes_and_null_sizes(spark):
    df = documents(
        spark,
        [
            (n, None, None, source)
            for n, source in enumerate(["a", "b", "unnamed", "hollow"])
        ],
    )
    size_expr = when(col("source") != "hollow", 10)
    plan_df = plan_mix(
        df,
        named_weights({"a": 2, "b": 1, "hollow": 9}),
        MixParams(budget=3, max_repeats=5),
        size_expr,
    )
    expected = [("a", 50, 5), ("b", 40, 4), ("hollow", 0, 0), ("unnamed", 0, 0)]
    assert collect_sorted(plan_df, "source", "target", "copies") == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_yields_no_copies(spark, rows):
    assert collect_sorted(
        plan_mix(documents(spark, rows), WEIGHTS), "target", "copies"
    ) == [(0, 0)] * len(rows)
