"""Tests that length histogram statistics match those computed directly from all document lengths."""

import math

import pytest

from shelfrank.llm.token_counts import BAND_WIDTH, LengthHistogram, encoded_lengths
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:5],
    *(generate_prose(n, n * n) for n in range(12)),
    generate_prose(0, 9000),
    generate_prose(1, 30_000),
]


@pytest.fixture(scope="module")
def lengths(encode):
    return sorted(len(encode(text)) for text in TEXTS)


@pytest.fixture(scope="module")
def histogram(spark, tokenizer_path):
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in TEXTS]), "n_tokens", "band"
    )
    return LengthHistogram(encoded_lengths(docs_df, tokenizer_path))


def test_suffix_sums_accumulate_across_bands(histogram, lengths):
    assert lengths[-1] > 2 * BAND_WIDTH
    columns = (
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "quantile",
        "truncated_tokens",
    )
    assert collect_sorted(histogram.table(), *columns) == [
        (
            length,
            lengths.count(length),
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(n <= length for n in lengths) / len(lengths),
            sum(min(n, length) for n in lengths),
        )
        for length in sorted(set(lengths))
    ]
    assert (histogram.total_docs, histogram.total_tokens) == (
        len(lengths),
        sum(lengths),
    )


def test_quantiles(histogram, lengths):
    probabilities = [0, 0.1, 0.5, 0.99, 1]
    assert histogram.quantiles(probabilities) == {
        p: lengths[max(math.ceil(p * len(lengths)) - 1, 0)] for p in probabilities
    }


def test_truncated_totals_support_limits_absent_from_histogram(histogram, lengths):
    limits = [0, 1, 77, 1024, lengths[-2], lengths[-1] - 1, 10**9]
    assert histogram.truncated_totals(limits) == {
        limit: sum(min(n, limit) for n in lengths) for limit in limits
    }


def test_handles_empty_input(spark, tokenizer_path):
    empty = LengthHistogram(encoded_lengths(documents(spark, []), tokenizer_path))
    assert (
        collect_sorted(empty.table()),
        empty.quantiles([0.5]),
        empty.truncated_totals([8]),
    ) == ([], {0.5: None}, {8: 0})
