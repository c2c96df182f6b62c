"""Tests that text statistics match a Python reference and the likelihood ratio separates synthetic junk from prose."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list

from shelfrank.llm.quality import QualityParams, fit_quality_model, ngram_buckets
from tests.comparison import get_physical_plan
from tests.helpers import collect_sorted, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_clashing_columns,
    split_words,
)

CLEAN_TEXTS = [
    generate_prose(n, 20 + 4 * n, language) for n in range(50) for language in SYLLABLES
]
JUNK_TEXTS = [
    sep.join(split_words(generate_prose(f"junk {n}", 120)))
    for n in range(6)
    for sep in ("### ", " | ", "!! ")
]
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 20 or 100 * len(repeated) > 30 * len(words)


def ids(spark, doc_ids):
    return table(spark, "doc_id bigint", zip(doc_ids))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, enumerate(CLEAN_TEXTS + JUNK_TEXTS))


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_quality_model(
        corpus, ids(spark, [None, 0, 9999, *range(0, len(CLEAN_TEXTS), 2)])
    )


def test_text_statistics_match_reference(spark, model):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(
                rng.choices(["a ", "B ", "a\n", "<\n", " \n"], [9, 9, 2, 1, 1], k=n)
            )
            for n in range(0, 200, 3)
        ),
        *(" ".join(unique_words[:n]) for n in (19, 20)),
        *(" ".join(unique_words[:n] + unique_words[:9]) for n in (50, 51)),
        *("x " * n for n in (7, 8, 9)),
        "line\r\nline\nline \nline\n\n\n",
        f"{generate_prose(0, 60_000)} {generate_prose(0, 100)}",
    ]
    scored_df = model.judge(documents(spark, enumerate(texts)))
    assert collect_sorted(scored_df, "doc_id", *COUNT_COLUMNS, "base_failed") == [
        (n, *compute_expected_stats(t)) for n, t in enumerate(texts)
    ]
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_keeps_labeled_and_unlabeled_prose_and_drops_junk(corpus, model):
    scored_df = model.judge(corpus)
    assert collect_sorted(scored_df.filter("kept"), "doc_id") == list(
        zip(range(len(CLEAN_TEXTS)))
    )
    assert scored_df.filter("base_failed").isEmpty()


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(corpus, model):
    by_document = ngram_buckets(corpus, model.params.buckets).groupBy("doc_id")
    buckets = dict(by_document.agg(collect_list("bucket")).collect())
    assert len(buckets[0]) == 2 * len(re.findall(r"\w+|[^\w\s]+", CLEAN_TEXTS[0]))
    raw_counts = Counter(
        bucket for doc_buckets in buckets.values() for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket for n in range(0, len(CLEAN_TEXTS), 2) for bucket in buckets[n]
    )
    target_fraction = target_counts.total() / raw_counts.total()
    for doc_id, score in collect_sorted(model.judge(corpus), "doc_id", "log_ratio"):
        log_ratios = [
            math.log(
                (target_counts[b] + 2) / ((raw_counts[b] - 1) * target_fraction + 2)
            )
            for b in buckets[doc_id]
        ]
        assert score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-3)


def test_rejects_long_text_with_trailing_junk(spark, model):
    assert collect_sorted(
        model.judge(
            documents(
                spark, [(0, " ".join([generate_prose(0, 500), *JUNK_TEXTS[::3]]))]
            )
        ),
        "kept",
    ) == [(False,)]


def test_scoring_plan_has_no_python_udfs_shuffles_or_redundant_regexes(corpus, model):
    plan = get_physical_plan(model.judge(corpus).filter("kept"))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert (plan.count("regexp_extract_all"), plan.count("regexp_replace")) == (2, 1)


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, [(None, CLEAN_TEXTS[9])] * 2),
        "kept",
        "N_Words",
        "trusted",
        "bucket",
    )
    assert (
        collect_sorted(model.judge(docs_df), "n_words", "kept")
        == [(len(split_words(CLEAN_TEXTS[9])), True)] * 2
    )
    assert (
        collect_sorted(
            fit_quality_model(docs_df, ids(spark, [1])).judge(docs_df),
            "log_ratio",
            "kept",
        )
        == [(0, True)] * 2
    )


def test_keeps_heavily_duplicated_clean_text(spark):
    texts = [*CLEAN_TEXTS, *[generate_prose("copied", 200)] * 90]
    skewed_df = documents(spark, enumerate(texts + JUNK_TEXTS))
    fitted_model = fit_quality_model(
        skewed_df, ids(spark, range(0, len(CLEAN_TEXTS), 2))
    )
    assert collect_sorted(
        fitted_model.judge(skewed_df).filter("kept"), "doc_id"
    ) == list(zip(range(len(texts))))


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "joined"])
def test_duplicates_are_counted_once_regardless_of_corpus_size(
    spark, corpus, model, broadcast_rows, monkeypatch
):
    monkeypatch.setattr("shelfrank.llm.columns.MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = corpus.select("doc_id", "text")
    blank_df = spark.range(10_000, 260_000).selectExpr("id", "''")
    fitted_model = fit_quality_model(
        docs_df.union(docs_df).union(blank_df),
        ids(spark, range(0, len(CLEAN_TEXTS), 2)),
    )
    assert fitted_model.threshold == pytest.approx(model.threshold)
    assert fitted_model.weights == model.weights


def test_rejects_consecutive_word_repetition_regardless_of_vocabulary(spark):
    def generate_repetitive_text(seed: str) -> str:
        return " ".join(
            word
            for word in dict.fromkeys(re.findall(r"\w+", generate_prose(seed, 30)))
            for _ in range(6)
        )

    train_df = documents(
        spark,
        enumerate(
            [*CLEAN_TEXTS, *(generate_repetitive_text(f"seen {n}") for n in range(12))]
        ),
    )
    fitted_model = fit_quality_model(
        train_df, ids(spark, range(0, len(CLEAN_TEXTS), 2))
    )
    unseen_df = documents(
        spark,
        enumerate(
            [
                generate_repetitive_text("unseen"),
                f"ka ka {generate_prose('unseen', 40)}",
            ]
        ),
    )
    assert collect_sorted(
        fitted_model.judge(unseen_df), "doc_id", "base_failed", "kept"
    ) == [(0, False, False), (1, False, True)]


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_df = documents(spark, enumerate(CLEAN_TEXTS))
    fitted_model = fit_quality_model(clean_df, clean_df, QualityParams(max_trusted=30))
    assert fitted_model.judge(clean_df).filter("NOT kept").isEmpty()


def test_handles_empty_input(spark):
    assert (
        fit_quality_model(documents(spark, []), ids(spark, []))
        .judge(documents(spark, []))
        .collect()
        == []
    )
