"""Tests for language identification on held-out texts, unknown languages and edge cases."""

import numpy as np
import pytest

from shelfrank.llm.language import LanguageParams, NgramCounter, fit_language_model
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_clashing_columns,
)

LABELLED = [
    (n, generate_prose(n, 10 + 3 * n, language), language)
    for n in range(90)
    for language in SYLLABLES
]
INVALID_ROWS = [
    (1, None, "north"),
    (2, "42", "digits"),
    (3, "words without a label", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, [*LABELLED, *INVALID_ROWS]))


def collect_predictions(spark, model, texts):
    return collect_sorted(
        model.predict(documents(spark, enumerate(texts))),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert sorted(set(model.languages)) == sorted(SYLLABLES) and len(
        model.languages
    ) > 2 * len(SYLLABLES)
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_classifies_and_accepts_held_out_texts_of_any_length(spark, model):
    cases = [
        (generate_prose(f"new {n}", n, language), language)
        for n in (3, 8, 40, 300, 20_000)
        for language in SYLLABLES
    ]
    predictions = collect_predictions(spark, model, [text for text, _ in cases])
    assert [(language, rejected) for _, language, _, rejected in predictions] == [
        (label, False) for _, label in cases
    ]


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, model):
    texts = [
        "αυτή η πρόταση γράφτηκε μόνο για τη δοκιμή " * 5,
        "这句话只是为了测试而编写的" * 9,
        "qwxz zyxq jjfq wqqy xyzzy phwq " * 9,
    ]
    assert all(
        rejected and label in SYLLABLES
        for _, label, _, rejected in collect_predictions(spark, model, texts)
    )


def test_prediction_uses_full_text(spark, model):
    assert (
        collect_predictions(
            spark,
            model,
            [f"{generate_prose(1, 20, 'south')} {generate_prose(1, 3000, 'east')}"],
        )[0][1]
        == "east"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (_, language, score, rejected) in zip(
        EDGE_CASE_TEXTS, collect_predictions(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 <= score <= 1
        else:
            assert (language, score, rejected) == ("und", 0, True)


def test_other_columns_pass_through_without_affecting_predictions(spark, model):
    text = generate_prose(0, 50, "south")
    df = with_clashing_columns(
        documents(spark, [(1, text, "north"), *[(None, text)] * 2]),
        "Score",
        "lang_pred",
    )
    predictions_df = model.predict(df)
    assert (
        predictions_df.count() == 3
        and predictions_df.select("lang_pred", "score").distinct().count() == 1
    )
    assert (
        predictions_df.first()["with.dot"] == {"own": 1}
        and len(predictions_df.columns) == len(df.columns) + 1
    )


def test_fit_enforces_limits_and_ignores_order_ids_and_duplicates(spark):
    params = LanguageParams(sample_per_language=25)
    duplicated = [
        (None, text, language)
        for _, text, language in [*LABELLED[::-1], *[LABELLED[0]] * 300]
    ]
    first, second = (
        fit_language_model(documents(spark, rows).repartition(3), params)
        for rows in (LABELLED, duplicated)
    )
    assert first.languages == tuple(sorted(SYLLABLES)) and np.array_equal(
        first.centroids, second.centroids
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(documents(spark, LABELLED), LanguageParams(max_languages=2))


def test_chunking_preserves_ngram_counts(monkeypatch):
    counter = NgramCounter(LanguageParams())
    text = generate_prose(0, 300)
    expected = counter.count(text)
    monkeypatch.setattr("shelfrank.llm.language._CHUNK_CHARACTERS", 7)
    assert np.array_equal(expected, counter.count(text))


def test_handles_single_example_and_empty_training_sets(spark):
    single_example_model = fit_language_model(documents(spark, LABELLED[:1]))
    assert [
        (row[1], row[3])
        for row in collect_predictions(
            spark, single_example_model, [generate_prose(9, 4)]
        )
    ] == [("north", False)]
    empty_model = fit_language_model(documents(spark, []))
    assert collect_predictions(spark, empty_model, ["text", None]) == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]
    assert collect_predictions(spark, empty_model, []) == []
