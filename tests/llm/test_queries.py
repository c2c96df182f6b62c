"""Tests for the built-in corpus queries and the corpus pipeline, run against a directory of tables."""

import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from shelfrank.catalog import collect_module_queries
from shelfrank.llm import queries
from shelfrank.llm.recipe import read_table
from shelfrank.session import JobPool
from shelfrank.sources.scratch import materialize
from tests.helpers import collect_sorted, table
from tests.llm.brute_force import cluster_all_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    replace_random_words,
    generate_prose,
    with_clashing_columns,
    split_words,
)


@pytest.fixture(scope="module")
def results(spark, small_shop):
    with JobPool(spark) as pool:
        jobs = {
            n: pool.submit(lambda q=q: q(spark, small_shop).toPandas())
            for n, q in collect_module_queries(queries).items()
        }
    return {name: job.result() for name, job in jobs.items()}


@pytest.fixture(scope="module")
def tables(small_shop):
    return {
        n: pd.read_parquet(f"{small_shop}/{n}.parquet")
        for n in ("documents", "labels", "pages", "embeddings")
    }


@pytest.mark.parametrize(
    "name, source, key",
    [
        *(
            (n, "documents", "doc_id")
            for n in ("language_id", "token_records", "source_mixing", "quality_filter")
        ),
        *((n, "pages", "page_id") for n in ("url_filter", "warc_round_trip")),
        ("embedding_dedup", "embeddings", "vec_id"),
    ],
)
def test_returns_one_row_per_input_row(results, tables, name, source, key):
    assert sorted(results[name][key]) == sorted(tables[source][key])


def test_language_id_is_accurate_on_held_out_documents(results, tables):
    joined = results["language_id"].merge(tables["documents"])
    assert joined.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in joined.doc_id
    ]
    assert (joined.lang_pred == joined.lang)[
        joined.held_out
    ].mean() > 0.97 and joined.rejected.mean() < 0.02


def test_quality_predictions_match_labels(results, tables):
    scored = results["quality_filter"].merge(tables["labels"]).query("n_words >= 20")
    assert (scored.kept == (scored.quality == 1)).mean() > 0.95


def test_near_duplicates_match_brute_force(results, tables):
    expected = cluster_all_pairs(
        list(zip(tables["documents"].doc_id, tables["documents"].text))
    )
    assert sorted(results["jaccard_join"].itertuples(index=False, name=None)) == [
        row[:3] for row in expected
    ]


def test_token_counts_match_packed_tokens(results, tables, encode):
    ids = {
        row.doc_id: np.array([*encode(row.text), 2], "<u4")
        for row in tables["documents"].itertuples()
    }
    pieces = results["sequence_packing"]
    assert pieces.ids_crc32.tolist() == [
        zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces.itertuples()
    ]
    assert (
        pieces.length.sum()
        == results["token_counts"].total_tokens[0] + len(ids)
        == sum(map(len, ids.values()))
    )
    assert pieces.sequence_id.nunique() < 1.03 * pieces.length.sum() / 1024


def write_tables(spark, data_dir, rows: list[tuple], trusted_ids: range):
    docs_df = with_clashing_columns(
        documents(spark, rows), "score", "kept", "size", "n_links"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(doc_id, 1, 0) for doc_id in trusted_ids],
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path, encode):
    languages = list(SYLLABLES)
    clean = [
        (
            n,
            generate_prose(n, 30 + 5 * n, languages[n % 3]),
            languages[n % 3],
            f"source {n % 4}",
        )
        for n in range(120)
    ]
    unknown_script = " ".join(
        f"λέξη{chr(945 + n)} κείμενο{chr(945 + n)}" for n in range(24)
    )
    unknown_language = [(200, unknown_script), (201, "1 2 3"), (202,)]
    junk = [
        (300 + n, "### ".join(split_words(generate_prose(f"junk {n}", 200))), "north")
        for n in range(10)
    ]
    duplicates = [
        (400, replace_random_words(clean[90][1], 0, 1)),
        (401, clean[5][1].replace(" ", "  ")),
        clean[7],
    ]
    edge_cases = [(500 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + unknown_language + junk + duplicates + edge_cases,
        range(0, 120, 2),
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    known_language_ids, high_quality_ids, deduped_ids, mixed_ids = (
        [n for (n,) in collect_sorted(df, "doc_id") if n < 500] for df in stage_dfs[1:5]
    )
    assert known_language_ids == sorted(row[0] for row in clean + junk + duplicates)
    assert high_quality_ids == sorted(row[0] for row in clean + duplicates)
    assert deduped_ids == list(range(120)) and stage_dfs[3].count() == 120
    word_counts = [len(split_words(text)) for _, text, *_ in clean]
    assert sum(word_counts[n] for n in mixed_ids) == pytest.approx(
        1.5 * sum(word_counts), rel=0.03
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:5])
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted(packed_df, "doc_id", "piece", "ids_crc32") == collect_sorted(
        stage_dfs[5], "doc_id", "piece", "ids_crc32"
    )
    assert packed_df.groupBy().sum("length").first()[0] == sum(
        len(encode(clean[n][1])) + 1 for n in mixed_ids
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [], range(0))
        ).collect()
        == []
    )
