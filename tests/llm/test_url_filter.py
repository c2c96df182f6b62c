"""Tests for URL rule matching, link extraction and trust propagation. All hosts are fictional."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfrank.llm.columns import digest
from shelfrank.llm.recipe import URL_RULES
from shelfrank.llm.url_filter import (
    PropagationParams,
    apply_rules,
    host_links,
    host_scores,
    classify_urls,
)
from tests.comparison import get_physical_plan
from tests.helpers import collect_sorted, table
from tests.llm.corpus import with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_page(url: str | None, *linked_hosts: str) -> tuple:
    return (
        None,
        url,
        "".join(f'<a href="https://{host}/">link</a>' for host in linked_hosts),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.net/x", "a.net", "/x", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, None),
        ("http://a.net?q=/en/", "a.net", "", None, None),
        ("http://internet/x", "internet", "/x", None, None),
        (
            "HTTPS://WWW.Example.NET/en/1?a#b",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "http://example.com/de/#/x",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, None),
        ("http://Me@É.org:80/fr/", "me@É.org:80", "/fr/", None, None),
        (
            "x\n://a\n.org/fr/\n://b.net/",
            "a\n.org",
            "/fr/\n://b.net/",
            "org/fr/",
            "allow",
        ),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = table(
        spark, PAGE_SCHEMA, [(n, url) for n, (url, *_) in enumerate(cases)]
    )
    actual = collect_sorted(
        apply_rules(pages_df, URL_RULES),
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == cases


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<A class=x HREF='HTTP://B.org/p'> <a href=//c.org> <a\nhref = "https://b.org?x"> <a href="/d.org">
              <a href="http://a.org/self"> <img src="http://e.org/"> <a data-href="http://f.org/">
              <a href="mailto:g">"""
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (1, "http://a.org/", html + "<a " * 50_000),
            (2, None, html),
            (3, "http://z.org/"),
        ],
    )
    assert collect_sorted(host_links(pages_df)) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_host_scores_match_personalized_pagerank(spark, like_a_large_corpus):
    adjacency = np.random.default_rng(0).random((25, 25)) < 0.1
    adjacency[0, 1:], adjacency[2:, 1], adjacency[24] = True, True, False
    np.fill_diagonal(adjacency, False)
    links_df = table(
        spark,
        "host string, linked string",
        [(str(src), str(dst)) for src, dst in np.argwhere(adjacency)],
    )
    seeds_df = table(
        spark,
        "host string, verdict string",
        [("0", "allow"), ("5", "allow"), ("1", "block")],
    )
    scores_df = host_scores(
        links_df, seeds_df, PropagationParams(damping=0.3, tolerance=1e-4)
    )

    def solve_pagerank(matrix: np.ndarray, seed_nodes: list[int]) -> np.ndarray:
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(25) - 0.3 * transition_matrix.T, np.isin(range(25), seed_nodes)
        )

    hosts_df = spark.range(25).withColumn("node", digest(col("id").cast("string")))
    _, trust, distrust = zip(
        *collect_sorted(
            hosts_df.join(scores_df, "node", "left").fillna(0),
            "id",
            "trust",
            "distrust",
        )
    )
    assert trust == pytest.approx(solve_pagerank(adjacency, [0, 5]), abs=2e-4)
    assert distrust == pytest.approx(solve_pagerank(adjacency.T, [1]), abs=2e-4)


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    verdicts = {
        make_page("http://spam.net/", "victim.com"): "block",
        make_page("http://feeder.com/", "spam.net"): "block",
        make_page("http://feeder.com/another"): "block",
        make_page("http://indirect.com/", "feeder.com"): "block",
        make_page("http://good.org/fr/", "vouched.com"): "allow",
        make_page("http://vouched.com/", "spam.net"): "allow",
        make_page("http://ruled.example.net/en/", "spam.net"): "allow",
        make_page("http://victim.com/"): "allow",
        make_page("http://listed.com/"): "block",
        make_page(None, "spam.net"): "allow",
    }
    pages_df = with_clashing_columns(
        table(spark, PAGE_SCHEMA, [*verdicts] * 2),
        "host",
        "verdict",
        "trust",
        "node",
        "linked",
    )
    blocklist_df = table(
        spark, "host string, verdict string", [("Listed.com", "block")]
    )
    classified_df = classify_urls(pages_df, URL_RULES, listed_hosts=blocklist_df)
    assert classified_df.count() == 2 * len(verdicts)
    assert dict(collect_sorted(classified_df, "url", "verdict")) == {
        url: verdict for (_, url, _), verdict in verdicts.items()
    }
    assert "Python" not in get_physical_plan(classified_df)


def test_blocked_path_does_not_block_entire_host(spark):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [make_page(f"http://example.com/{segment}/") for segment in ("de", "en", "fr")],
    )
    assert collect_sorted(
        classify_urls(pages_df, URL_RULES).filter("verdict = 'block'"), "path"
    ) == [("/de/",)]


def test_handles_empty_pages_and_rules(spark):
    assert classify_urls(table(spark, PAGE_SCHEMA, []), {}).collect() == []
