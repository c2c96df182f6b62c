"""Classify URLs with allow/block rules, falling back to link graph scores. Uses only DataFrame operations.

Hosts whose pages are mostly allowed or mostly blocked by the rules are seeds. Trust propagates forward along links
from allowed seeds, and distrust propagates backward from blocked seeds. Both use personalised PageRank
(Gyöngyi et al., 2004; Krishnan and Raj, 2006).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from shelfrank.llm.columns import (
    ascii_lower,
    attach,
    digest,
    null_to_empty,
    with_struct_fields,
)
from shelfrank.operators.skew import find_hot_keys, lookup_join
from shelfrank.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationParams:
    """Parameters for trust and distrust propagation, all independent of graph size.

    Seeds start with a score of 1. Each iteration scales a host's incoming mass by ``damping`` and splits it evenly
    across its edges. Propagation stops after ``max_steps``, or once no host gains more than ``tolerance``. A host is
    blocked if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    max_steps: int = 20
    tolerance: float = 1e-3
    min_distrust: float = 0.1


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    params: PropagationParams = PropagationParams(),
    listed_hosts: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` to each page.

    ``pages`` must have ``url`` and ``html`` columns. A matching rule (see ``apply_rules``) takes precedence over the
    scores. ``listed_hosts`` optionally supplies extra seeds as ``host`` and ``verdict`` columns. If no rule matches,
    empty hosts, hosts unreachable from any seed and hosts with tied scores are allowed.

    Null HTML has no links, and duplicate links count once. Every row is classified. Existing columns with the output
    names are overwritten and all others are preserved. Empty input produces empty output.
    """
    labeled = apply_rules(pages, rules)
    seeds = _select_seed_hosts(labeled)
    if listed_hosts is not None:
        seeds = seeds.union(
            listed_hosts.select(ascii_lower(col("host")), "verdict")
        ).distinct()
    scored = attach(
        labeled, digest(col("host")), host_scores(host_links(pages), seeds, params)
    )
    scored = scored.withColumns(
        {name: coalesce(name, lit(0.0)) for name in ("trust", "distrust")}
    )
    is_distrusted = (col("distrust") >= params.min_distrust) & (
        col("distrust") > col("trust")
    )
    return scored.withColumn(
        "verdict", coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    )


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if none matches).

    A rule such as ``example.net/en/`` matches URLs on that host or its subdomains with that path prefix. Ties go to
    the rule with the longer host. A URL that is null or lacks ``://`` gets an empty host and path.
    """
    if invalid_rules := [
        rule for rule, verdict in rules.items() if verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(f"the rules {invalid_rules} must say {ALLOW!r} or {BLOCK!r}")
    path = regexp_extract(null_to_empty(col("url")), _URL, 2)
    parsed = with_struct_fields(
        pages, struct(url_host(col("url")).alias("host"), path.alias("path"))
    )

    def build_result(rule: str | None, verdict: str | None) -> Column:
        return struct(
            lit(rule).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("verdict"),
        )

    def match_rule(rule: str) -> Column:
        host, slash, path_prefix = rule.partition("/")
        host_matches = concat(lit("."), col("host")).endswith(
            ascii_lower(lit(f".{host}"))
        )
        return when(
            host_matches & col("path").startswith(slash + path_prefix),
            build_result(rule, rules[rule]),
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    return with_struct_fields(
        parsed, coalesce(*map(match_rule, rules_by_priority), build_result(None, None))
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL, 1))


def host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``host``, ``linked``) host pairs from the pages' anchor tags, excluding self-links."""
    linked = explode(
        array_distinct(
            regexp_extract_all(null_to_empty(col("html")), lit(_LINKED_HOST), 1)
        )
    )
    pairs = pages.select(url_host(col("url")).alias("host"), "html").select(
        "host", linked.alias("linked")
    )
    return (
        pairs.withColumn("linked", ascii_lower(col("linked")))
        .filter("host != '' AND host != linked")
        .distinct()
    )


def host_scores(
    links: DataFrame, seeds: DataFrame, params: PropagationParams
) -> DataFrame:
    """Materialize ``trust`` and ``distrust`` for every host reachable from a seed, keyed by host digest (``node``)."""
    host = digest(col("host"))
    linked = digest(col("linked"))

    def build_edge(verdict: str, src: Column, dst: Column) -> Column:
        return struct(
            lit(verdict).alias("verdict"), src.alias("node"), dst.alias("next")
        )

    edges = links.select(
        inline(array(build_edge(ALLOW, host, linked), build_edge(BLOCK, linked, host)))
    )
    keys = ["verdict", "node"]
    with Workspace(links.sparkSession) as workspace:
        edges = workspace.store(edges)
        hot_keys = find_hot_keys(keys, edges)
        out_degrees = workspace.store(
            edges.groupBy(*keys).agg(count("*").alias("degree"))
        )
        # PageRank sums the mass received after 0, 1, 2, ... steps, so each step propagates only the latest delta.
        deltas = [
            workspace.store(
                seeds.select("verdict", host.alias("node"), lit(1.0).alias("mass"))
            )
        ]
        for _ in range(params.max_steps):
            contribs = (
                deltas[-1]
                .join(out_degrees, keys)
                .withColumn("mass", params.damping * expr("mass / degree"))
            )
            by_dst = lookup_join(edges, contribs, keys, "inner", hot_keys).groupBy(
                "verdict", col("next").alias("node")
            )
            deltas.append(workspace.store(by_dst.agg(F.sum("mass").alias("mass"))))
            if deltas[-1].filter(col("mass") > params.tolerance).isEmpty():
                break

        def sum_mass(verdict: str) -> Column:
            return F.round(
                F.sum(when(col("verdict") == verdict, col("mass")).otherwise(0.0)), 9
            )

        by_host = reduce(DataFrame.union, deltas).groupBy("node")
        return materialize(
            by_host.agg(
                sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust")
            )
        )


def _select_seed_hosts(labeled_pages: DataFrame) -> DataFrame:
    """Return the hosts where more than half of the pages have the same rule-based verdict."""
    majority = [
        when(2 * count_if(col("verdict") == label) > count("*"), label)
        for label in (ALLOW, BLOCK)
    ]
    return (
        labeled_pages.filter("host != ''")
        .groupBy("host")
        .agg(coalesce(*majority).alias("verdict"))
        .dropna()
    )
