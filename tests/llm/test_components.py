"""Tests for connected components on long paths, stars and random graphs."""

import numpy as np

from shelfrank.llm.components import LinkSummary, connected_components
from shelfrank.sources.scratch import Workspace
from tests.helpers import collect_sorted, table
from tests.llm.brute_force import find_connected_components


def graph() -> tuple[np.ndarray, list[tuple]]:
    rng = np.random.default_rng(0)
    chain = rng.permutation(60)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(60, 90)),
        *((199, n) for n in range(100, 199)),
    ]
    adjacency = np.zeros((300, 300), bool)
    adjacency[tuple(np.array([*edges, *rng.integers(200, 300, (60, 2))]).T)] = True
    adjacency |= adjacency.T
    return np.argwhere(np.triu(adjacency, 1)), find_connected_components(
        list(range(300)), adjacency
    )


def test_maps_nodes_to_min_id_in_component(spark, like_a_large_corpus):
    edges, expected = graph()
    edges_df = table(
        spark,
        "node bigint, other bigint",
        [*edges.tolist(), *edges[:9, ::-1].tolist(), (95, 95)],
    )
    with Workspace(spark) as workspace:
        assert collect_sorted(connected_components(edges_df, workspace)) == [
            (n, r) for n, (_, r) in enumerate(expected) if n != r
        ]


def test_link_summary_aggregates_edges_to_one_row_per_node():
    edges, expected = graph()
    summary = LinkSummary(np.arange(300), np.full(300, 2))
    for batch in np.array_split(edges, 3):
        summary.add(*batch.T)
    actual = [tuple(row.values()) for row in summary.table().to_pylist()]
    assert actual == [
        (node, root, 2 * degree)
        for node, (degree, root) in enumerate(expected)
        if degree
    ]
