"""Connected components. Each task reduces its edges to a star forest, and the forests are then merged in Spark."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from shelfrank.operators.skew import find_hot_keys, lookup_join
from shelfrank.sources.scratch import Workspace


class LinkSummary:
    """Task-local union-find that reduces any number of edges to one row per linked node."""

    SCHEMA = "node long, root long, n_links long"

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        """``nodes`` must be sorted ascending. ``copies`` is the number of identical items each node represents."""
        self._nodes, self._copies = nodes, copies
        self._roots = np.arange(len(nodes))
        self._n_links = np.zeros(len(nodes), np.int64)

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add edges between the nodes at indices ``src[i]`` and ``dst[i]``. Each edge must be added only once."""
        np.add.at(self._n_links, src, self._copies[dst])
        np.add.at(self._n_links, dst, self._copies[src])
        while (roots_differ := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[roots_differ]]
            dst = self._roots[dst[roots_differ]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def table(self) -> pa.Table:
        """Return each linked ``node``, the smallest node in its local component, and its number of linked items."""
        has_links = self._n_links > 0
        roots = self._nodes[self._roots[has_links]]
        return pa.table(
            {
                "node": self._nodes[has_links],
                "root": roots,
                "n_links": self._n_links[has_links],
            }
        )


def duplicate_groups(
    nodes: DataFrame, summaries: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``nodes`` with an exact duplicate or an edge, adding ``n_links``, ``component_id`` and ``leads``.

    ``nodes`` is a materialized table with a unique ``node``, its number of ``copies`` and their smallest id,
    ``first_id``. ``summaries`` is the materialized ``LinkSummary`` output. ``component_id`` is the smallest id in the
    node's component, and ``leads`` marks exactly one representative per component, a node with that id.
    """
    degrees = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(
        summaries.selectExpr("node", "root AS other"), workspace
    )
    joined = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    updated_cols = {
        "n_links": expr("copies - 1 + coalesce(n_links, 0)"),
        "root": coalesce("root", "node"),
    }
    duplicates = workspace.store(joined.withColumns(updated_cols).filter("n_links > 0"))
    leaders = duplicates.groupBy("root").agg(
        expr("min(struct(first_id IS NULL, first_id, node)) AS leader")
    )
    result = lookup_join(duplicates, leaders, ["root"], "inner")
    return result.selectExpr(
        *nodes.columns,
        "n_links",
        "leader.first_id AS component_id",
        "leader.node = node AS leads",
    )


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges (``node``, ``other``).

    Roots have no output row. Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars
    remain, in roughly logarithmically many iterations. Neither step collects adjacency lists or adds edges.
    """
    edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    ).filter("node != root")
    edges = workspace.store(edges.distinct())
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(
            ["via"], edges.selectExpr("explode(array(node, root)) AS via")
        )
        min_roots = workspace.store(
            edges.groupBy(col("node").alias("via")).agg(F.min("root").alias("lowest"))
        )
        large = lookup_join(
            edges.selectExpr("root AS via", "node"),
            min_roots,
            ["via"],
            "left",
            hot_keys,
        )
        large = large.selectExpr(
            "node AS via", "coalesce(lowest, via) AS root"
        ).distinct()
        small = lookup_join(
            large,
            large.groupBy("via").agg(F.min("root").alias("lowest")),
            ["via"],
            "inner",
            hot_keys,
        )
        merged = workspace.store(
            small.selectExpr(
                "IF(root = lowest, via, root) AS node", "lowest AS root"
            ).distinct()
        )
        workspace.release(edges, min_roots)
        edges = merged
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    by_node = endpoints.groupBy("node").agg(
        expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return by_node.filter("unsettled").count() == 0
