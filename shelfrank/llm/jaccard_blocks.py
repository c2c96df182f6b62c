"""Block-wise candidate verification for the Jaccard join, without materializing pairs as rows.

Candidates that share signatures tend to share their minimum anchor, so they are grouped by anchor. Groups too large
for one task are split into blocks. A task compares a block with itself, or with the members of another block that
share a signature with its group. Each text is thus shuffled once per block pair, not per signature or candidate pair.

Counting all edges requires every block pair in a group. Finding only the components is much cheaper: comparing each
block with itself and the first blocks connects most of a large group, so only the unconnected rest needs a second pass.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from shelfrank.llm.columns import attach
from shelfrank.llm.components import LinkSummary, connected_components
from shelfrank.llm.shingles import intersection_sizes, shingle_sets
from shelfrank.operators.skew import HotKeys, lookup_join
from shelfrank.session import shuffle_partitions
from shelfrank.sources.scratch import Workspace

# Estimated size in bytes, used to size blocks. The per-row overhead also bounds a block's row count.
_WEIGHT = "sum(n_bytes + 512L)"
_MIN_BLOCK_BYTES = 128 << 10
_SETS_PER_PRODUCT = 1024

# Expressions that select which blocks of a partner group a candidate is compared with.
_ALL_BLOCKS = "sequence(0, partner_blocks - 1)"
_FIRST_AND_OWN = (
    f"IF(slot = 0, {_ALL_BLOCKS}, IF(partner = anchor, array(0, slot), array(0)))"
)
_UNLESS_CONNECTED = f"IF(connected AND partner = anchor, array(), {_ALL_BLOCKS})"


@dataclass(frozen=True)
class JaccardParams:
    """Join settings. Only ``shingle_words`` and ``threshold`` affect results; the rest cap task and broadcast size."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(80, 100)
    block_bytes: int = 4 << 20
    max_common_shingles: int = 1 << 20

    def __post_init__(self):
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be a Fraction above 0 and at most 1")


class Verifier:
    """Verifies materialized ``candidates`` (node, set_hash, copies, n_bytes, anchor), producing ``LinkSummary`` rows.

    ``texts`` has each candidate's ``node`` and ``text``; ``shared_signatures`` has (``signature``, ``set_hash``) rows.
    """

    def __init__(
        self,
        candidates: DataFrame,
        texts: DataFrame,
        shared_signatures: DataFrame,
        hot: HotKeys,
        params: JaccardParams,
        workspace: Workspace,
    ):
        self._candidates = candidates
        self._texts = texts
        self._shared = shared_signatures
        self._hot = hot
        self._params, self._work = params, workspace
        # A block should be no larger than an average shuffle partition.
        avg_partition_bytes = (
            candidates.selectExpr(_WEIGHT).first()[0] or 0
        ) // shuffle_partitions(texts.sparkSession)
        block_bytes = min(
            max(avg_partition_bytes, _MIN_BLOCK_BYTES), params.block_bytes
        )
        self._n_blocks = expr(f"ceil({_WEIGHT} / {block_bytes}) AS n_blocks")

    def every_link(self) -> DataFrame:
        """Find every edge exactly once. The cost is quadratic in the size of the largest anchor group."""
        return self._compare(
            self._in_blocks(self._candidates), self._texts, _ALL_BLOCKS
        )

    def spanning_links(self) -> DataFrame:
        """Find enough edges to give the same components as ``every_link``. Counts only show that a node has edges."""
        assignments = self._in_blocks(self._candidates)
        remaining = assignments.filter("slot > 0").select(self._candidates.columns)
        if remaining.isEmpty():
            return self._compare(assignments, self._texts, _ALL_BLOCKS)
        texts = self._work.store(self._texts)
        first_pass = self._compare(assignments, texts, _FIRST_AND_OWN)
        regrouped = self._regrouped(
            remaining,
            connected_components(
                first_pass.selectExpr("node", "root AS other"), self._work
            ),
        )
        return first_pass.union(
            self._compare(self._in_blocks(regrouped), texts, _UNLESS_CONNECTED)
        )

    def _regrouped(self, candidates: DataFrame, roots: DataFrame) -> DataFrame:
        """Move each component larger than one block into its own anchor group, flagged as ``connected``."""
        component = xxhash64(coalesce("root", "node"))
        clustered = self._work.store(
            candidates.join(roots, "node", "left").withColumn("component", component)
        )
        sized = attach(
            clustered, col("component"), self._crowded(clustered, "component")
        )
        anchor = "IF(n_blocks IS NULL, anchor, component) AS anchor"
        return sized.selectExpr(
            "node",
            "set_hash",
            "copies",
            "n_bytes",
            anchor,
            "n_blocks IS NOT NULL AS connected",
        )

    def _crowded(self, candidates: DataFrame, key: str) -> DataFrame:
        return self._work.store(
            candidates.groupBy(key).agg(self._n_blocks).filter("n_blocks > 1")
        )

    def _in_blocks(self, candidates: DataFrame) -> DataFrame:
        """Add the anchor group's block count, ``n_blocks``, and the candidate's block index, ``slot``."""
        sized = attach(
            candidates, col("anchor"), self._crowded(candidates, "anchor")
        ).fillna(1, ["n_blocks"])
        return self._work.store(sized.withColumn("slot", pmod("set_hash", "n_blocks")))

    def _partners(self, assignments: DataFrame) -> DataFrame:
        """Return, for each ``set_hash``, every ``partner`` group that shares a signature with it, including its own."""
        anchor_groups = assignments.selectExpr(
            "set_hash", "anchor AS partner", "n_blocks AS partner_blocks"
        )
        postings = attach(
            self._shared.select("signature", "set_hash"),
            col("set_hash"),
            anchor_groups,
            "inner",
        )
        group_index = postings.drop("set_hash").distinct()
        partners = lookup_join(
            postings.select("signature", "set_hash"),
            group_index,
            ["signature"],
            "inner",
            self._hot,
        )
        return partners.drop("signature").distinct()

    def _compare(
        self, assignments: DataFrame, texts: DataFrame, partner_slots_expr: str
    ) -> DataFrame:
        params = self._params

        def verify_block_pair(
            block_pair: tuple[pa.Scalar, ...], members: pa.Table
        ) -> pa.Table:
            return _links_among(
                members.sort_by("node"), block_pair[0] == block_pair[1], params
            )

        comparisons = (
            assignments.join(self._partners(assignments), "set_hash")
            .withColumn("slot_met", explode(expr(partner_slots_expr)))
            .selectExpr(
                "node",
                "copies",
                "xxhash64(anchor, slot) AS block",
                "xxhash64(partner, slot_met) AS met",
            )
        )
        pair_cols = {"one": least("block", "met"), "other": greatest("block", "met")}
        by_pair = (
            texts.join(comparisons, "node").withColumns(pair_cols).groupBy(*pair_cols)
        )
        return self._work.store(
            by_pair.applyInArrow(verify_block_pair, LinkSummary.SCHEMA)
        )


def _links_among(
    members: pa.Table, within_block: bool, params: JaccardParams
) -> pa.Table:
    """Compare all pairs within one block if ``within_block``, otherwise all pairs across two blocks."""
    sets = shingle_sets(members["text"].combine_chunks(), params.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    summary = LinkSummary(members["node"].to_numpy(), members["copies"].to_numpy())

    def chunk_indices(mask: np.ndarray) -> list[np.ndarray]:
        indices = np.flatnonzero(mask)
        return [
            indices[start : start + _SETS_PER_PRODUCT]
            for start in range(0, len(indices), _SETS_PER_PRODUCT)
        ]

    blocks = members["block"].to_numpy()
    chunks = chunk_indices(blocks == blocks[0])
    other_chunks = chunk_indices(blocks != blocks[0])
    for left, right in (
        [*zip(chunks, chunks), *combinations(chunks, 2)]
        if within_block
        else product(chunks, other_chunks)
    ):
        overlap = intersection_sizes(
            [sets[i] for i in left], None if left is right else [sets[i] for i in right]
        )
        union = sizes[left, None] + sizes[right] - overlap
        left_idx, right_idx = np.nonzero(
            overlap * params.threshold.denominator >= union * params.threshold.numerator
        )
        summary.add(left[left_idx], right[right_idx])
    return summary.table()
