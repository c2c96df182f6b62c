"""Approximate vector search with an inverted file (IVF) index (Sivic and Zisserman, 2003).

Items are clustered by direction into about sqrt(n) cells, and each query is scored only against its nearest cells.
The number of cells to probe depends on the data, so it is calibrated on queries with known exact results.
All returned scores are exact; only candidate selection is approximate.

The whole search uses a single index. Broadcasting the items and shuffling the queries to their cells are
alternative execution strategies that return the same matches.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructType

from shelfrank.functions.arrays import (
    flatten,
    split_batches,
    positions_within_groups,
    runs,
    to_lists,
    to_matrix,
    normalize_rows,
)
from shelfrank.functions.scoring import CosineScorer, ItemScorer, Matches, top_k_per_row
from shelfrank.operators.ranking import top_n_per_group
from shelfrank.operators.vector_search import VectorSearch
from shelfrank.sources.scratch import Workspace, materialize

_SCORES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class IndexParams:
    """Parameters for training and calibrating the IVF index.

    Centroids are fitted on a hash-based sample of ``sample_per_cell`` items per cell, which stays distributed.
    All items are indexed. Recall is measured against exact search on ``calibration_queries`` queries sampled by hash.
    """

    sample_per_cell: int = 64
    lloyd_steps: int = 5
    calibration_queries: int = 1000


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index: the broadcast centroids, the item count per cell, and the number of cells to probe per query."""

    centers: Broadcast
    sizes: np.ndarray
    probes: int = 1

    @property
    def chunk_rows(self) -> int:
        """The number of vectors to score against all centroids in one chunk."""
        return 16 + _SCORES_PER_CHUNK // len(self.sizes)

    def by_closeness(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return all cell IDs for each row, sorted from nearest to farthest."""
        return np.argsort(
            -to_matrix(rows["factors"]) @ self.centers.value.T, axis=1, kind="stable"
        )

    def probed(self, queries: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query row indices and the cell IDs they probe.

        A query probes additional cells as needed to guarantee ``k`` candidates after exclusions.
        """
        ranked_cells = self.by_closeness(queries)
        preceding_item_counts = (
            np.cumsum(self.sizes[ranked_cells], axis=1) - self.sizes[ranked_cells]
        )
        probe_mask = (
            preceding_item_counts < k + flatten(queries["excluded"])[1][:, None]
        )
        probe_mask[:, : self.probes] = True
        return np.nonzero(probe_mask)[0], ranked_cells[probe_mask]


class _ProbingScorer:
    """Scorer wrapper that searches only the cells each query probes. Items must have a ``cell`` column."""

    def __init__(self, exact_scorer: ItemScorer, cells: IvfIndex):
        self._exact, self._cells = exact_scorer, cells
        self.items = exact_scorer.items
        self._home = np.asarray(exact_scorer.items["cell"])
        self.chunk_rows = min(
            cells.chunk_rows, 16 + 16 * _SCORES_PER_CHUNK // cells.sizes.max()
        )

    def best_items(self, queries: pa.RecordBatch, k: int) -> Matches:
        vectors, (excluded_rows, excluded_items) = self._exact.vectors_of(
            queries
        ), self._exact.excluded(queries)
        query_rows, cell_ids = self._cells.probed(queries, k)
        cell_order = np.argsort(cell_ids, kind="stable")
        candidates = []
        for run in runs(cell_ids[cell_order]):
            cell_id = cell_ids[cell_order[run.start]]
            rows = query_rows[cell_order[run]]
            cell_items = np.flatnonzero(self._home == cell_id)
            scores = vectors[rows] @ self._exact.vectors[cell_items].T
            exclusions = np.flatnonzero(self._home[excluded_items] == cell_id)
            exclusions = exclusions[np.isin(excluded_rows[exclusions], rows)]
            scores[
                rows.searchsorted(excluded_rows[exclusions]),
                cell_items.searchsorted(excluded_items[exclusions]),
            ] = -np.inf
            top_rows, top_columns, top_scores = top_k_per_row(scores, k)
            candidates.append((rows[top_rows], cell_items[top_columns], top_scores))
        rows, items, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((items, -scores, rows))
        top_indices = order[positions_within_groups(rows[order]) < k]
        return rows[top_indices], items[top_indices], scores[top_indices]


def approximate_top_k(
    search: VectorSearch,
    queries: DataFrame,
    items: DataFrame,
    recall: float = 0.97,
    params: IndexParams = IndexParams(),
) -> DataFrame:
    """Approximate ``search.best_items`` using an IVF index calibrated to the target ``recall``."""
    num_items = items.count()
    if num_items <= search.count:
        return search.best_items(queries, items)
    items, cells = _build_index(
        items, _fit_centers(items, search.item_key, num_items, params)
    )
    cells = replace(
        cells,
        probes=_calibrate_probe_count(search, queries, items, cells, recall, params),
    )
    if num_items <= search.max_broadcast_items:
        ivf_search = replace(
            search,
            scorer=lambda candidates, key: _ProbingScorer(
                search.scorer(candidates, key), cells
            ),
        )
        return ivf_search.best_items(queries, items).drop("cell")

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, cells.chunk_rows):
            query_rows, cell_ids = cells.probed(chunk, search.count)
            yield chunk.append_column(
                "cell", to_lists(cell_ids, np.bincount(query_rows))
            )

    routed = materialize(
        queries.mapInArrow(
            route_queries,
            StructType([*queries.schema]).add("cell", ArrayType(LongType())),
        )
    )
    cell_matches = replace(search, within="cell").best_items_per_tile(
        routed.withColumn("cell", explode("cell")), items
    )
    order_by = f"score DESC, {search.item_key}"
    return top_n_per_group(
        cell_matches.drop("cell"),
        [search.query_key],
        order_by,
        search.count,
        search.rank,
    )


def approximate_neighbors(
    search: VectorSearch, points: DataFrame, recall: float = 0.92
) -> DataFrame:
    """Find each point's approximate nearest neighbors by cosine similarity, excluding the point itself.

    ``points`` can be any size and must contain ``search.query_key`` and non-zero ``factors``.
    """
    key = search.query_key
    points = points.select(search.query_key, "factors")
    # Ties go to the smaller key, so only the first k + 1 copies of a duplicate vector can be returned as neighbors.
    candidates = top_n_per_group(
        points, ["hash(factors)", "factors"], key, search.count + 1, "_copy"
    )
    candidates = materialize(
        candidates.select(col(key).alias(search.item_key), "factors")
    )
    queries = points.withColumn("excluded", array(key))
    return approximate_top_k(
        replace(search, scorer=CosineScorer), queries, candidates, recall
    )


def _fit_centers(
    items: DataFrame, key: str, num_items: int, params: IndexParams
) -> np.ndarray:
    """Fit centroids with distributed spherical k-means. Only the sqrt(n) centroids are collected or broadcast."""
    spark = items.sparkSession
    num_cells = math.isqrt(num_items)
    hashed_items = items.select(
        (pmod(xxhash64(key), lit(num_items))).alias("draw"), key, "factors"
    )
    with Workspace(spark) as workspace:
        sample = workspace.store(
            hashed_items.filter(col("draw") < num_cells * params.sample_per_cell).hint(
                "rebalance"
            )
        )
        centroids = normalize_rows(
            to_matrix(sample.orderBy("draw", key).limit(num_cells).toArrow()["factors"])
        )
        for _ in range(params.lloyd_steps):
            centroids = _lloyd_step(sample.select("factors"), centroids)
    return centroids


def _lloyd_step(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(broadcast_centroids.value)
        for chunk in split_batches(batches, 16 + _SCORES_PER_CHUNK // len(sums)):
            unit_vectors = normalize_rows(to_matrix(chunk["factors"]))
            np.add.at(
                sums,
                (unit_vectors @ broadcast_centroids.value.T).argmax(axis=1),
                unit_vectors,
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    sums = (
        sample.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    broadcast_centroids.destroy()
    return normalize_rows(
        np.bincount(sums[0], sums[1], centroids.size).reshape(centroids.shape)
    )


def _build_index(items: DataFrame, centroids: np.ndarray) -> tuple[DataFrame, IvfIndex]:
    """Assign each item to its nearest ``cell`` and return the materialized items with the index."""
    cells = IvfIndex(
        items.sparkSession.sparkContext.broadcast(centroids), np.zeros(len(centroids))
    )

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, cells.chunk_rows):
            yield chunk.append_column(
                "cell",
                pa.array(
                    (to_matrix(chunk["factors"]) @ cells.centers.value.T).argmax(1)
                ),
            )

    indexed_items = materialize(
        items.mapInArrow(
            assign_cells, StructType([*items.schema]).add("cell", LongType())
        )
    )
    counts = indexed_items.groupBy("cell").count().toArrow()
    return indexed_items, replace(
        cells,
        sizes=np.bincount(counts["cell"], counts["count"], len(centroids)).astype(
            np.int64
        ),
    )


def _calibrate_probe_count(
    search: VectorSearch,
    queries: DataFrame,
    items: DataFrame,
    cells: IvfIndex,
    recall: float,
    params: IndexParams,
) -> int:
    """Return the smallest probe count that reaches the target ``recall`` on a sample of the queries."""
    key = search.query_key
    sample_df = (
        queries.select(key, "factors", "excluded")
        .orderBy(xxhash64(key))
        .limit(params.calibration_queries)
    )
    sample = sample_df.toArrow().sort_by(key)
    exact_matches = (
        search.best_items(queries.sparkSession.createDataFrame(sample), items)
        .select(key, "cell")
        .toArrow()
    )
    if not exact_matches.num_rows:
        return 1
    cell_ranks = np.argsort(cells.by_closeness(sample), axis=1)[
        np.searchsorted(sample[key], exact_matches[key]), exact_matches["cell"]
    ]
    return int(np.quantile(cell_ranks, recall, method="higher")) + 1
