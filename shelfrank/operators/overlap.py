"""Exact audience overlap between products, without generating a row for each of a user's product pairs.

A self-join on the user would emit n^2 rows for a user with n products. Instead, each task accumulates its users'
baskets into dense tiles of co-occurrence counts, and only the tiles are shuffled and summed. A tile has fixed
dimensions, so its size is independent of the user count and the catalog size. The task that sums a row band of
a tile also ranks it, so only each product's top neighbors per tile are emitted as rows.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    sort_array,
    struct,
)

from shelfrank.functions.arrays import flatten, runs, to_lists
from shelfrank.functions.expressions import exprs
from shelfrank.functions.scoring import top_k_per_row
from shelfrank.operators.checks import broadcast_if_small
from shelfrank.operators.ranking import add_row_numbers, top_n_per_group
from shelfrank.sources.scratch import materialize

_BAND_ROWS = 32
_PAIRS_PER_STEP = 1 << 20


def find_jaccard_neighbors(
    pairs: DataFrame, k: int, min_shared: int = 1, tile_size: int = 2048
) -> DataFrame:
    """Find each product's top ``k`` neighbors by Jaccard similarity, given distinct (user_id, product_id) ``pairs``.

    Returns product_id, neighbor_rank, neighbor_id, shared_users and jaccard. Ties go to the smaller id.
    """
    per_tile = find_neighbors_per_tile(pairs, k, min_shared, tile_size)
    top_k = top_n_per_group(
        per_tile, ["product_id"], "jaccard DESC, neighbor_id", k, "neighbor_rank"
    )
    return top_k.select(
        "product_id", "neighbor_rank", "neighbor_id", "shared_users", "jaccard"
    )


def find_neighbors_per_tile(
    pairs: DataFrame, k: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Return each product's ``k`` nearest neighbors within every tile, without a rank column."""
    pairs = materialize(pairs)
    audience_sizes = pairs.groupBy("product_id").agg(*exprs("count(*) AS audience"))
    # Assign codes by popularity so that most of a basket falls into a few tiles.
    products, num_products = add_row_numbers(
        audience_sizes.filter(f"audience >= {min_shared}"),
        [desc("audience"), "product_id"],
        "code",
    )
    products = products.selectExpr(
        "*",
        f"code DIV {tile_size} AS tile",
        f"CAST(code % {tile_size} AS INT) AS place",
    )
    baskets = (
        pairs.join(broadcast_if_small(products, num_products), "product_id")
        .repartition("user_id", "tile")
        .groupBy("user_id", "tile")
        .agg(*exprs("collect_list(place) AS places"))
    )
    if num_products <= tile_size:
        tile_pairs = baskets.selectExpr(
            "tile", "places", "tile AS other_tile", "places AS other_places"
        )
    else:
        tile_pairs = _pair_basket_tiles(baskets)
    counts = materialize(
        tile_pairs.mapInArrow(
            lambda batches: _count_tile_cooccurrences(batches, tile_size),
            "first_code bigint, other_tile bigint, cells array<int>, counts array<int>",
        )
    )

    def rank_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _select_band_top_k(batches, tile_size, k, min_shared)

    bands = counts.unionByName(
        _build_band_labels(counts, products), allowMissingColumns=True
    )
    schema = (
        "product_id bigint, neighbor_id bigint, shared_users bigint, jaccard double"
    )
    return bands.groupBy("first_code", "other_tile").applyInArrow(rank_band, schema)


def _pair_basket_tiles(baskets: DataFrame) -> DataFrame:
    """Build all tile pairs of each user's basket. Joining on user and tile spreads a heavy user across tasks."""
    user_tiles = baskets.groupBy("user_id").agg(*exprs("collect_list(tile) AS tiles"))
    left = baskets.join(user_tiles, "user_id").repartition("tile", "user_id")
    right = baskets.selectExpr(
        "user_id", "tile AS other_tile", "places AS other_places"
    )
    joined = (
        left.withColumn("other_tile", explode("tiles"))
        .drop("tiles")
        .join(right, ["user_id", "other_tile"])
    )
    return joined.repartitionByRange(
        "tile", "other_tile", "user_id"
    ).sortWithinPartitions("tile", "other_tile")


def _build_band_labels(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Build a label row per non-empty band, listing the products in its ``rows`` and ``columns`` in code order."""
    labels = sort_array(collect_list(struct("code", "product_id", "audience")))
    rows = products.groupBy(expr(f"code - place % {_BAND_ROWS} AS first_code")).agg(
        labels.alias("rows")
    )
    columns = products.groupBy(col("tile").alias("other_tile")).agg(
        labels.alias("columns")
    )
    return (
        counts.select("first_code", "other_tile")
        .distinct()
        .join(rows, "first_code")
        .join(columns, "other_tile")
    )


def _iter_cell_indices(
    batches: Iterable[pa.RecordBatch], tile_size: int
) -> Iterator[tuple]:
    """Yield tile coordinates and the flat cell indices to increment, in chunks of bounded size."""
    for batch in batches:
        tiles = np.asarray(batch["tile"])
        other_tiles = np.asarray(batch["other_tile"])
        pair_counts = flatten(batch["places"])[1] * flatten(batch["other_places"])[1]
        for run in runs(tiles, other_tiles, np.cumsum(pair_counts) // _PAIRS_PER_STEP):
            rows = batch["places"][run]
            columns, sizes = flatten(
                batch["other_places"][run].take(rows.value_parent_indices())
            )
            yield (tiles[run.start], other_tiles[run.start]), np.repeat(
                flatten(rows)[0] * tile_size, sizes
            ) + columns


def _count_tile_cooccurrences(
    batches: Iterable[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's co-occurrences per tile and emit the nonzero counts in row bands."""
    for (tile, other_tile), chunks in groupby(
        _iter_cell_indices(batches, tile_size), key=itemgetter(0)
    ):
        counts = np.zeros(tile_size * tile_size, dtype=np.int32)
        for _, cells in chunks:
            np.add.at(counts, cells, np.int32(1))
        nonzero_cells = np.flatnonzero(counts)
        band, cell = np.divmod(nonzero_cells.astype(np.int32), _BAND_ROWS * tile_size)
        sizes = np.bincount(band)
        bands = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "first_code": tile * tile_size + bands * _BAND_ROWS,
                "other_tile": np.full(len(bands), other_tile),
                "cells": to_lists(cell, sizes[bands]),
                "counts": to_lists(counts[nonzero_cells], sizes[bands]),
            }
        )


def _select_band_top_k(
    batches: Iterable[pa.RecordBatch], tile_size: int, k: int, min_shared: int
) -> pa.RecordBatch:
    """Sum one band's partial counts and keep each product's top ``k`` neighbors by Jaccard similarity."""
    total = np.zeros(_BAND_ROWS * tile_size, dtype=np.int64)
    for batch in batches:
        (cells, _), (counts, _) = flatten(batch["cells"]), flatten(batch["counts"])
        total += np.bincount(cells, counts, len(total)).astype(np.int64)
        if batch["rows"].null_count < batch.num_rows:
            _, ids, audience_sizes = map(np.asarray, batch["rows"].flatten().flatten())
            _, other_ids, other_audience_sizes = map(
                np.asarray, batch["columns"].flatten().flatten()
            )
    id_order = np.argsort(other_ids)
    overlap = total.reshape(_BAND_ROWS, tile_size)[: len(ids), id_order]
    other_ids = other_ids[id_order]
    jaccard = overlap / (
        audience_sizes[:, None] + other_audience_sizes[id_order] - overlap
    )
    eligible = (overlap >= min_shared) & (ids[:, None] != other_ids)
    rows, columns, top_scores = top_k_per_row(np.where(eligible, jaccard, -np.inf), k)
    neighbors = {
        "product_id": ids[rows],
        "neighbor_id": other_ids[columns],
        "shared_users": overlap[rows, columns],
    }
    return pa.record_batch(neighbors | {"jaccard": top_scores})
