"""Product PageRank over the bipartite user-product graph."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.arrays import flatten, parent_row_indices
from shelfrank.functions.expressions import exprs
from shelfrank.operators.baskets import per_user
from shelfrank.operators.checks import collect_if_small
from shelfrank.operators.skew import find_hot_keys, lookup_join
from shelfrank.sources.scratch import Workspace, materialize


def compute_random_walk_scores(
    edges: DataFrame,
    reset_prob: float = 0.15,
    tolerance: float = 1e-9,
    max_broadcast_products: int = 1_000_000,
) -> DataFrame:
    """Compute each product's stationary visit probability from distinct (user_id, product_id) ``edges``.

    With probability ``reset_prob`` the walk restarts at a random product; otherwise it moves to one of the product's
    users and then to one of that user's products. Returns product_id, score and user_count. The L1 error of the
    scores is at most ``tolerance``. The product-to-product graph is never built: each step is linear in the edges.
    """
    if not 0 < reset_prob < 1:
        raise ValueError("the jump probability must lie between 0 and 1")
    edges = materialize(edges)
    products = edges.groupBy("product_id").agg(*exprs("count(*) AS user_count"))
    local_products = collect_if_small(products, max_broadcast_products)
    if local_products is None:
        return _iterate_with_joins(edges, materialize(products), reset_prob, tolerance)
    return _solve_with_broadcast(
        edges, local_products.sort_by("product_id"), reset_prob, tolerance
    )


def _solve_with_broadcast(
    edges: DataFrame, products: pa.Table, reset_prob: float, tolerance: float
) -> DataFrame:
    """Solve for the scores by conjugate gradients, with one pass over the edges per iteration.

    The walk is reversible, so the system is symmetric in the scores divided by the user counts. This takes
    about a third as many passes as power iteration.
    """
    spark = edges.sparkSession
    ids = np.asarray(products["product_id"])
    degrees = np.asarray(products["user_count"])
    baskets = materialize(
        per_user(edges, "collect_list(product_id) AS basket").select("basket")
    )

    solution = np.zeros(len(ids))
    residual = np.full(len(ids), reset_prob / max(1, len(ids)))
    direction = residual / degrees
    rho = residual @ (residual / degrees)
    while np.abs(residual).sum() > tolerance * reset_prob:
        matvec = degrees * direction - (1 - reset_prob) * _propagate_scores(
            baskets, ids, direction
        )
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        prev_rho = rho
        rho = residual @ (residual / degrees)
        direction = residual / degrees + rho / prev_rho * direction
    return spark.createDataFrame(
        products.add_column(1, "score", pa.array(solution * degrees))
    )


def _propagate_scores(
    baskets: DataFrame, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Average the product scores in each user's basket, then sum those averages per product."""
    broadcast_scores = baskets.sparkSession.sparkContext.broadcast((ids, scores))

    def propagate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product_ids, weights = broadcast_scores.value
        totals = np.zeros(len(product_ids))
        for batch in batches:
            basket_items, sizes = flatten(batch["basket"])
            indices = np.searchsorted(product_ids, basket_items)
            users = parent_row_indices(sizes)
            totals += np.bincount(
                indices,
                (np.bincount(users, weights[indices]) / sizes)[users],
                len(product_ids),
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": totals[nonzero_indices]}
        )

    partial_sums = baskets.mapInArrow(
        propagate_partition, "place bigint, amount double"
    )
    sums = partial_sums.groupBy("place").agg(*exprs("sum(amount) AS amount")).toArrow()
    broadcast_scores.destroy()
    return np.bincount(sums["place"], sums["amount"], len(ids))


def _iterate_with_joins(
    edges: DataFrame, products: DataFrame, reset_prob: float, tolerance: float
) -> DataFrame:
    """Run power iteration with the scores in a DataFrame, which scales to catalogs of any size."""
    num_products = products.count()
    workspace = Workspace(edges.sparkSession)
    hot_products = find_hot_keys(["product_id"], edges)
    hot_users = find_hot_keys(["user_id"], edges)
    scores = products.selectExpr(
        "product_id", f"1D / {num_products} AS score", "user_count"
    )
    for _ in range(math.ceil(math.log(tolerance / 2, 1 - reset_prob))):
        user_scores = (
            lookup_join(edges, scores, ["product_id"], "inner", hot_products)
            .groupBy("user_id")
            .agg(*exprs("avg(score / user_count) AS share"))
        )
        score_expr = (
            f"{reset_prob / num_products}D + {1 - reset_prob}D * sum(share) AS score"
        )
        superseded = scores
        prev_scores = scores.selectExpr("product_id", "score AS previous")
        scores = workspace.store(
            lookup_join(edges, user_scores, ["user_id"], "inner", hot_users)
            .groupBy("product_id")
            .agg(*exprs(score_expr, "count(*) AS user_count"))
        )
        (l1_delta,) = (
            scores.join(prev_scores, "product_id")
            .selectExpr("sum(abs(score - previous))")
            .first()
        )
        workspace.release(superseded)
        if l1_delta <= tolerance * reset_prob:
            break
    return scores
