"""The training job: fit a model on events, then save, evaluate and log it."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, expr

from shelfrank.operators.baskets import per_user
from shelfrank.session import JobPool
from shelfrank.sources.scratch import materialize
from shelfrank.training.als import fit
from shelfrank.training.evaluation import compute_ranking_metrics
from shelfrank.training.interactions import pair_strengths, with_holdout
from shelfrank.training.matrix import InteractionMatrix
from shelfrank.training.model import Model
from shelfrank.training.registry import Registry, Run

log = logging.getLogger(__name__)

_SIZE_METRICS = ("n_users", "n_products", "n_pairs", "n_held_out")


def train(
    events: DataFrame,
    registry: Registry,
    run: Run,
    train_percent: int = 80,
    check: Callable[[Model], None] = lambda model: None,
) -> DataFrame:
    """Fit a model on ``train_percent`` of the pairs, evaluate it on the rest, and return the run's summary.

    Writes both code mappings, the full matrix, the model and ``first_user_recommendations`` to the run's
    folder. Metrics are computed on the model reloaded from that folder. The run finishes, and can be served,
    only if ``check`` validates that model without raising.
    """
    with registry.recording(run), JobPool(registry.spark) as pool:
        pairs = materialize(
            with_holdout(pair_strengths(events), train_percent, run.params.seed)
        )
        matrix = InteractionMatrix(registry.spark, registry.folder_of(run.run_id))
        write_future = pool.submit(matrix.write, pairs)
        fitted_model = fit(pairs.filter("NOT is_held_out"), run.params)
        write_future.result()
        model = registry.save_model(
            run.run_id, _build_full_model(fitted_model, matrix, run.params.factors)
        )
        log_future = pool.submit(
            _log_first_user_recommendations, model, matrix, registry
        )
        check_future = pool.submit(check, model)
        run.metrics = _evaluate_holdout(model, matrix)
        log_future.result()
        check_future.result()
    return summarize_run(registry, run.run_id)


def summarize_run(registry: Registry, run_id: str) -> DataFrame:
    """Return one row with a training run's status, hyperparameters, dataset sizes and ranking metrics."""
    return (
        registry.runs()
        .filter(col("run_id") == run_id)
        .selectExpr(
            "run_id",
            "status",
            *(f"params.{name}" for name in ("factors", "regularization", "iterations")),
            *(f"CAST(metrics.{name} AS BIGINT) AS {name}" for name in _SIZE_METRICS),
            *(f"metrics.{name}" for name in ("precision_at_10", "recall_at_10")),
        )
    )


def _build_full_model(
    fitted_model: Model, matrix: InteractionMatrix, n_factors: int
) -> Model:
    """Extend the model to every user and product in the matrix, using the matrix's codes.

    Held-out pairs count as seen. Users and products missing from the training set get zero vectors.
    """
    vector = expr(f"coalesce(factors, array_repeat(0F, {n_factors}))")
    all_users = per_user(
        matrix.cells(), "sort_array(collect_list(product_code)) AS seen_codes"
    )
    # Force a sort-merge join: the planner can't estimate the size of the new factors and must not broadcast them.
    # Cast them to the storage precision (float32) before the shuffle.
    users = all_users.join(
        fitted_model.narrowed().users.drop("seen_codes").hint("merge"),
        "user_id",
        "left",
    )
    products = matrix.codes("product").join(
        fitted_model.products.drop("product_code"), "product_id", "left"
    )
    return Model(
        users.withColumn("factors", vector), products.withColumn("factors", vector)
    )


def _evaluate_holdout(
    model: Model, matrix: InteractionMatrix
) -> dict[str, float | None]:
    cells, (n_users, n_products) = matrix.cells(), matrix.shape()
    holdout = per_user(
        cells.filter("is_held_out"), "collect_list(product_code) AS targets"
    )
    test_users = model.users.join(holdout, "user_id").withColumn(
        "seen_codes", array_except("seen_codes", "targets")
    )
    predictions = (
        replace(model, users=test_users)
        .matches()
        .selectExpr("targets", "matches.product_code AS listed")
    )
    metrics = compute_ranking_metrics(predictions, catalog_size=n_products)
    counts = cells.selectExpr(
        "count(*) AS n_pairs", "count_if(is_held_out) AS n_held_out"
    )
    return {
        "n_users": n_users,
        "n_products": n_products,
        **counts.first().asDict(),
        **metrics.first().asDict(),
    }


def _log_first_user_recommendations(
    model: Model, matrix: InteractionMatrix, registry: Registry
) -> None:
    recommendations = model.for_users(
        matrix.codes("user").filter("user_code = 0")
    ).recommend()
    saved_recommendations = registry.artifact(
        model.run_id, "first_user_recommendations"
    ).replace(recommendations)
    for row in sorted(saved_recommendations.collect()):
        log.info("user %s, rank %s: product %s scores %.4f", *row)
