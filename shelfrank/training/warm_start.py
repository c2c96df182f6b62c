"""Warm-start training of an existing model on new interactions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from shelfrank.functions.expressions import create_small_dataframe
from shelfrank.operators.checks import key_filter
from shelfrank.operators.factorization import start_factorization
from shelfrank.operators.ranking import add_row_numbers
from shelfrank.settings import LIVE_EXPERIMENT
from shelfrank.sources.scratch import materialize
from shelfrank.training.als import (
    DEFAULT_PARAMS,
    encode_products,
    drop_products_without_id,
)
from shelfrank.training.model import Model
from shelfrank.training.registry import Registry, Run


def continue_training(
    model: Model,
    pairs: DataFrame,
    registry: Registry,
    sweeps: int = 5,
    regularization: float = DEFAULT_PARAMS.regularization,
    experiment: str = LIVE_EXPERIMENT,
) -> DataFrame:
    """Run ``sweeps`` ALS iterations from the model's product factors, save a new run, and return each iteration's loss.

    Product factors are checkpointed after every iteration. If the registry has an unfinished run with the same
    parent model and settings, that run resumes from its last checkpoint.
    """
    model = drop_products_without_id(model)
    pairs = materialize(encode_products(pairs, model))
    n_products, n_factors = model.products.selectExpr(
        "count(*)", "max(size(factors))"
    ).first()
    counts = {
        "n_users": pairs.select("user_id").distinct().count(),
        "n_products": n_products,
    }
    params = replace(
        DEFAULT_PARAMS,
        factors=n_factors or 1,
        regularization=regularization,
        iterations=sweeps,
    )

    with registry.recording(
        _find_run_to_resume(
            registry, Run(experiment, params, parent_run_id=model.run_id)
        )
    ) as run:
        checkpoints = registry.artifact(run.run_id, "sweeps")
        n_completed = len(checkpoints.notes())
        init_factors = (
            checkpoints.read(lambda meta: meta["sweep"] == n_completed)
            if n_completed
            else model.products
        )
        factorization = start_factorization(pairs, init_factors, regularization)
        for iteration in range(n_completed + 1, sweeps + 1):
            loss = factorization.sweep()
            products = factorization.products()
            if iteration == sweeps:
                products_with_ids = model.products.drop("factors").join(
                    products, "product_code"
                )
                registry.save_model(
                    run.run_id, Model(factorization.users(), products_with_ids)
                )
            checkpoints.append(products, note={"sweep": iteration, "loss": loss})
        history = [meta | counts for meta in checkpoints.notes()]
        run.metrics = {"loss": history[-1]["loss"], **counts}
    return create_small_dataframe(
        registry.spark,
        history,
        "sweep int, loss double, n_users bigint, n_products bigint",
    )


def partial_update(
    model: Model, n_users: int, pairs: DataFrame, regularization: float
) -> tuple[Model, dict[str, float]]:
    """Run one ALS iteration for a subset of users, existing or new, given their full history in ``pairs``.

    ``n_users`` is the model's current user count. The subset's user factors are solved exactly. Product factors
    are interpolated toward the subset's solution by a ``step`` equal to its fraction of all users, so the other
    users' factors stay meaningful. With all users, this is a regular iteration.

    Returns a model with the refitted users and all products, along with metrics for the update.
    """
    n_refitted = pairs.select("user_id").distinct().count()
    n_new = (
        n_refitted - model.for_users(pairs, key_filter(pairs, "user_id")).users.count()
    )
    step = n_refitted / max(n_users + n_new, 1)
    factorization = start_factorization(pairs, model.products, regularization)
    factorization.sweep()
    update_sql = (
        f"zip_with(factors, target, (old, new) -> old + {step!r}D * (new - old))"
    )
    targets = factorization.products().withColumnRenamed("factors", "target")
    products = (
        model.products.join(targets, "product_code")
        .withColumn("factors", expr(update_sql))
        .drop("target")
    )
    metrics = {
        "n_users": n_users + n_new,
        "refitted_users": n_refitted,
        "new_users": n_new,
        "step": step,
    }
    return Model(factorization.users(), products), metrics


def with_new_products(model: Model, df: DataFrame, n_factors: int) -> tuple[Model, int]:
    """Add the products in ``df`` that are missing from the model, and return the model and the number added.

    New products get the next available codes and zero vectors of the model's dimension, or of dimension
    ``n_factors`` if the model has no product vectors.
    """
    max_code, dimension = model.products.selectExpr(
        "coalesce(max(product_code), -1)", "max(size(factors))"
    ).first()
    new_ids = (
        df.select("product_id").distinct().join(model.products, "product_id", "anti")
    )
    encoded, count = add_row_numbers(
        new_ids, ["product_id"], "product_code", first=max_code + 1
    )
    new_products = encoded.withColumn(
        "factors", expr(f"array_repeat(0F, {dimension or n_factors})")
    )
    return replace(model, products=model.products.unionByName(new_products)), count


def _find_run_to_resume(registry: Registry, run: Run) -> Run:
    """Return ``run``, reusing the id of the latest unfinished run with the same configuration if one exists."""
    same_config = (
        (col("experiment") == run.experiment)
        & (col("parent_run_id") == run.parent_run_id)
        & (col("params.iterations") == run.params.iterations)
        & (col("params.regularization") == run.params.regularization)
    )
    unfinished = (
        registry.runs()
        .filter(same_config)
        .filter("status <> 'FINISHED'")
        .orderBy(desc("start_time"))
        .first()
    )
    return replace(run, run_id=unfinished.run_id) if unfinished else run
