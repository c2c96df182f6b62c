"""Alternating least squares (ALS) training and fold-in of new users."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfrank.operators.factorization import start_factorization
from shelfrank.sources.scratch import materialize
from shelfrank.training.model import Model


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. The same data and parameters produce the same factors, up to rounding, on any cluster."""

    factors: int = 64
    regularization: float = 0.1
    iterations: int = 20
    seed: int = 42

    def __post_init__(self):
        if self.factors < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"factors, iterations and regularization must be positive: {self}"
            )


DEFAULT_PARAMS = AlsParams()


def fit(
    pairs: DataFrame, params: AlsParams = DEFAULT_PARAMS, parallelism: int = 1
) -> Model:
    """Fit an ALS model on ``pairs`` (user_id, product_id, strength), using product ids as product codes.

    Product factors are initialized pseudo-randomly with mean 0 and variance 1. Near-zero initialization gives
    similar scores, but weights weak and strong latent directions equally, which degrades product cosine similarity.
    ``parallelism`` is the number of concurrent fits sharing the cluster's cores.
    """
    pairs = pairs.withColumnRenamed("product_id", "product_code")
    random_expr = (
        f"sqrt(3) * xxhash64({params.seed:d}, product_code, axis) / pow(2, 63)"
    )
    initial_factors = (
        pairs.select("product_code")
        .distinct()
        .selectExpr(
            "product_code",
            f"transform(sequence(1, {params.factors:d}), axis -> {random_expr}) AS factors",
        )
    )
    factorization = start_factorization(
        pairs, initial_factors, params.regularization, at_once=parallelism
    )
    for _ in range(params.iterations):
        factorization.sweep()
    return Model(
        factorization.users(),
        factorization.products().selectExpr("*", "product_code AS product_id"),
    )


def encode_products(pairs: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``product_code`` to each pair, dropping pairs whose product is not in the model."""
    return pairs.join(model.products.select("product_id", "product_code"), "product_id")


def drop_products_without_id(model: Model) -> Model:
    """Drop products with a null id from the model, since they cannot be joined to events."""
    return replace(model, products=model.products.filter("product_id IS NOT NULL"))


def fold_in(
    model: Model,
    pairs: DataFrame,
    regularization: float = DEFAULT_PARAMS.regularization,
) -> Model:
    """Return a model of only the users in ``pairs`` missing from ``model``, fitted with product factors held fixed."""
    model = drop_products_without_id(model)
    new_user_pairs = materialize(
        encode_products(pairs.join(model.users, "user_id", "anti"), model)
    )
    factorization = start_factorization(new_user_pairs, model.products, regularization)
    factorization.fit_users()
    return replace(model, users=factorization.users())
