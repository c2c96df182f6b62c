"""A matrix factorization model, and a store that holds the models of multiple runs in two tables."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfrank.functions.expressions import scale_to_min_magnitude
from shelfrank.operators.checks import DataError
from shelfrank.operators.ranking import first_per_group
from shelfrank.operators.vector_search import VectorSearch
from shelfrank.settings import LIST_LENGTH, LIVE_EXPERIMENT
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import Shop

# Large enough that its square does not underflow float32.
_MIN_STORED_NORM = 1e-18


class NoFinishedRunError(DataError):
    """Raised when an experiment has no successful run to serve."""


def get_latest_finished_run_ids(
    runs: DataFrame, experiment: str, count: int = 1
) -> list[str]:
    """Return the ids of an experiment's latest successful runs, ordered by start time and id, both descending."""
    finished_runs = runs.filter(
        (col("experiment") == experiment) & expr("status = 'FINISHED'")
    )
    latest_runs = (
        finished_runs.orderBy(["start_time", "run_id"], ascending=False)
        .select("run_id")
        .head(count)
    )
    return [run.run_id for run in latest_runs]


def get_served_run_id(runs: DataFrame, experiment: str) -> str:
    """Return the id of the run used for serving, which is the experiment's latest successful run."""
    for run_id in get_latest_finished_run_ids(runs, experiment):
        return run_id
    raise NoFinishedRunError(f"the experiment '{experiment}' has no finished run")


def get_latest_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the latest successful run of each experiment, with its parameters."""
    latest_runs = first_per_group(
        runs.filter("status = 'FINISHED'"),
        ["experiment"],
        "start_time DESC, run_id DESC",
    )
    param_columns = (
        f"params.{name}" for name in ("factors", "regularization", "iterations")
    )
    return latest_runs.select(
        "experiment", "run_id", "start_time", *param_columns, "recall_at_10"
    )


@dataclass(frozen=True)
class Model:
    """``users`` has user_id, factors and seen_codes; ``products`` has product_code, product_id and factors.

    A product's score for a user is the dot product of their factors.
    """

    users: DataFrame
    products: DataFrame
    run_id: str | None = None

    @property
    def queries(self) -> DataFrame:
        """The users in the query schema that ``VectorSearch`` expects."""
        return self.users.withColumnRenamed("seen_codes", "excluded")

    def narrowed(self) -> "Model":
        """Return the model with its factors cast to float32, the storage precision.

        The vectors of a user and a product that interact only with each other shrink on every iteration. They are
        rescaled to a negligible minimum magnitude so that they keep their direction instead of underflowing to zero.
        """
        vector = scale_to_min_magnitude("factors", _MIN_STORED_NORM).cast(
            "array<float>"
        )
        return Model(
            self.users.withColumn("factors", vector),
            self.products.withColumn("factors", vector),
            self.run_id,
        )

    def materialized(self) -> "Model":
        """Return the model with its user factors materialized in the shared scratch folder.

        A newly fitted model solves its user factors lazily. Running the vector search in the same task needs a
        second Python worker per core, which roughly doubles memory usage.
        """
        return replace(self, users=materialize(self.users))

    def for_users(self, df: DataFrame, predicate: Column | str = "true") -> "Model":
        """Restrict the model to the users in ``df``. ``predicate`` is the ``key_filter`` for those users."""
        return replace(
            self,
            users=self.users.filter(predicate).join(
                df.select("user_id").distinct(), "user_id", "semi"
            ),
        )

    def matches(self, count: int = LIST_LENGTH) -> DataFrame:
        """Return one row per user, with their top unseen products in the ``matches`` array.

        Ties go to the lower product code. Extra columns of ``users`` pass through. Each match contains rec_rank,
        the product's columns and score.
        """
        return VectorSearch("user_id", "product_code", count, "rec_rank").best_lists(
            self.queries, self.products
        )

    def listed_ids(self, count: int = LIST_LENGTH) -> DataFrame:
        """Return user_id and ``listed``: the recommended product ids in rank order, null where an id is missing."""
        return self.matches(count).selectExpr("user_id", "matches.product_id AS listed")

    def recommend(self, count: int = LIST_LENGTH, *extra_columns: str) -> DataFrame:
        """Return one row per user and rec_rank. Products with a null id are dropped, leaving gaps in the ranks."""
        recommendations = (
            self.matches(count)
            .selectExpr("*", "inline(matches)")
            .filter("product_id IS NOT NULL")
        )
        return recommendations.select(
            "user_id", "rec_rank", "product_id", "score", *extra_columns
        )


class ModelStore:
    """Loads models from a shop's input tables: the run log and the user and product factors of retained runs."""

    def __init__(self, shop: Shop):
        self._shop = shop

    def served(self, experiment: str = LIVE_EXPERIMENT) -> Model:
        """Load the model used for serving."""
        return self.load(get_served_run_id(self._shop.training_runs, experiment))

    def last_two(self, experiment: str = LIVE_EXPERIMENT) -> tuple[Model, Model]:
        """Load the previous and current served models. A missing model is returned empty."""
        current_id, previous_id, *_ = (
            *get_latest_finished_run_ids(self._shop.training_runs, experiment, count=2),
            None,
            None,
        )
        return self.load(previous_id), self.load(current_id)

    def load(self, run_id: str | None) -> Model:
        """Load a run's model. The model is empty if the run was not retained."""
        run_filter = col("run_id") == run_id
        users = self._shop.model_users
        products = self._shop.model_products
        return Model(
            users.filter(run_filter).drop("run_id"),
            products.filter(run_filter).drop("run_id"),
            run_id,
        )
