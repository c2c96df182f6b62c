"""Offline recommender experiments: holdout evaluation, backtesting, hyperparameter search and factor export."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfrank.functions.expressions import exprs
from shelfrank.functions.times import timestamp
from shelfrank.session import JobPool
from shelfrank.sources.scratch import Workspace, materialize
from shelfrank.training.als import DEFAULT_PARAMS, AlsParams, fit
from shelfrank.training.evaluation import (
    mark_hits,
    compute_ranking_metrics,
    with_targets,
)
from shelfrank.training.interactions import (
    get_distinct_pairs,
    pair_strengths,
    with_holdout,
)
from shelfrank.training.model import Model
from shelfrank.training.registry import Registry, Run


def build_holdout_recommendations(
    events: DataFrame, params: AlsParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit on the training split and return recommendations, flagging held-out pairs with ``is_hit``."""
    pairs = materialize(with_holdout(pair_strengths(events), seed=params.seed))
    model = fit(pairs.filter("NOT is_held_out"), params).materialized()
    return mark_hits(model.recommend(), pairs.filter("is_held_out"))


def compute_holdout_metrics(
    events: DataFrame, params: AlsParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit on the training split and compute all ranking metrics on the held-out pairs."""
    pairs = materialize(with_holdout(pair_strengths(events), seed=params.seed))
    model = fit(pairs.filter("NOT is_held_out"), params).materialized()
    eval_df = with_targets(model.listed_ids(), pairs.filter("is_held_out"))
    return compute_ranking_metrics(
        eval_df, catalog_size=pairs.select("product_id").distinct().count()
    )


def run_time_backtest(
    events: DataFrame, cutoff: datetime, params: AlsParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit on staged events before ``cutoff`` and return recommendations.

    ``is_hit`` flags the pairs that occur at or after the cutoff.
    """
    train_pairs = materialize(
        pair_strengths(events.filter(f"event_timestamp < {timestamp(cutoff)}"))
    )
    test_pairs = get_distinct_pairs(
        events.filter(f"event_timestamp >= {timestamp(cutoff)}")
    )
    return mark_hits(fit(train_pairs, params).materialized().recommend(), test_pairs)


def fit_labelled_factors(
    events: DataFrame, products: DataFrame, params: AlsParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit on all pairs and return the user and product factors with their original ids."""
    pairs = materialize(pair_strengths(events))
    model = fit(pairs, params).narrowed()
    user_factors = model.users.selectExpr(
        "'user' AS entity",
        "user_id AS entity_id",
        "CAST(size(seen_codes) AS BIGINT) AS pair_count",
        "CAST(NULL AS STRING) AS category",
        "factors",
    )
    product_factors = (
        pairs.groupBy("product_id")
        .agg(*exprs("count(*) AS pair_count"))
        .join(model.products, "product_id")
        .join(products, "product_id", "left")
        .selectExpr(
            "'product' AS entity",
            "product_id AS entity_id",
            "pair_count",
            "category",
            "factors",
        )
    )
    return user_factors.unionByName(product_factors)


class ParameterSearch:
    """Grid search on a single train/test split. Each parameter set is recorded as a run of the experiment ``name``."""

    def __init__(self, registry: Registry, name: str, param_grid: Sequence[AlsParams]):
        self._registry = registry
        self._name = name
        self._grid = param_grid
        self._runs: list[Run] = []

    def run(self, events: DataFrame, parallelism: int = 4) -> DataFrame:
        """Fit, save and evaluate each parameter set with no finished run on the same data, then return ``results``."""
        with Workspace(self._registry.spark) as workspace, JobPool(
            self._registry.spark, parallelism
        ) as pool:
            pairs = workspace.store(with_holdout(pair_strengths(events)))
            n_train, n_held_out, data_hash = pairs.selectExpr(
                "count_if(NOT is_held_out)",
                "count_if(is_held_out)",
                "bit_xor(xxhash64(*))",
            ).first()
            self._runs = [
                Run.named(f"search {data_hash}", self._name, params)
                for params in self._grid
            ]
            finished_ids = {
                row.run_id for row in self._finished().select("run_id").collect()
            }
            sizes = {"n_train": n_train, "n_held_out": n_held_out}
            pending = [run for run in self._runs if run.run_id not in finished_ids]
            list(
                pool.map(
                    lambda run: self._try_setting(
                        run, pairs, sizes, min(parallelism, len(pending))
                    ),
                    pending,
                )
            )
        return self.results()

    def results(self) -> DataFrame:
        """Return one row per parameter set from the last ``run``.

        The best has the highest precision. Ties are broken by fewest factors, then lowest regularization.
        """
        return self._finished().select(
            "params.factors",
            "params.regularization",
            *exprs(
                *(
                    f"CAST(metrics.{name} AS BIGINT) AS {name}"
                    for name in ("n_train", "n_held_out")
                )
            ),
            "metrics.precision_at_10",
            (col("run_id") == self._best_run_id()).alias("is_best"),
        )

    def best_model(self) -> Model:
        """Load the model from the best run."""
        return self._registry.load(self._best_run_id())

    def _try_setting(
        self, run: Run, pairs: DataFrame, sizes: dict[str, int], parallelism: int
    ) -> None:
        with self._registry.recording(run):
            model = self._registry.save_model(
                run.run_id,
                fit(pairs.filter("NOT is_held_out"), run.params, parallelism),
            )
            metrics = (
                compute_ranking_metrics(
                    with_targets(model.listed_ids(), pairs.filter("is_held_out"))
                )
                .first()
                .asDict()
            )
            run.metrics = sizes | {
                name: value or 0.0 for name, value in metrics.items()
            }

    def _finished(self) -> DataFrame:
        in_grid = col("run_id").isin([run.run_id for run in self._runs])
        return self._registry.runs().filter(in_grid).filter("status = 'FINISHED'")

    def _best_run_id(self) -> str:
        sort_cols = (
            desc("metrics.precision_at_10"),
            "params.factors",
            "params.regularization",
            "run_id",
        )
        return self._finished().orderBy(*sort_cols).first().run_id
