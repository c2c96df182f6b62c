"""Predefined training queries over a folder of shop tables. They write to the shared scratch folder."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.expressions import all_not_null
from shelfrank.settings import AS_OF, LIVE_EXPERIMENT, RECENT_PERIOD
from shelfrank.sources.scratch import materialize, new_scratch_folder, new_scratch_table
from shelfrank.sources.shop import Shop
from shelfrank.training import experiments, interactions
from shelfrank.training.als import DEFAULT_PARAMS, AlsParams, fold_in
from shelfrank.training.interactions import INTENT_WEIGHTS, PAIR_KEYS, pair_strengths
from shelfrank.training.matrix import ENTITIES, InteractionMatrix
from shelfrank.training.model import ModelStore, get_latest_finished_runs
from shelfrank.training.registry import Registry, Run
from shelfrank.training.run import train
from shelfrank.training.warm_start import continue_training
from shelfrank.warehouse.staging import EVENTS

SEARCH_GRID = tuple(
    AlsParams(factors, regularization)
    for factors in (16, 64)
    for regularization in (0.1, 1.0)
)


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and product."""
    return pair_strengths(Shop(spark, data_dir).events).withColumnRenamed(
        "strength", "interaction_strength"
    )


def weighted_interaction_strength(
    spark: SparkSession, data_dir: str, weights: Mapping[str, int] = INTENT_WEIGHTS
) -> DataFrame:
    """Compute interaction strength per user and product, weighted by event type."""
    return interactions.compute_weighted_strengths(
        Shop(spark, data_dir).events, weights
    )


def id_code_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dense codes for users and products, assigned in id order."""
    matrix = InteractionMatrix(spark, new_scratch_folder(spark, "code_maps"))
    matrix.write_codes(Shop(spark, data_dir).events.filter(all_not_null(*PAIR_KEYS)))
    users, products = (
        matrix.codes(entity).selectExpr(
            f"'{entity}' AS entity",
            f"{entity}_id AS entity_id",
            f"{entity}_code AS entity_code",
        )
        for entity in ENTITIES
    )
    return users.union(products)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse user-by-product matrix, indexed by dense codes."""
    matrix = InteractionMatrix(spark, new_scratch_folder(spark, "interaction_matrix"))
    return matrix.write(materialize(pair_strengths(Shop(spark, data_dir).events)))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact shape, density and maximum row length of the interaction matrix."""
    return interactions.compute_matrix_shape(Shop(spark, data_dir).events)


def interaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the user-product pairs 80/20 into 'train' and 'test'."""
    return interactions.with_holdout(interaction_strength(spark, data_dir)).selectExpr(
        *PAIR_KEYS, "interaction_strength", "IF(is_held_out, 'test', 'train') AS subset"
    )


def latest_finished_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful run of each experiment."""
    return get_latest_finished_runs(Shop(spark, data_dir).training_runs)


def als_training_run(
    spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS
) -> DataFrame:
    """Run the full training job and return its summary."""
    return train(
        Shop(spark, data_dir).events, _new_registry(spark), Run(LIVE_EXPERIMENT, params)
    )


def als_holdout_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on 80% of the pairs and return its recommendations, flagging hits in the holdout set."""
    return experiments.build_holdout_recommendations(Shop(spark, data_dir).events)


def als_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and compute its precision, recall, hit rate, MAP, NDCG and AUC on held-out pairs."""
    return experiments.compute_holdout_metrics(Shop(spark, data_dir).events)


def als_time_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = AS_OF - RECENT_PERIOD
) -> DataFrame:
    """Fit a model on events before ``cutoff`` and return its recommendations, flagging hits in the following week."""
    return experiments.run_time_backtest(
        EVENTS.select(Shop(spark, data_dir).events), cutoff
    )


def als_parameter_search(
    spark: SparkSession, data_dir: str, grid: Sequence[AlsParams] = SEARCH_GRID
) -> DataFrame:
    """Grid-search the ALS hyperparameters on a single split and flag the best combination."""
    return experiments.ParameterSearch(_new_registry(spark), "als_search", grid).run(
        Shop(spark, data_dir).events
    )


def als_factor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user and product factors keyed by their original ids, for downstream jobs."""
    shop = Shop(spark, data_dir)
    return new_scratch_table(spark, "factors").replace(
        experiments.fit_labelled_factors(shop.events, shop.products)
    )


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for users who became active after the served model was trained."""
    shop = Shop(spark, data_dir)
    return (
        fold_in(ModelStore(shop).served(), pair_strengths(shop.events))
        .materialized()
        .recommend()
    )


def als_continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training the served model on the new events and report the loss after each iteration."""
    shop = Shop(spark, data_dir)
    return continue_training(
        ModelStore(shop).served(), pair_strengths(shop.events), _new_registry(spark)
    )


def _new_registry(spark: SparkSession) -> Registry:
    return Registry(spark, new_scratch_folder(spark, "registry"))
