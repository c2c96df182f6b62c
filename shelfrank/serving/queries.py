"""Predefined serving queries over a directory of shop tables. Writes go to the shared scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.operators.random_walk import compute_random_walk_scores
from shelfrank.serving import lists, popularity, reports
from shelfrank.serving.service import (
    recommend_for_accounts,
    serve_requests,
    popular_fallback,
)
from shelfrank.settings import AS_OF
from shelfrank.sources.scratch import materialize, new_scratch_folder, new_scratch_table
from shelfrank.sources.shop import Shop
from shelfrank.training.interactions import (
    get_distinct_pairs,
    pair_strengths,
    with_holdout,
)
from shelfrank.training.model import Model, ModelStore
from shelfrank.warehouse.staging import EVENTS


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top 10 unseen products for every user in the served model."""
    _, model = _load_shop_and_model(spark, data_dir)
    return new_scratch_table(spark, "lists").replace(
        model.recommend().withColumn("run_id", lit(model.run_id))
    )


def recommend_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend for every account from the served model, falling back to popular products for cold-start users."""
    shop, model = _load_shop_and_model(spark, data_dir)
    return recommend_for_accounts(
        shop.users, model, popular_fallback(pair_strengths(shop.events))
    )


def recommend_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 in-stock products per user, excluding those they interacted with before or after training."""
    shop, model = _load_shop_and_model(spark, data_dir)
    return lists.build_in_stock_lists(
        model, shop.products, get_distinct_pairs(shop.events)
    )


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 unseen products per user, scoring only a subset of candidates."""
    return lists.build_approximate_lists(_load_shop_and_model(spark, data_dir)[1])


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most popular products."""
    return popularity.get_most_popular(pair_strengths(Shop(spark, data_dir).events))


def popular_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most popular products each account hasn't interacted with."""
    shop = Shop(spark, data_dir)
    return popularity.recommend_popular_unseen(
        materialize(pair_strengths(shop.events)), shop.users
    )


def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, MAP and NDCG for the popularity baseline on held-out pairs."""
    pairs = materialize(with_holdout(pair_strengths(Shop(spark, data_dir).events)))
    return popularity.compute_baseline_metrics(pairs).drop("hit_rate")


def country_fallback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For accounts missing from the served model, recommend the most popular products in their country."""
    shop, model = _load_shop_and_model(spark, data_dir)
    return popularity.build_country_fallback(
        get_distinct_pairs(shop.events), shop.users, model.users
    )


def product_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by a random walk over deduplicated interactions, so repeated clicks can't inflate scores."""
    return compute_random_walk_scores(get_distinct_pairs(Shop(spark, data_dir).events))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 nearest neighbors in the served model."""
    return lists.find_similar_products(_load_shop_and_model(spark, data_dir)[1])


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbors in the served model."""
    return lists.find_similar_users(_load_shop_and_model(spark, data_dir)[1])


def product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the 100 highest-scoring users who haven't seen it."""
    return lists.product_audiences(_load_shop_and_model(spark, data_dir)[1])


def co_interaction_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 nearest neighbors by Jaccard similarity of their user sets."""
    return lists.find_co_interaction_neighbors(
        get_distinct_pairs(Shop(spark, data_dir).events)
    )


def model_artifact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored model's factors, ID mappings and seen lists for consistency."""
    shop = Shop(spark, data_dir)
    return reports.audit_models(
        shop.training_runs, shop.model_users, shop.model_products, shop.products
    )


def stored_model_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for each stored model against interactions not seen in training."""
    shop = Shop(spark, data_dir)
    return reports.compute_metrics_per_run(
        shop.model_users, shop.model_products, get_distinct_pairs(shop.events)
    )


def model_version_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user recommendation overlap between the two latest finished models. Empty if fewer than two exist."""
    return reports.compute_version_overlap(
        *ModelStore(Shop(spark, data_dir)).last_two()
    )


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requesting users missing from the served model, and whether retraining would include them."""
    shop, model = _load_shop_and_model(spark, data_dir)
    return reports.find_cold_start_users(shop.requests, model, shop.users, shop.events)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog product's exposure in the served model's recommendations."""
    shop, model = _load_shop_and_model(spark, data_dir)
    return reports.compute_exposure(model, shop.products, shop.requests)


def recommendation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click, add-to-cart and purchase event to a recent recommendation of the product, if any."""
    shop, model = _load_shop_and_model(spark, data_dir)
    return reports.attribute_events(EVENTS.select(shop.events), shop.requests, model)


def _load_shop_and_model(spark: SparkSession, data_dir: str) -> tuple[Shop, Model]:
    shop = Shop(spark, data_dir)
    return shop, ModelStore(shop).served()
