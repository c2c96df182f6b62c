"""Predefined prediction queries over a directory of shop tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.prediction import propensity
from shelfrank.prediction.reranker import Reranker
from shelfrank.prediction.segments import segment_users
from shelfrank.settings import AS_OF
from shelfrank.sources.shop import Shop
from shelfrank.training.model import ModelStore
from shelfrank.warehouse.staging import EVENTS


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    train_at: datetime = datetime(2023, 12, 1),
    score_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Return each user's probability of ordering in the next 30 days, along with the actual outcome."""
    shop = Shop(spark, data_dir)
    return propensity.purchase_propensity(
        shop.feature_history, shop.orders, train_at, score_at
    )


def user_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster users into eight behavioral segments using their features at ``as_of``."""
    return segment_users(Shop(spark, data_dir).feature_history, as_of)


def recommendation_reranker(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rerank the served model's candidates by predicted purchase probability."""
    shop = Shop(spark, data_dir)
    reranker = Reranker(EVENTS.select(shop.events), shop.products, shop.feature_history)
    return reranker.rerank(ModelStore(shop).served(), shop.requests, as_of)
