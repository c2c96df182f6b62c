"""Entry points that run the multi-stage jobs on a directory of shop tables and write to the shared scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.features.online import OnlineTable
from shelfrank.features.view import USER_FEATURES
from shelfrank.functions.times import timestamp
from shelfrank.plans.refresh import refresh_recommendations
from shelfrank.plans.release import release_model
from shelfrank.plans.warehouse import build_warehouse
from shelfrank.settings import AS_OF, RECENT_PERIOD
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.scratch import new_scratch_folder
from shelfrank.sources.shop import Shop
from shelfrank.training.registry import Registry
from shelfrank.warehouse.staging import VIEWS


def warehouse_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the staging views and marts, and return the build report."""
    return build_warehouse(
        _load_raw_tables(spark, data_dir), Namespace.scratch(spark, "analytics"), as_of
    )


def recommendation_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full pipeline, from the raw tables to published recommendations for every account."""
    online = OnlineTable(
        spark, new_scratch_folder(spark, "online_features"), USER_FEATURES
    )
    registry = Registry(spark, new_scratch_folder(spark, "registry"))
    source = _load_raw_tables(spark, data_dir)
    target = Namespace.scratch(spark, "analytics")
    return refresh_recommendations(source, target, online, registry, as_of)


def model_release(
    spark: SparkSession, data_dir: str, cutoff: datetime = AS_OF - RECENT_PERIOD
) -> DataFrame:
    """Train on events received before ``cutoff``, then publish the run's recommendations, neighbors and audiences."""
    shop = Shop(spark, data_dir)
    registry = Registry(spark, new_scratch_folder(spark, "registry"))
    training_events = shop.events.filter(f"received_at < {timestamp(cutoff)}")
    return release_model(
        training_events,
        shop.events,
        shop.products,
        registry,
        Namespace.scratch(spark, "analytics"),
    )


def _load_raw_tables(spark: SparkSession, data_dir: str) -> Namespace:
    shop = Shop(spark, data_dir)
    raw = Namespace.scratch(spark, "raw")
    for view in VIEWS:
        raw.attach(view.raw_table, shop.path(f"shop_{view.raw_table}"))
    return raw
