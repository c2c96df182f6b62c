"""Predefined warehouse queries over a folder of shop tables. They write to the shared scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.checks import require_unique
from shelfrank.settings import AS_OF
from shelfrank.sources.scratch import new_scratch_table
from shelfrank.sources.shop import Shop
from shelfrank.warehouse import marts, user_features
from shelfrank.warehouse.integrity import build_integrity_report
from shelfrank.warehouse.staging import EVENTS, PRODUCTS, USERS


def stg_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cast and rename the event columns, and register the result as the ``stg_events`` view."""
    return EVENTS.stage(Shop(spark, data_dir).events, strict)


def stg_users(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cast the account columns, drop the user's name, and register the result as the ``stg_users`` view."""
    return USERS.stage(Shop(spark, data_dir).users, strict)


def stg_products(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage the catalog with exact decimal prices and ratings, and register it as the ``stg_products`` view."""
    return PRODUCTS.stage(Shop(spark, data_dir).products, strict)


def staging_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each staged column that fail conversion and become null."""
    shop = Shop(spark, data_dir)
    return (
        EVENTS.conversion_failures(shop.events)
        .union(USERS.conversion_failures(shop.users))
        .union(PRODUCTS.conversion_failures(shop.products))
    )


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: every event with its product's brand and category."""
    return new_scratch_table(spark, "fact_events").replace(
        marts.fact_events(*_load_events_and_catalog(spark, data_dir))
    )


def user_product_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user-product interactions mart: the fact rows without ``event_key``."""
    df = marts.user_product_interactions(*_load_events_and_catalog(spark, data_dir))
    return new_scratch_table(spark, "user_product_interactions").replace(df)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension: every account with its lifetime activity."""
    shop = Shop(spark, data_dir)
    require_unique(shop.users, "user_id", "the accounts")
    df = marts.dim_users(USERS.select(shop.users), EVENTS.select(shop.events))
    return new_scratch_table(spark, "dim_users").replace(df)


def mart_user_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the feature mart: recent activity, favorite category and daily session duration per account."""
    fact = marts.fact_events(*_load_events_and_catalog(spark, data_dir))
    df = user_features.user_features(
        fact, USERS.select(Shop(spark, data_dir).users), as_of
    )
    return new_scratch_table(spark, "mart_user_features").replace(df)


def daily_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily activity span, the basis of the session duration feature."""
    return user_features.compute_daily_sessions(
        EVENTS.select(Shop(spark, data_dir).events)
    )


def favorite_category_7d(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each user's favorite category for the last seven days and for all time."""
    return user_features.compute_favorite_categories(
        marts.fact_events(*_load_events_and_catalog(spark, data_dir)), as_of
    )


def raw_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, null values and orphaned foreign keys in the raw tables."""
    shop = Shop(spark, data_dir)
    return build_integrity_report(shop.users, shop.products, shop.events, shop.orders)


def _load_events_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    shop = Shop(spark, data_dir)
    require_unique(shop.products, "product_id", "the catalog")
    return EVENTS.select(shop.events), PRODUCTS.select(shop.products)
