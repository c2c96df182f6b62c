"""Predefined reports over a folder of shop tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.insights import behavior, sales, traffic
from shelfrank.settings import AS_OF
from shelfrank.sources.shop import Shop
from shelfrank.warehouse.staging import EVENTS


def country_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category affinity for each country."""
    shop = Shop(spark, data_dir)
    return behavior.category_affinity(
        EVENTS.select(shop.events), shop.users, shop.products
    )


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-product pairs per category that reach each funnel stage: view, click, cart and purchase."""
    shop = Shop(spark, data_dir)
    return behavior.funnel(EVENTS.select(shop.events), shop.products)


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return products left in carts for a day or more, as candidates for reminders."""
    shop = Shop(spark, data_dir)
    return behavior.find_abandoned_carts(
        EVENTS.select(shop.events), shop.products, as_of
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, first device, and event, product and purchase counts."""
    return behavior.summarize_sessions(EVENTS.select(Shop(spark, data_dir).events))


def orders_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive orders from purchase events, with sequential ids and catalog prices."""
    shop = Shop(spark, data_dir)
    return sales.orders_from_purchases(EVENTS.select(shop.events), shop.products)


def order_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked orders against purchase events by day."""
    shop = Shop(spark, data_dir)
    return sales.reconcile(shop.orders, EVENTS.select(shop.events))


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and buyers by day and category."""
    shop = Shop(spark, data_dir)
    return sales.daily_revenue(shop.orders, shop.products)


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of product ids for each category."""
    return sales.product_ids_by_category(Shop(spark, data_dir).products)


def marketing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize placements and discounts by campaign and channel."""
    return sales.campaign_summary(Shop(spark, data_dir).marketing)


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, products and user-product pairs per day and over rolling weeks."""
    return traffic.daily_reach(EVENTS.select(Shop(spark, data_dir).events))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that account for the largest share of events."""
    return traffic.heavy_hitters(Shop(spark, data_dir).events)
