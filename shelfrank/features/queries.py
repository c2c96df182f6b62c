"""Built-in feature store queries over a directory of shop tables. Writes go to the shared scratch directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank.features import monitoring, snapshots
from shelfrank.features.online import OnlineTable
from shelfrank.features.view import USER_FEATURES
from shelfrank.operators.skew import find_hot_keys
from shelfrank.settings import AS_OF
from shelfrank.sources.scratch import new_scratch_folder, new_scratch_table
from shelfrank.sources.shop import Shop
from shelfrank.warehouse.staging import EVENTS


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated user feature view: entity key, timestamp and four typed features."""
    return USER_FEATURES.rows(Shop(spark, data_dir).feature_history)


def feature_historical_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its buyer's features as of the time of purchase."""
    shop = Shop(spark, data_dir)
    orders_df = shop.orders.select("order_id", "user_id", "purchase_date").distinct()
    hot_keys = find_hot_keys(["user_id"], shop.orders, shop.feature_history)
    return USER_FEATURES.attach(
        orders_df, "purchase_date", shop.feature_history, hot_keys
    )


def feature_online_materialize(
    spark: SparkSession,
    data_dir: str,
    initial_end: datetime = datetime(2023, 11, 15),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Materialize an online table up to ``initial_end``, then incrementally to ``as_of``, and return unexpired rows."""
    history_df = Shop(spark, data_dir).feature_history
    online_table = OnlineTable(
        spark, new_scratch_folder(spark, "online_features"), USER_FEATURES
    )
    online_table.materialize(history_df, initial_end)
    online_table.catch_up(history_df, as_of)
    return online_table.unexpired(as_of)


def feature_online_lookup(
    spark: SparkSession, data_dir: str, materialized_at: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Look up online features and their status (present, expired or missing) for each recommendation request."""
    shop = Shop(spark, data_dir)
    online_table = OnlineTable(
        spark, new_scratch_folder(spark, "online_features"), USER_FEATURES
    )
    online_table.materialize(shop.feature_history, materialized_at)
    return online_table.lookup(shop.requests, "requested_at").drop("requested_at")


def feature_snapshots_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 8),
    end: date = AS_OF.date(),
) -> DataFrame:
    """Backfill every user's daily feature snapshots, taken at midnight, for a date range."""
    shop = Shop(spark, data_dir)
    snapshot_table = new_scratch_table(spark, "feature_snapshots")
    return snapshots.backfill(
        snapshot_table, shop.users, EVENTS.select(shop.events), start, end
    )


def feature_late_data_skew(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 4
) -> DataFrame:
    """Report where late-arriving events make backfilled counts differ from live counts at recent weekly cutoffs."""
    cutoffs = [as_of - timedelta(weeks=weeks_ago) for weeks_ago in range(weeks)]
    return snapshots.late_data_skew(Shop(spark, data_dir).events, cutoffs)


def feature_freshness_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count users with fresh, expired or missing features, by country."""
    shop = Shop(spark, data_dir)
    return monitoring.freshness_by_country(shop.users, shop.feature_history, as_of)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the user feature distribution between consecutive builds."""
    return monitoring.drift_between_builds(Shop(spark, data_dir).feature_history)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each stored feature."""
    return monitoring.feature_quantiles(Shop(spark, data_dir).feature_history)
