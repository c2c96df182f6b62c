"""The event-level marts and the user dimension. All functions expect staged data."""

from pyspark.sql import DataFrame

from shelfrank.functions.expressions import exprs

FACT_COLUMNS = [
    "event_key",
    "user_id",
    "product_id",
    "product_brand",
    "category",
    "event_type",
    "event_timestamp",
]


def fact_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each event with its product's brand and category, or nulls if the product is not in the catalog.

    Spark broadcasts the catalog while its files are under the broadcast threshold, so the events aren't
    shuffled. Above the threshold, adaptive query execution splits the skewed partitions of hot products.
    """
    catalog = products.select("product_id", "product_brand", "category")
    return events.withColumnRenamed("event_id", "event_key").join(
        catalog, "product_id", "left"
    )[FACT_COLUMNS]


def with_event_date(fact: DataFrame) -> DataFrame:
    """Add ``event_date``, the partition column of stored fact tables."""
    return fact.selectExpr("*", "CAST(event_timestamp AS DATE) AS event_date")


def keyless(fact: DataFrame) -> DataFrame:
    """Select the fact columns except ``event_key``."""
    return fact[FACT_COLUMNS].drop("event_key")


def user_product_interactions(events: DataFrame, products: DataFrame) -> DataFrame:
    """Build the user-product interactions mart (fact rows without ``event_key``) directly from the events."""
    return keyless(fact_events(events, products))


def compute_lifetime_activity(events: DataFrame) -> DataFrame:
    """Compute each user's event count and first and last event time. Also supports streaming DataFrames."""
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *exprs(
                "count(*) AS total_lifetime_interactions",
                "min(event_timestamp) AS first_active_timestamp",
                "max(event_timestamp) AS last_active_timestamp",
            )
        )
    )


def with_activity(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Left-join accounts to the output of ``compute_lifetime_activity``, keeping accounts with no events."""
    return accounts.join(activity, "user_id", "left").fillna(
        {"total_lifetime_interactions": 0}
    )


def dim_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """Build the user dimension: one row per account, with its lifetime activity."""
    accounts = users.select("user_id", "country", "registration_timestamp")
    return with_activity(accounts, compute_lifetime_activity(events))
