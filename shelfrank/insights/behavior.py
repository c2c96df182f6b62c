"""User behavior reports: category affinity, conversion funnel, abandoned carts and sessions.

All functions take staged events.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfrank.functions.expressions import all_not_null, exprs
from shelfrank.functions.times import timestamp
from shelfrank.operators.ranking import first_per_group
from shelfrank.operators.skew import find_hot_keys, salt_join_inputs
from shelfrank.sources.scratch import materialize
from shelfrank.training.interactions import PAIR_KEYS


def category_affinity(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each category's share of a country's events and the ``lift`` over its overall share.

    Events are pre-aggregated by user and category before the join to users, so highly active users don't
    skew the join and counting distinct users needs no extra shuffle.
    """
    counts = materialize(
        events.join(
            products.filter("category IS NOT NULL").select("product_id", "category"),
            "product_id",
        )
        .groupBy("user_id", "category")
        .count()
        .join(
            users.filter("country IS NOT NULL").select("user_id", "country"), "user_id"
        )
        .groupBy("country", "category")
        .agg(*exprs("sum(count) AS event_count", "count(*) AS user_count"))
    )
    share = expr("event_count / sum(event_count) OVER (PARTITION BY country)")
    category_total = expr("sum(event_count) OVER (PARTITION BY category)")
    grand_total = counts.agg(F.sum("event_count"))
    return counts.withColumns(
        {
            "country_share": share,
            "lift": share / (category_total / grand_total.scalar()),
        }
    )


def funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count the user-product pairs per category that reach each funnel stage: view, click, cart and purchase.

    Avoids sorting or collecting a pair's events. The first view and last purchase bound the funnel; the middle
    stages are reached if the first click after that view precedes the last qualifying add-to-cart event.
    """
    steps = events.filter(all_not_null(*PAIR_KEYS, "event_timestamp")).selectExpr(
        *PAIR_KEYS, "event_type AS step", "event_timestamp AS time"
    )
    bounds = (
        steps.filter("step IN ('view', 'purchase')")
        .groupBy(*PAIR_KEYS)
        .agg(
            *exprs(
                "min(IF(step = 'view', time, NULL)) AS first_view",
                "max(IF(step = 'purchase', time, NULL)) AS last_purchase",
            )
        )
        .filter("first_view IS NOT NULL")
    )
    middle_steps = steps.filter("step IN ('click', 'add_to_cart')")
    middle_steps, bounds, join_keys = salt_join_inputs(
        middle_steps, bounds, find_hot_keys(PAIR_KEYS, middle_steps)
    )
    step_times = (
        bounds.join(middle_steps, join_keys, "left")
        .groupBy(*PAIR_KEYS)
        .agg(
            *exprs(
                "min(IF(step = 'click' AND time >= first_view, time, NULL)) AS click",
                "max(IF(step = 'add_to_cart', time, NULL)) AS last_cart",
                "max(IF(step = 'add_to_cart' AND time <= last_purchase, time, NULL)) AS last_paid_cart",
            )
        )
    )
    return (
        step_times.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(
            *exprs(
                "count(*) AS viewed",
                "count(click) AS clicked",
                "count_if(click <= last_cart) AS carted",
                "count_if(click <= last_paid_cart) AS purchased",
            )
        )
        .selectExpr("*", "purchased / viewed AS conversion")
    )


def find_abandoned_carts(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime,
    min_idle_time: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return cart items added at least ``min_idle_time`` before ``as_of`` and not removed or purchased since."""
    cart_events = (
        events.filter(all_not_null(*PAIR_KEYS))
        .filter(f"event_timestamp <= {timestamp(as_of)}")
        .filter("event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')")
    )
    return (
        first_per_group(cart_events, PAIR_KEYS, "event_timestamp DESC, event_id DESC")
        .filter(
            f"event_type = 'add_to_cart' AND event_timestamp <= {timestamp(as_of - min_idle_time)}"
        )
        .join(products.select("product_id", "stock"), "product_id", "left")
        .selectExpr(
            *PAIR_KEYS,
            "event_timestamp AS added_at",
            "coalesce(stock > 0, false) AS in_stock",
        )
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate them by session id and user, since users may share a session id.

    Distinct products use ``collect_set``, bounded by the catalog size, because a distinct count would add a shuffle.
    """
    first_event = (
        "min(struct(event_timestamp IS NULL, event_timestamp, event_id, device))"
    )
    return (
        events.filter("session_id <> ''")
        .distinct()
        .groupBy("session_id", "user_id")
        .agg(
            *exprs(
                "count(*) AS event_count",
                "CAST(size(collect_set(product_id)) AS BIGINT) AS product_count",
                "count_if(event_type = 'purchase') AS purchase_count",
                f"{first_event}.event_timestamp AS started_at",
                "max(event_timestamp) AS ended_at",
                f"{first_event}.device AS first_device",
            )
        )
    )
