"""The user feature mart and its underlying metrics.

A *daily session* runs from a user's first event to their last event of a calendar day. Its duration is capped
so that separate morning and evening visits don't count as one long session.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.expressions import all_not_null, exprs
from shelfrank.functions.times import (
    MICROS_PER_MINUTE,
    micros,
    micros_between,
    timestamp,
)
from shelfrank.settings import DAILY_SESSION_CAP, RECENT_PERIOD

# Maps each activity count column to the SQL predicate for the events it counts.
ACTIVITY_COUNTS = {
    "count_interactions_last_7_days": "true",
    "count_clicks_last_7_days": "event_type = 'click'",
    "count_purchases_last_7_days": "event_type = 'purchase'",
}
SESSION_MINUTES = "avg_daily_session_duration_minutes"

_DAY_SPAN = micros_between("min(event_timestamp)", "max(event_timestamp)")
SESSION_MICROS = f"least({_DAY_SPAN}, {micros(DAILY_SESSION_CAP)})"


def activity_count_exprs(condition: str = "true") -> list[str]:
    """Return SQL aggregates for the three activity counts, restricted to events matching ``condition``."""
    return [
        f"count_if({condition} AND {predicate}) AS {name}"
        for name, predicate in ACTIVITY_COUNTS.items()
    ]


def mean_session_minutes(total_micros: str, days: str) -> str:
    """Return SQL for the mean daily session duration in decimal minutes, or 0.00 if there are no active days.

    Uses integer arithmetic for exact half-up rounding.
    """
    hundredth = MICROS_PER_MINUTE // 100
    mean_hundredths = f"({total_micros} + {days} * {hundredth // 2}) DIV nullif({days} * {hundredth}, 0)"
    return f"CAST(coalesce({mean_hundredths}, 0) * 0.01 AS DECIMAL(10, 2)) AS {SESSION_MINUTES}"


def _is_recent(as_of: datetime) -> str:
    return f"event_timestamp >= {timestamp(as_of - RECENT_PERIOD)}"


def _most_frequent_category(count_col: str) -> str:
    return f"min(IF(category IS NOT NULL AND {count_col} > 0, struct(-{count_col}, category), NULL)).category"


def user_features(
    fact_df: DataFrame, accounts_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one feature row per account, with ``as_of`` as the event timestamp.

    The count window starts seven days before ``as_of`` and has no upper bound; use ``features.snapshots`` for
    point-in-time features. The favorite category covers all time despite its column name, which downstream
    consumers depend on.

    A single scan pre-aggregates the events by (user, day) and by (user, category) before any shuffle.
    """
    events_df = fact_df.filter("user_id IS NOT NULL").withColumn(
        "day", expr("CAST(event_timestamp AS DATE)")
    )
    agg_df = events_df.groupingSets(
        [["user_id", "day"], ["user_id", "category"]], "user_id", "day", "category"
    ).agg(
        *exprs(
            "count(*) AS events",
            f"{SESSION_MICROS} AS span",
            *activity_count_exprs(_is_recent(as_of)),
        )
    )
    per_user_df = agg_df.groupBy("user_id").agg(
        *exprs(
            *(
                f"sum({name}) FILTER (WHERE day IS NOT NULL) AS {name}"
                for name in (*ACTIVITY_COUNTS, "span")
            ),
            "count(day) AS days",
            f"{_most_frequent_category('events')} AS favorite",
        )
    )
    return accounts_df.join(per_user_df, "user_id", "left").selectExpr(
        "user_id",
        "country",
        *(f"coalesce({name}, 0) AS {name}" for name in ACTIVITY_COUNTS),
        "favorite AS favorite_category_last_7_days",
        mean_session_minutes("span", "days"),
        f"{timestamp(as_of)} AS event_timestamp",
    )


def compute_daily_sessions(events_df: DataFrame) -> DataFrame:
    """Return one row per user and active day, with the daily session duration."""
    return (
        events_df.filter(all_not_null("user_id", "event_timestamp"))
        .groupBy("user_id", expr("CAST(event_timestamp AS DATE) AS event_date"))
        .agg(
            *exprs(
                "count(*) AS event_count",
                "min(event_timestamp) AS first_event",
                "max(event_timestamp) AS last_event",
                f"{SESSION_MICROS} / {MICROS_PER_MINUTE} AS session_minutes",
                f"{_DAY_SPAN} > {micros(DAILY_SESSION_CAP)} AS is_capped",
            )
        )
    )


def compute_favorite_categories(fact_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's most frequent category over all time and over the last seven days.

    Ties are broken by category in ascending order.
    """
    per_category_df = (
        fact_df.filter(all_not_null("user_id", "category"))
        .groupBy("user_id", "category")
        .agg(*exprs("count(*) AS events", f"count_if({_is_recent(as_of)}) AS recent"))
    )
    return per_category_df.groupBy("user_id").agg(
        *exprs(
            f"{_most_frequent_category('events')} AS favorite_all_time",
            f"{_most_frequent_category('recent')} AS favorite_7d",
            "max(recent) AS favorite_7d_events",
        )
    )
