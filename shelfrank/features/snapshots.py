"""Historical daily snapshots of user features for point-in-time retrieval."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from shelfrank.functions.expressions import exprs
from shelfrank.functions.times import interval, timestamp
from shelfrank.settings import RECENT_PERIOD
from shelfrank.sources.tables import Table
from shelfrank.warehouse.user_features import (
    ACTIVITY_COUNTS,
    SESSION_MICROS,
    activity_count_exprs,
    mean_session_minutes,
)


def daily_snapshots(
    users_df: DataFrame, events_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute every user's features at each midnight from ``start`` through ``end``, using strictly earlier events.

    Events are scanned once, regardless of the range, and aggregated to one row per user and day. A sliding
    window then runs over those rows, so its size is bounded by the number of days, not the user's event count.
    """
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start on {start}")
    daily_activity_df = (
        events_df.filter(
            f"user_id IS NOT NULL AND event_timestamp < {timestamp(datetime.combine(end, time.min))}"
        )
        .groupBy("user_id", expr("unix_date(CAST(event_timestamp AS DATE)) AS day"))
        .agg(*exprs(f"{SESSION_MICROS} AS span", *activity_count_exprs()))
    )
    # To keep the shuffle small, repartition each user as one row with a null day, then explode it into snapshot days.
    days_expr = f"sequence(unix_date(DATE '{start}'), unix_date(DATE '{end}'))"
    user_days_df = (
        daily_activity_df.unionByName(
            users_df.select("user_id"), allowMissingColumns=True
        )
        .repartition("user_id")
        .selectExpr(
            "user_id",
            "span",
            *ACTIVITY_COUNTS,
            f"explode(IF(day IS NULL, {days_expr}, array(day))) AS day",
        )
    )

    def lookback_window(days: int | str) -> str:
        return f"OVER (PARTITION BY user_id ORDER BY day RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"

    rolling_totals_df = user_days_df.selectExpr(
        "user_id",
        "day",
        "span IS NULL AS is_snapshot",
        *(
            f"coalesce(sum({name}) {lookback_window(RECENT_PERIOD.days)}, 0) AS {name}"
            for name in ACTIVITY_COUNTS
        ),
        f"sum(span) {lookback_window('UNBOUNDED')} AS total_span",
        f"count(span) {lookback_window('UNBOUNDED')} AS days",
    )
    return rolling_totals_df.filter("is_snapshot").selectExpr(
        "user_id",
        "CAST(date_from_unix_date(day) AS TIMESTAMP_NTZ) AS event_timestamp",
        *ACTIVITY_COUNTS,
        mean_session_minutes("total_span", "days"),
    )


def backfill(
    table: Table, users_df: DataFrame, events_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Write snapshots for a date range, overwriting only those partitions, and return the full history."""
    dates = [
        str(start + timedelta(days=offset)) for offset in range((end - start).days + 1)
    ]
    table.replace_partitions(
        daily_snapshots(users_df, events_df, start, end),
        to_date("event_timestamp"),
        dates,
    )
    return table.read()


def late_data_skew(raw_events_df: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Find the users and cutoffs whose backfilled seven-day count includes events not received before the cutoff."""
    return (
        raw_events_df.filter("user_id IS NOT NULL")
        .filter(
            f"event_time >= {timestamp(min(cutoffs) - RECENT_PERIOD)} AND event_time < {timestamp(max(cutoffs))}"
        )
        .withColumn(
            "cutoff",
            expr(f"explode(array({', '.join(map(timestamp, sorted(set(cutoffs))))}))"),
        )
        .filter(
            f"event_time >= cutoff - {interval(RECENT_PERIOD)} AND event_time < cutoff"
        )
        .groupBy("user_id", "cutoff")
        .agg(
            *exprs(
                "count_if(received_at < cutoff) AS live_count",
                "count(*) AS final_count",
                "count_if(received_at >= cutoff AND event_type = 'purchase') AS missed_purchases",
            )
        )
        .filter("live_count <> final_count")
    )
