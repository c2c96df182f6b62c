"""Monitoring for stored user features: freshness, drift and quantiles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfrank.features.view import USER_FEATURES
from shelfrank.functions.expressions import exprs
from shelfrank.functions.times import MICROS_PER_DAY, micros, micros_between, timestamp
from shelfrank.operators.ranking import add_row_numbers


def freshness_by_country(
    users_df: DataFrame, history_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Count users with fresh, expired or missing features at ``as_of``, by country."""
    as_of_expr = timestamp(as_of)
    ttl_micros = micros(USER_FEATURES.lifetime)
    feature_ages_df = (
        history_df.filter(f"event_timestamp <= {as_of_expr}")
        .groupBy("user_id")
        .agg(
            *exprs(
                f"{micros_between('max(event_timestamp)', as_of_expr)} AS feature_age"
            )
        )
    )
    return (
        users_df.join(feature_ages_df, "user_id", "left")
        .groupBy("country")
        .agg(
            *exprs(
                "count(*) AS user_count",
                f"count_if(feature_age <= {ttl_micros}) AS fresh_users",
                f"count_if(feature_age > {ttl_micros}) AS expired_users",
                "count_if(feature_age IS NULL) AS missing_users",
                f"avg(feature_age / {MICROS_PER_DAY}) FILTER (WHERE feature_age <= {ttl_micros}) AS mean_age_days",
            )
        )
    )


def drift_between_builds(
    history_df: DataFrame, bin_edges: Sequence[int] = (0, 2, 5, 10)
) -> DataFrame:
    """Compute each build's feature means and its total variation distance from the previous build.

    The distance compares user distributions binned by weekly interactions; ``bin_edges`` are inclusive upper bounds.
    """
    bins = range(len(bin_edges) + 1)
    bin_index_expr = " + ".join(
        f"CAST(count_interactions_last_7_days > {edge} AS INT)" for edge in bin_edges
    )
    stats_df = (
        _deduplicate_history(history_df)
        .groupBy("event_timestamp")
        .agg(
            *exprs(
                "count(*) AS user_count",
                "avg(count_interactions_last_7_days) AS mean_interactions",
                "avg(count_clicks_last_7_days) AS mean_clicks",
                "avg(count_purchases_last_7_days) AS mean_purchases",
                "CAST(sum(avg_daily_session_duration_minutes) AS DOUBLE) / count(*) AS mean_session_minutes",
                f"array({', '.join(f'count_if({bin_index_expr} = {i}) / count(*)' for i in bins)}) AS shares",
            )
        )
    )
    numbered_df, _ = add_row_numbers(stats_df, ["event_timestamp"], "build")
    prev_df = numbered_df.selectExpr("build + 1 AS build", "shares AS earlier")
    l1_expr = " + ".join(f"abs(shares[{i}] - earlier[{i}])" for i in bins)
    return numbered_df.join(prev_df, "build", "left").selectExpr(
        *stats_df.columns[:-1], f"({l1_expr}) / 2 AS drift"
    )


def feature_quantiles(
    history_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each feature's percentiles across all builds, with a rank error of at most 1/``accuracy``."""
    fractions_expr = (
        f"array({', '.join(str(percentile / 100) for percentile in percentiles)})"
    )
    map_entries = ", ".join(
        f"'{name}', percentile_approx(CAST({name} AS DOUBLE), {fractions_expr}, {accuracy})"
        for name in USER_FEATURES.features
    )
    return (
        _deduplicate_history(history_df)
        .selectExpr("count(*) AS row_count", f"map({map_entries}) AS sketches")
        .selectExpr("row_count", "explode(sketches) AS (feature_name, estimates)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "feature_name",
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            "row_count",
            "estimate",
        )
    )


def _deduplicate_history(history_df: DataFrame) -> DataFrame:
    return history_df.select(
        "user_id", "event_timestamp", *USER_FEATURES.features
    ).distinct()
