"""Aggregate events into implicit feedback for training.

A *pair* is a user and a product that occur together in an event. Its *strength* is its event count.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shelfrank.functions.expressions import all_not_null, exprs

PAIR_KEYS = ["user_id", "product_id"]

# Weight per event type, reflecting how strongly it signals interest in a product.
INTENT_WEIGHTS = {
    "click": 2,
    "wishlist": 3,
    "add_to_cart": 4,
    "purchase": 8,
    "remove_from_cart": 0,
}


def get_distinct_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs, excluding null keys."""
    return events.filter(all_not_null(*PAIR_KEYS)).select(*PAIR_KEYS).distinct()


def pair_strengths(events: DataFrame) -> DataFrame:
    """Count events per pair as ``strength``, weighting all event types equally."""
    return (
        events.filter(all_not_null(*PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(*exprs("count(*) AS strength"))
    )


def compute_weighted_strengths(
    events: DataFrame, weights: Mapping[str, int], default_weight: int = 1
) -> DataFrame:
    """Return each pair's ``event_count`` and the sum of its event type weights as ``weighted_strength``."""
    weight_exprs = (
        when(col("event_type") == event_type, weight)
        for event_type, weight in weights.items()
    )
    total = F.sum(coalesce(*weight_exprs, lit(default_weight))).alias(
        "weighted_strength"
    )
    return (
        events.filter(all_not_null(*PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(expr("count(*) AS event_count"), total)
    )


def with_holdout(
    pairs: DataFrame, train_percent: int = 80, seed: int = 42
) -> DataFrame:
    """Add ``is_held_out`` from a seeded hash of the pair's keys, so the split stays stable as new data arrives."""
    digest = f"md5(concat_ws(':', user_id, product_id, '{seed:d}'))"
    hash_bucket = f"CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT) % 100"
    return pairs.withColumn("is_held_out", expr(f"{hash_bucket} >= {train_percent:d}"))


def compute_matrix_shape(events: DataFrame) -> DataFrame:
    """Return one row with the interaction matrix's exact size, density and max products per user, in a single scan."""
    has_keys = all_not_null(*PAIR_KEYS)
    pair_counts = events.groupBy(
        *(expr(f"IF({has_keys}, {key}, NULL) AS {key}") for key in PAIR_KEYS)
    ).count()
    marginals = pair_counts.groupingSets([["user_id"], ["product_id"]], *PAIR_KEYS).agg(
        *exprs(
            "count(*) AS pairs",
            "sum(count) AS events",
            "grouping(user_id) = 0 AS is_row",
        )
    )
    user_filter = "FILTER (WHERE user_id IS NOT NULL)"
    return marginals.selectExpr(
        "count(user_id) AS n_users",
        "count(product_id) AS n_products",
        f"coalesce(sum(pairs) {user_filter}, 0) AS n_pairs",
        f"coalesce(sum(events) {user_filter}, 0) AS total_strength",
        f"coalesce(max(pairs) {user_filter}, 0) AS max_products_per_user",
        f"try_divide(sum(pairs) {user_filter}, CAST(count(user_id) AS DOUBLE) * count(product_id)) AS density",
        "coalesce(sum(events) FILTER (WHERE is_row AND user_id IS NULL), 0) AS dropped_rows",
    )
