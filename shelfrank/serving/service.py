"""Serve a table of requests: scored recommendations for known users, a fallback for cold-start users."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfrank.functions.expressions import create_small_dataframe
from shelfrank.operators.checks import key_filter
from shelfrank.operators.skew import HotKeys, lookup_join
from shelfrank.serving.cache import RecommendationCache
from shelfrank.serving.popularity import get_most_popular
from shelfrank.training.model import Model

# A fallback is a list of (product id, score) pairs. The default tells the storefront to show its own selection.
Fallback = Sequence[tuple[int, float]]
PLACEHOLDER_FALLBACK: Fallback = ((9999, 0.0),)
FALLBACK_NOTE = "Cold-start fallback"


def popular_fallback(pairs: DataFrame) -> Fallback:
    """Build a fallback from the most popular products, scored by total interaction strength."""
    top_products = sorted(get_most_popular(pairs).collect())
    return [
        (row.product_id, float(row.total_strength)) for row in top_products
    ] or PLACEHOLDER_FALLBACK


def serve_requests(
    requests: DataFrame,
    model: Model,
    cache: RecommendationCache,
    now: datetime,
    fallback: Fallback = PLACEHOLDER_FALLBACK,
) -> DataFrame:
    """Return one row per request (request_id, user_id) and rank, with product_id, score and note.

    Each user is scored once regardless of request count, and is skipped while their cache entry is fresh.
    The fallback is never cached. For a small set of users, cache and model reads are pruned to those users.
    """
    user_filter = key_filter(requests, "user_id")
    model = model.for_users(requests, user_filter)
    cache = cache.for_users(requests, user_filter)
    cache.refresh(model, now)
    responses = with_recommendations(
        requests.select("request_id", "user_id"), cache.fresh(model, now), fallback
    )
    return responses.selectExpr("request_id", "user_id", "inline(items)", "note")


def serve_users(
    user_ids: Sequence[int],
    model: Model,
    cache: RecommendationCache,
    now: datetime,
    fallback: Fallback = PLACEHOLDER_FALLBACK,
) -> DataFrame:
    """Call ``serve_requests`` for a small list of users, assigning request ids starting at 1."""
    records = (
        {"request_id": request_id, "user_id": user_id}
        for request_id, user_id in enumerate(user_ids, start=1)
    )
    requests = create_small_dataframe(
        cache.table.spark, records, "request_id bigint, user_id bigint"
    )
    return serve_requests(requests, model, cache, now, fallback)


def with_recommendations(
    requests: DataFrame,
    entries: DataFrame,
    fallback: Fallback,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the user's cached ``items`` to each request, or the fallback items and a ``note`` on a cache miss."""
    return lookup_join(
        requests, entries.select("user_id", "items"), ["user_id"], hot=hot_keys
    ).selectExpr(
        *requests.columns,
        f"coalesce(items, {_fallback_items_sql(fallback)}) AS items",
        f"IF(items IS NULL, '{FALLBACK_NOTE}', NULL) AS note",
    )


def recommend_for_accounts(
    accounts: DataFrame, model: Model, fallback: Fallback = PLACEHOLDER_FALLBACK
) -> DataFrame:
    """Return the recommendations each account would be served: user_id, rec_rank, product_id, score and note."""
    cold_start_users = accounts.join(model.users, "user_id", "anti")
    fallbacks = cold_start_users.selectExpr(
        "user_id",
        f"inline({_fallback_items_sql(fallback)})",
        f"'{FALLBACK_NOTE}' AS note",
    )
    return (
        model.for_users(accounts)
        .recommend()
        .unionByName(fallbacks, allowMissingColumns=True)
    )


def _fallback_items_sql(fallback: Fallback) -> str:
    items = (
        f"struct({rank} AS rec_rank, {product_id:d}L AS product_id, {float(score)!r}D AS score)"
        for rank, (product_id, score) in enumerate(fallback, start=1)
    )
    return f"array({', '.join(items)})"
