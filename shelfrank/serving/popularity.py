"""Popularity-based recommendations, used as an evaluation baseline and a cold-start fallback."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr

from shelfrank.functions.expressions import exprs
from shelfrank.operators.baskets import per_user
from shelfrank.operators.checks import broadcast_if_small
from shelfrank.operators.ranking import add_row_numbers, top_n_global, top_n_per_group
from shelfrank.operators.skew import find_hot_keys, lookup_join
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.scratch import materialize
from shelfrank.training.evaluation import compute_ranking_metrics


def compute_product_popularity(pairs: DataFrame) -> DataFrame:
    """Compute ``total_strength`` and ``user_count`` for each product."""
    return pairs.groupBy("product_id").agg(
        *exprs("sum(strength) AS total_strength", "count(*) AS user_count")
    )


def get_most_popular(pairs: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Return the top products by total interaction strength, with their ``rec_rank``."""
    return top_n_global(
        compute_product_popularity(pairs),
        "total_strength",
        "product_id",
        count,
        "rec_rank",
    )


def recommend_popular_unseen(
    pairs: DataFrame, users: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the most popular products each user hasn't interacted with. ``users`` must be distinct.

    Products are ranked once. For a user with n seen products, only the top n + count ranks are needed, so the
    work per user scales with their interactions and avoids a cross join with the catalog.
    """
    ranking = _rank_by_popularity(pairs)
    seen_ranks = per_user(
        pairs.join(ranking, "product_id"), "collect_list(place) AS taken"
    )
    return (
        users.join(seen_ranks, "user_id", "left")
        .selectExpr(
            "user_id", "taken IS NULL AS is_cold", "coalesce(taken, array()) AS taken"
        )
        .selectExpr(
            "user_id",
            "is_cold",
            f"posexplode({_unseen_ranks_sql(count)}) AS (position, place)",
        )
        .join(ranking, "place")
        .selectExpr(
            "user_id",
            "position + 1 AS rec_rank",
            "product_id",
            "total_strength AS score",
            "is_cold",
        )
    )


def compute_baseline_metrics(
    split_pairs: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Compute ranking metrics for ``recommend_popular_unseen`` on the pairs marked ``is_held_out``."""
    ranked_pairs = split_pairs.join(
        _rank_by_popularity(split_pairs.filter("NOT is_held_out")), "product_id", "left"
    )
    # A product with no training pairs has no rank. It still counts as a target but can never be recommended.
    users = per_user(
        ranked_pairs,
        "collect_list(IF(is_held_out, NULL, place)) AS taken",
        "collect_list(IF(is_held_out, coalesce(place, -1), NULL)) AS targets",
    )
    return compute_ranking_metrics(
        users.selectExpr("targets", f"{_unseen_ranks_sql(count)} AS listed"), count
    )


def _rank_by_popularity(pairs: DataFrame) -> DataFrame:
    """Rank products by descending popularity, with the zero-based rank in ``place``."""
    ranking, product_count = add_row_numbers(
        compute_product_popularity(pairs),
        [desc("total_strength"), "product_id"],
        "place",
    )
    return broadcast_if_small(ranking, product_count)


def _unseen_ranks_sql(count: int) -> str:
    return f"slice(array_except(sequence(0L, size(taken) + {count - 1}), taken), 1, {count})"


def build_country_fallback(
    pairs: DataFrame, users: DataFrame, known_users: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """For ``users`` not in ``known_users``, recommend the top products in their country by user count.

    Users with a null country, or whose country has no list, fall back to the global list.
    """
    user_counts = (
        pairs.join(users.select("user_id", "country"), "user_id")
        .groupingSets(
            [["country", "product_id"], ["product_id"]], "country", "product_id"
        )
        .agg(*exprs("count(*) AS user_count", "grouping(country) = 1 AS is_global"))
        .filter("is_global OR country IS NOT NULL")
    )
    fallback_lists = materialize(
        top_n_per_group(
            user_counts, ["country"], "user_count DESC, product_id", count, "rec_rank"
        )
        .groupBy("country")
        .agg(*exprs("collect_list(struct(rec_rank, product_id, user_count)) AS items"))
    )
    global_items = fallback_lists.filter("country IS NULL").select("items").scalar()
    cold_start_users = users.select("user_id", "country").join(
        known_users, "user_id", "anti"
    )
    return (
        lookup_join(
            cold_start_users,
            fallback_lists,
            ["country"],
            hot=find_hot_keys(["country"], users),
        )
        .select(
            "user_id",
            coalesce("items", global_items).alias("items"),
            expr("IF(items IS NULL, 'global', 'country') AS list_source"),
        )
        .selectExpr("user_id", "inline(items)", "list_source")
    )
