"""Evaluate ranked recommendations against ground-truth interactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfrank.functions.expressions import exprs
from shelfrank.operators.baskets import per_user
from shelfrank.settings import LIST_LENGTH


def compute_ranking_metrics(
    users: DataFrame,
    k: int = LIST_LENGTH,
    *,
    by: Sequence[str] = (),
    catalog_size: int | None = None,
) -> DataFrame:
    """Compute top-``k`` metrics from each row's rank-ordered ``listed`` array and its distinct ``targets``.

    Only users with targets are evaluated. A user with T targets can have at most m = min(k, T) hits.
    Returns one row, or one per ``by`` group, with tested_users, hits and these metrics (null if no user is evaluated):

    - precision: hits / sum(m), so a perfect ranking scores 1; recall: hits / sum(T)
    - hit_rate: the fraction of users with at least one hit
    - map and ndcg: average precision and normalized discounted cumulative gain, averaged over users
    - auc, if ``catalog_size`` is set: the probability that a target outranks a non-target, with unlisted products tied
    """
    hit_ranks = (
        f"filter(sequence(1, {k}), r -> array_contains(targets, get(listed, r - 1)))"
    )
    user_hits = (
        users.filter("size(targets) > 0")
        .selectExpr(*by, "size(targets) AS wanted", f"{hit_ranks} AS ranks")
        .selectExpr("*", f"least(wanted, {k}) AS reachable", "size(ranks) AS found")
    )

    def sum_over_ranks(ranks: str, term: str) -> str:
        return f"aggregate(transform({ranks}, (r, earlier) -> {term}), 0D, (so_far, term) -> so_far + term)"

    dcg, ideal_dcg = (
        sum_over_ranks(ranks, "1 / log2(r + 1)")
        for ranks in ("ranks", "sequence(1, reachable)")
    )
    metrics = [
        "count(*) AS tested_users",
        "coalesce(sum(found), 0) AS hits",
        f"sum(found) / sum(reachable) AS precision_at_{k}",
        f"sum(found) / sum(wanted) AS recall_at_{k}",
        "avg(CAST(found > 0 AS INT)) AS hit_rate",
        f"avg({sum_over_ranks('ranks', '(earlier + 1) / r')} / reachable) AS map_at_{k}",
        f"avg({dcg} / {ideal_dcg}) AS ndcg_at_{k}",
    ]
    if catalog_size is not None:
        n_negatives = f"({catalog_size:d}L - wanted)"
        n_concordant = sum_over_ranks("ranks", f"{n_negatives} - (r - 1 - earlier)")
        n_tied = f"(wanted - found) * greatest({n_negatives} - ({k} - found), 0)"
        metrics.append(
            f"avg(try_divide({n_concordant} + {n_tied} / 2, wanted * {n_negatives})) AS auc_at_{k}"
        )
    return user_hits.groupBy(*by).agg(*exprs(*metrics))


def with_targets(recommendations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Collect each user's product ids from the distinct ``pairs`` as ``targets`` and left join the recommendations."""
    return per_user(pairs, "collect_list(product_id) AS targets").join(
        recommendations, "user_id", "left"
    )


def mark_hits(recommendations: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``is_hit``, true if the recommended user-product pair is in ``targets``, which must be distinct."""
    target_pairs = targets.selectExpr("user_id", "product_id", "true AS is_hit")
    joined = recommendations.join(target_pairs, ["user_id", "product_id"], "left")
    return joined.selectExpr(
        *recommendations.columns, "coalesce(is_hit, false) AS is_hit"
    )
