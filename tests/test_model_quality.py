"""Validate queries with no SQL equivalent against dense linear algebra, exact counts or held-out data."""

from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from shelfrank.catalog import discover_queries
from shelfrank.serving.expected_sql import SERVED_LISTS
from shelfrank.training.expected_sql import PAIRS
from tests import brute_force
from tests.comparison import connect_duckdb

PAIR_KEYS = ["user_id", "product_id"]


class ShopSnapshot:
    """Expose a shop's tables, served model and query results as pandas DataFrames."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._duckdb = connect_duckdb(folder)

    def result(self, query_name: str) -> pd.DataFrame:
        return (
            discover_queries()[query_name](self._spark, self._folder)
            .toArrow()
            .to_pandas()
        )

    def sql(self, statement: str) -> pd.DataFrame:
        return (
            self._duckdb.sql(f"WITH {PAIRS}, {SERVED_LISTS} {statement}")
            .to_arrow_table()
            .to_pandas()
        )

    @cached_property
    def pairs(self) -> pd.DataFrame:
        return self.sql("FROM pairs")

    @cached_property
    def strengths(self) -> pd.DataFrame:
        return self.pairs.pivot(
            index="user_id", columns="product_id", values="strength"
        ).fillna(0)

    @cached_property
    def served_products(self) -> pd.DataFrame:
        served_sql = (
            "FROM model_products JOIN finished USING (run_id) WHERE recency = 1"
        )
        return self.sql(
            f"{served_sql} AND product_id IS NOT NULL ORDER BY product_code"
        )

    @cached_property
    def served_strengths(self) -> pd.DataFrame:
        aligned_df = self.strengths.reindex(
            columns=self.served_products.product_id, fill_value=0
        )
        return aligned_df[aligned_df.any(axis=1)]


@pytest.fixture(scope="module")
def medium(spark, medium_shop):
    return ShopSnapshot(spark, medium_shop)


@pytest.fixture(scope="module", params=["medium_shop", "odd_shop"])
def any_shop(spark, request):
    return ShopSnapshot(spark, request.getfixturevalue(request.param))


def stack_vectors(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(float)


def pairwise_cosines(vectors: pd.Series) -> np.ndarray:
    """Return the cosine similarity matrix, with -inf on the diagonal to exclude self-matches."""
    normalized = stack_vectors(vectors) / np.linalg.norm(
        stack_vectors(vectors), axis=1, keepdims=True
    )
    return np.where(np.eye(len(normalized)), -np.inf, normalized @ normalized.T)


def assert_ranked(
    df: pd.DataFrame, rank_col="rec_rank", item_col="product_id", score_col="score"
):
    per_user = df.sort_values(["user_id", rank_col]).groupby("user_id")
    assert (per_user.cumcount() + 1).eq(df[rank_col]).all()
    assert (
        np.isfinite(df[score_col]).all() and not (per_user[score_col].diff() > 0).any()
    )
    assert not df.duplicated(["user_id", item_col]).any()


def assert_beats_popularity(
    recs_df: pd.DataFrame, train_df: pd.DataFrame, test_df: pd.DataFrame
):
    relevant_pairs = set(zip(test_df.user_id, test_df.product_id))
    popular_ids = (
        train_df.groupby("product_id")
        .strength.sum()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_hits = sum(
        (user, product) in relevant_pairs
        for user, seen_ids in train_df.groupby("user_id").product_id
        for product in popular_ids[~popular_ids.isin(seen_ids)][:10]
    )
    assert_ranked(recs_df)
    assert (
        set(recs_df.user_id) == set(train_df.user_id)
        and recs_df.merge(train_df, on=PAIR_KEYS).empty
    )
    assert recs_df.is_hit.tolist() == [
        pair in relevant_pairs for pair in zip(recs_df.user_id, recs_df.product_id)
    ]
    assert recs_df.is_hit.sum() >= 1.3 * baseline_hits


def test_als_beats_popularity_on_holdout(medium):
    train_df = medium.pairs[~medium.pairs.is_held_out]
    test_df = medium.pairs[medium.pairs.is_held_out]
    assert_beats_popularity(
        medium.result("als_holdout_recommendations"), train_df, test_df
    )


def test_als_beats_popularity_on_next_week_backtest(medium):
    pairs_df = medium.sql(
        """SELECT user_id, product_id, event_time < TIMESTAMP '2024-01-24' AS is_past, count(*) AS strength
           FROM shop_events SEMI JOIN pairs USING (user_id, product_id) WHERE event_time IS NOT NULL GROUP BY ALL"""
    )
    assert_beats_popularity(
        medium.result("als_time_backtest"),
        pairs_df[pairs_df.is_past],
        pairs_df[~pairs_df.is_past],
    )


def test_als_beats_popularity_on_all_ranking_metrics(medium):
    model = medium.result("als_ranking_metrics").iloc[0]
    baseline = medium.result("popularity_ranking_metrics").iloc[0]
    assert model.tested_users == baseline.pop("tested_users")
    assert (model[baseline.index] > baseline).all() and model.auc_at_10 > 0.5


def test_best_hyperparameters_beat_popularity(medium):
    trials_df = medium.result("als_parameter_search")
    (best_precision,) = trials_df[trials_df.is_best].precision_at_10
    assert len(trials_df) == 4 and best_precision == trials_df.precision_at_10.max()
    assert (
        best_precision
        >= 1.3 * medium.result("popularity_ranking_metrics").precision_at_10[0]
    )


def test_exported_factors_cluster_by_category(medium):
    factors_df = medium.result("als_factor_export")
    users_df, products_df = (
        factors_df[factors_df.entity == entity].sort_values("entity_id")
        for entity in ("user", "product")
    )
    scores = stack_vectors(users_df.factors) @ stack_vectors(products_df.factors).T
    observed = medium.strengths.to_numpy() > 0
    assert (users_df.pair_count == observed.sum(axis=1)).all() and (
        products_df.pair_count == observed.sum(axis=0)
    ).all()
    assert (
        stack_vectors(factors_df.factors).any(axis=1).all()
        and scores[observed].mean() > scores[~observed].mean()
    )

    frequent_df = products_df[
        (products_df.pair_count >= 20) & products_df.category.notna()
    ]
    categories = frequent_df.category.to_numpy()
    neighbor_indices = np.argsort(pairwise_cosines(frequent_df.factors))[:, -10:]
    assert (categories[neighbor_indices] == categories[:, None]).mean() > 0.6


def test_refreshed_recommendations_reflect_brand_affinity(medium):
    responses_df = medium.result("recommendation_refresh")
    brands_df = medium.sql("SELECT product_id, brand FROM shop_products")
    recs_df = responses_df[responses_df.note.isna()]
    user_brands_df = medium.pairs.merge(brands_df.dropna())[
        ["user_id", "brand"]
    ].drop_duplicates()
    assert_ranked(responses_df)
    assert len(recs_df.merge(brands_df).merge(user_brands_df)) > len(recs_df) / 2


def test_continued_training_loss_matches_brute_force(any_shop):
    report_df = any_shop.result("als_continue_training")
    strengths = any_shop.served_strengths.to_numpy()
    product_factors = stack_vectors(any_shop.served_products.factors)
    assert report_df.sweep.tolist() == [1, 2, 3, 4, 5]
    for row in report_df.itertuples():
        _, product_factors, loss = brute_force.sweep(strengths, product_factors, 0.1)
        assert (row.loss, row.n_users, row.n_products) == (
            pytest.approx(loss, rel=1e-8),
            *strengths.shape,
        )


def test_new_user_fold_in_matches_brute_force(any_shop):
    new_users_df = any_shop.served_strengths.drop(
        any_shop.sql("FROM known_users").user_id, errors="ignore"
    )
    product_factors = stack_vectors(any_shop.served_products.factors)
    scores = (
        brute_force.solve_factors(new_users_df.to_numpy(), product_factors, 0.1)
        @ product_factors.T
    )
    unseen = (new_users_df + scores).where(new_users_df == 0).stack()

    recs_df = any_shop.result("als_fold_in").sort_values(["user_id", "rec_rank"])
    assert_ranked(recs_df)
    assert recs_df.score.to_numpy() == pytest.approx(
        unseen.groupby("user_id").nlargest(10).to_numpy(), rel=1e-8
    )
    assert recs_df.score.to_numpy() == pytest.approx(
        unseen[pd.MultiIndex.from_frame(recs_df[PAIR_KEYS])].to_numpy(), rel=1e-8
    )


def test_random_walk_converges_to_stationary_distribution(any_shop):
    ranked_df = any_shop.result("product_graph_rank").sort_values("product_id")
    adjacency = any_shop.strengths.to_numpy() > 0
    assert ranked_df.score.to_numpy() == pytest.approx(
        brute_force.compute_stationary_distribution(adjacency), rel=1e-7
    )
    assert (ranked_df.user_count == adjacency.sum(axis=0)).all()


def test_approx_recommendations_have_high_recall(any_shop):
    recs_df = any_shop.result("approx_recommendations")
    exact_df = any_shop.sql("""SELECT user_id, product_id, score AS true_score,
                  rank() OVER (PARTITION BY user_id ORDER BY score DESC) AS place
           FROM scores WHERE product_id IS NOT NULL""")
    joined_df = recs_df.merge(exact_df, how="left")
    assert_ranked(recs_df)
    assert (
        recs_df.groupby("user_id")
        .size()
        .equals(exact_df.groupby("user_id").size().clip(upper=10))
    )
    assert joined_df.score.to_numpy() == pytest.approx(joined_df.true_score.to_numpy())
    assert (joined_df.place <= 10).mean() >= 0.9


def test_approx_similar_users_are_close_to_exact_nearest_neighbors(any_shop):
    users_df = any_shop.sql(
        "FROM known_users WHERE list_dot_product(factors, factors) > 0"
    ).set_index("user_id")
    result_df = any_shop.result("approx_similar_users")
    cosines = pairwise_cosines(users_df.factors)
    k = min(10, len(users_df) - 1)
    assert_ranked(result_df, "neighbor_rank", "neighbor_id", "similarity")
    assert result_df.groupby("user_id").size().tolist() == [k] * len(users_df)
    true_similarity = cosines[
        users_df.index.get_indexer(result_df.user_id),
        users_df.index.get_indexer(result_df.neighbor_id),
    ]
    assert result_df.similarity.to_numpy() == pytest.approx(true_similarity)
    assert result_df.similarity.mean() >= np.sort(cosines)[:, -k:].mean() - 0.05


def test_reach_is_estimated_within_five_percent(any_shop):
    events_df = any_shop.sql(
        "SELECT user_id, product_id, CAST(event_time AS DATE) AS day FROM shop_events"
    ).dropna()
    reach_df = any_shop.result("approx_daily_reach")
    assert (
        dict(zip(reach_df.event_date, reach_df.event_count))
        == events_df.day.value_counts().to_dict()
    )
    for row in reach_df.itertuples():
        week_df = events_df[
            events_df.day.between(row.event_date - pd.Timedelta(days=6), row.event_date)
        ]
        exact = (
            week_df[week_df.day == row.event_date].user_id.nunique(),
            *week_df[PAIR_KEYS].nunique(),
            week_df.groupby(PAIR_KEYS).ngroups,
        )
        assert (
            row.daily_users,
            row.users_7d,
            row.products_7d,
            row.pairs_7d,
        ) == pytest.approx(exact, rel=0.05, abs=2)


def test_finds_all_heavy_hitters(any_shop):
    report_df = any_shop.result("approx_heavy_hitters")
    for entity in ("user", "product"):
        counts = any_shop.sql(
            f"SELECT {entity}_id AS id FROM shop_events WHERE id IS NOT NULL"
        ).id.value_counts()
        result_df = report_df[report_df.entity == entity].set_index("entity_id")
        total = counts.sum()
        assert (
            set(counts.index[counts >= 0.005 * total])
            <= set(result_df.index)
            <= set(counts.index[counts >= 0.0025 * total])
        )
        assert (result_df.total_rows == total).all()
        assert (
            result_df.estimated_rows - counts[result_df.index]
        ).abs().max() <= 0.001 * total


@pytest.mark.parametrize(
    "query",
    [
        "als_holdout_recommendations",
        "als_factor_export",
        "als_fold_in",
        "approx_recommendations",
        "approx_similar_users",
        "approx_daily_reach",
        "approx_heavy_hitters",
        "product_graph_rank",
        "purchase_propensity",
        "recommendation_reranker",
        "user_segments",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert ShopSnapshot(spark, empty_shop).result(query).empty
