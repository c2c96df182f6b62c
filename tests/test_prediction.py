"""Tests for the purchase propensity model, user segmentation and the reranker."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from shelfrank.features.expected_sql import latest_features_sql
from shelfrank.features.view import USER_FEATURES
from shelfrank.prediction import queries
from shelfrank.prediction.propensity import purchase_propensity
from shelfrank.prediction.reranker import Reranker
from shelfrank.prediction.segments import segment_users
from shelfrank.settings import AS_OF
from shelfrank.sources.shop import SCHEMAS, Shop
from shelfrank.training.interactions import PAIR_KEYS, get_distinct_pairs
from shelfrank.training.model import ModelStore
from shelfrank.warehouse.staging import EVENTS
from tests.brute_force import area_under_curve
from tests.comparison import connect_duckdb
from tests.helpers import at, collect_sorted, table

DECEMBER = at("2023-12-01")
JANUARY = at("2024-01-01")


def get_labelled_features_at(data_dir: str, day: str):
    """Return the features valid at the start of `day`, labelled by whether the user ordered in the next 30 days."""
    statement = f"""
        SELECT *, EXISTS (FROM shop_orders o WHERE o.user_id = f.user_id AND purchase_date >= TIMESTAMP '{day}'
                          AND purchase_date < TIMESTAMP '{day}' + INTERVAL 30 DAY) AS purchased
        FROM ({latest_features_sql(day)}) f WHERE expires_at >= TIMESTAMP '{day}' ORDER BY user_id"""
    return connect_duckdb(data_dir).sql(statement).to_arrow_table().to_pandas()


def test_propensity_predicts_next_month_purchases(spark, medium_shop):
    scored_df = (
        queries.purchase_propensity(spark, medium_shop)
        .toArrow()
        .sort_by("user_id")
        .to_pandas()
    )
    expected_df = get_labelled_features_at(medium_shop, "2024-01-01")[
        ["user_id", "event_timestamp", "purchased"]
    ]
    assert (
        scored_df.drop(columns="probability").to_numpy().tolist()
        == expected_df.to_numpy().tolist()
    )
    assert (
        area_under_curve(
            scored_df.probability.to_numpy(), scored_df.purchased.to_numpy()
        )
        >= 0.7
    )


def test_future_orders_do_not_leak_into_propensity(spark, small_shop):
    shop = Shop(spark, small_shop)
    all_orders_scores, past_orders_scores = (
        dict(
            collect_sorted(
                purchase_propensity(shop.feature_history, orders_df, DECEMBER, JANUARY),
                "user_id",
                "probability",
            )
        )
        for orders_df in (shop.orders, shop.orders.where("year(purchase_date) < 2024"))
    )
    assert all_orders_scores == pytest.approx(past_orders_scores)
    with pytest.raises(ValueError, match="would know the future"):
        purchase_propensity(
            shop.feature_history, shop.orders, at("2023-12-15"), JANUARY
        )


def test_segmentation_converges_to_compact_clusters(spark, medium_shop):
    users_df = get_labelled_features_at(medium_shop, "2024-01-31")
    user_ids, segments = np.array(
        collect_sorted(queries.user_segments(spark, medium_shop), "user_id", "segment")
    ).T
    points = np.log1p(
        users_df[list(USER_FEATURES.features)].to_numpy(float).clip(min=0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert user_ids.tolist() == users_df.user_id.tolist()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.33 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_users_with_identical_features_share_a_segment(spark, kinds):
    rows = [
        (user, None, user % kinds, 7, -1, None, Decimal(1), AS_OF) for user in range(30)
    ]
    segments = segment_users(
        table(spark, SCHEMAS["feature_history"], rows), AS_OF
    ).collect()
    assert len({(row.user_id % kinds, row.segment) for row in segments}) == kinds
    assert len({row.segment for row in segments}) == kinds


def test_reranking_improves_recall_of_future_purchases(spark, medium_shop):
    shop = Shop(spark, medium_shop)
    cutoff = at("2024-01-19")
    events_df = EVENTS.select(shop.events)
    model = ModelStore(shop).served()
    reranker = Reranker(
        events_df, shop.products, shop.feature_history, period=timedelta(days=9)
    )
    reranked = set(
        collect_sorted(reranker.rerank(model, shop.requests, cutoff), *PAIR_KEYS)
    )

    user_ids = {user for user, _ in reranked}
    baseline = {
        pair
        for pair in collect_sorted(model.recommend(), *PAIR_KEYS)
        if pair[0] in user_ids
    }
    purchases = set(
        collect_sorted(
            get_distinct_pairs(
                events_df.where(
                    f"event_type = 'purchase' AND event_timestamp >= '{cutoff}'"
                )
            )
        )
    )
    candidates = {
        pair
        for pair in collect_sorted(model.recommend(reranker.candidates), *PAIR_KEYS)
        if pair[0] in user_ids
    }
    assert reranked <= candidates
    assert len(reranked) == sum(
        min(10, count) for count in Counter(user for user, _ in candidates).values()
    )
    assert len(reranked & purchases) > len(baseline & purchases)
