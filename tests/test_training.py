"""Tests for training artifacts, run records, resuming after failures, and ranking metrics."""

import math
from dataclasses import replace

import numpy as np
import pytest

from shelfrank.features.online import OnlineTable
from shelfrank.features.view import USER_FEATURES
from shelfrank.plans.refresh import refresh_recommendations
from shelfrank.plans.warehouse import build_warehouse
from shelfrank.settings import AS_OF
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.shop import Shop
from shelfrank.training.als import AlsParams, fit
from shelfrank.training.evaluation import compute_ranking_metrics
from shelfrank.training.experiments import ParameterSearch
from shelfrank.training.interactions import pair_strengths
from shelfrank.training.matrix import InteractionMatrix
from shelfrank.training.model import ModelStore, NoFinishedRunError
from shelfrank.training.registry import Registry, Run
from shelfrank.training.run import train
from shelfrank.training.warm_start import continue_training
from tests.brute_force import area_under_curve
from tests.helpers import collect_sorted, stopped_before, table

FAST_ALS_PARAMS = AlsParams(factors=3, iterations=2)


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path / "registry"))


@pytest.fixture
def shop(spark, odd_shop):
    return Shop(spark, odd_shop)


def test_ranking_metrics_match_hand_computed_values(spark):
    users = [([1, 2], [1, 5, 6]), ([3, 4], [4]), ([7, 8], [])]
    metrics_df = compute_ranking_metrics(
        table(spark, "listed array<int>, targets array<int>", users), 2, catalog_size=10
    )

    def compute_auc(recommended, targets):
        scores = np.array(
            [
                2 - recommended.index(product) if product in recommended else 0
                for product in range(10)
            ]
        )
        return area_under_curve(scores, np.isin(range(10), targets))

    rank_2_discount = 1 / math.log2(3)
    assert metrics_df.first().asDict() == pytest.approx(
        {
            "tested_users": 2,
            "hits": 2,
            "precision_at_2": 2 / 3,
            "recall_at_2": 2 / 4,
            "hit_rate": 1,
            "map_at_2": 0.5,
            "ndcg_at_2": (1 / (1 + rank_2_discount) + rank_2_discount) / 2,
            "auc_at_2": (compute_auc(*users[0]) + compute_auc(*users[1])) / 2,
        }
    )


def test_fit_is_independent_of_partitioning(shop):
    pairs_df = pair_strengths(shop.events)
    assert collect_sorted(fit(pairs_df, FAST_ALS_PARAMS).products) == collect_sorted(
        fit(pairs_df.repartition(7), FAST_ALS_PARAMS).products
    )


def test_isolated_pair_factors_do_not_underflow_in_float32(spark):
    connected_pairs = [
        (user, product, 5)
        for user in range(200)
        for product in range(30)
        if (user + product) % 3
    ]
    pairs_df = table(
        spark,
        "user_id bigint, product_id bigint, strength bigint",
        [*connected_pairs, (-1, -1, 1)],
    )
    model = fit(pairs_df, AlsParams(factors=2))
    isolated_user_df = model.users.where("user_id = -1").select("factors")
    assert 0 < np.abs(isolated_user_df.first()[0]).max() < 1e-46
    for factors_df in (model.narrowed().users, model.narrowed().products):
        assert all(
            np.linalg.norm(np.float32(vector)) > 0
            for (vector,) in collect_sorted(factors_df, "factors")
        )


def test_run_metrics_are_reproducible_from_saved_artifacts(spark, small_shop, registry):
    summary = train(
        Shop(spark, small_shop).events, registry, Run("als", FAST_ALS_PARAMS)
    ).first()
    matrix = InteractionMatrix(spark, registry.folder_of(summary.run_id))
    model = registry.served()
    assert (summary.status, model.run_id) == ("FINISHED", summary.run_id)
    assert matrix.shape() == (summary.n_users, summary.n_products)

    cells = matrix.cells().toPandas()
    train_mask, holdout_mask = np.zeros((2, *matrix.shape()), dtype=bool)
    train_mask[cells.user_code, cells.product_code] = ~cells.is_held_out
    holdout_mask[cells.user_code, cells.product_code] = cells.is_held_out
    _, user_factors, seen_codes = zip(
        *collect_sorted(model.users, "user_id", "factors", "seen_codes")
    )
    _, product_factors = zip(*collect_sorted(model.products, "product_code", "factors"))
    scores = np.where(
        train_mask, -np.inf, np.array(user_factors) @ np.array(product_factors).T
    )
    hits = np.take_along_axis(
        holdout_mask, np.argsort(-scores, kind="stable")[:, :10], axis=1
    ).sum()

    assert (summary.n_pairs, summary.n_held_out) == (len(cells), holdout_mask.sum())
    assert summary.precision_at_10 == pytest.approx(
        hits / np.minimum(holdout_mask.sum(axis=1), 10).sum()
    )
    assert summary.recall_at_10 == pytest.approx(hits / holdout_mask.sum())
    assert list(seen_codes) == [
        np.flatnonzero(row).tolist() for row in train_mask | holdout_mask
    ]
    assert (
        registry.artifact(summary.run_id, "first_user_recommendations").read().count()
        == 10
    )


def test_run_with_missing_artifacts_is_never_served(shop, registry):
    with stopped_before("model_products"):
        train(shop.events, registry, Run("als", FAST_ALS_PARAMS))
    assert collect_sorted(registry.runs(), "status") == [("FAILED",)]
    with pytest.raises(NoFinishedRunError, match="'als' has no finished run"):
        registry.served()


def test_training_handles_empty_input(spark, empty_shop, registry):
    summary_df = train(
        Shop(spark, empty_shop).events, registry, Run("als", FAST_ALS_PARAMS)
    )
    assert collect_sorted(summary_df, "status", "n_pairs", "precision_at_10") == [
        ("FINISHED", 0, None)
    ]


def test_warm_start_resumes_after_last_completed_sweep(spark, shop, registry, tmp_path):
    model = ModelStore(shop).served()
    pairs_df = pair_strengths(shop.events)
    uninterrupted_df = continue_training(
        model, pairs_df, Registry(spark, str(tmp_path / "other")), sweeps=3
    )
    with stopped_before("sweeps/versions/000000000003"):
        continue_training(model, pairs_df, registry, sweeps=3)
    ((run_id,),) = collect_sorted(registry.runs(), "run_id")
    completed_folders = registry.artifact(run_id, "sweeps").folders()

    resumed_df = continue_training(model, pairs_df, registry, sweeps=3)
    assert np.array(collect_sorted(resumed_df)) == pytest.approx(
        np.array(collect_sorted(uninterrupted_df)), rel=1e-5
    )
    assert registry.artifact(run_id, "sweeps").folders()[:2] == completed_folders
    assert collect_sorted(registry.runs(), "run_id", "status", "parent_run_id") == [
        (run_id, "FINISHED", model.run_id)
    ]


def test_resumed_search_skips_completed_trials(shop, registry):
    ParameterSearch(registry, "search", [FAST_ALS_PARAMS]).run(shop.events)
    (first_record,) = registry.runs().collect()
    search = ParameterSearch(
        registry, "search", [FAST_ALS_PARAMS, replace(FAST_ALS_PARAMS, factors=2)]
    )
    results = search.run(shop.events).collect()

    assert first_record in registry.runs().collect()
    best = max(results, key=lambda row: (row.precision_at_10, -row.factors))
    assert [row for row in results if row.is_best] == [best] and len(results) == 2
    assert len(search.best_model().products.first().factors) == best.factors


def test_completed_search_refits_on_new_events(shop, registry):
    first, second = (
        ParameterSearch(registry, "search", [FAST_ALS_PARAMS]).run(events_df).first()
        for events_df in (shop.events.where("event_id < 50"), shop.events)
    )
    assert first.n_train < second.n_train and registry.runs().count() == 2


def test_resumed_refresh_skips_completed_stages(spark, shop, registry, tmp_path):
    raw = Namespace.scratch(spark, "raw")
    target = Namespace.scratch(spark, "analytics")
    for name in ("events", "users", "products"):
        raw.attach(name, shop.path(f"shop_{name}"))
    online = OnlineTable(spark, str(tmp_path / "online"), USER_FEATURES)

    def get_stage_outputs():
        return (
            target.table("mart_user_features").folders(),
            online.table.folders(),
            registry.runs().collect(),
        )

    with stopped_before("/recommendations/"):
        refresh_recommendations(raw, target, online, registry, AS_OF, FAST_ALS_PARAMS)
    outputs_before = get_stage_outputs()
    assert not target.table("recommendations").exists()
    recommendations_df = refresh_recommendations(
        raw, target, online, registry, AS_OF, FAST_ALS_PARAMS
    )

    assert get_stage_outputs() == outputs_before
    pairs_df = pair_strengths(shop.events)
    no_candidates_df = (
        pairs_df.groupBy("user_id")
        .count()
        .where(f"count = {pairs_df.select('product_id').distinct().count()}")
    )
    assert set(collect_sorted(recommendations_df, "user_id")) == set(
        collect_sorted(shop.users.join(no_candidates_df, "user_id", "anti"), "user_id")
    )
    assert collect_sorted(online.unexpired(AS_OF), "user_id") == collect_sorted(
        shop.users, "user_id"
    )
    fallbacks = [(user, 1, 9999, 0.0, "Cold-start fallback") for user in (50, 51)]
    assert collect_sorted(recommendations_df.where("note IS NOT NULL")) == fallbacks
    assert recommendations_df.join(shop.events, ["user_id", "product_id"]).isEmpty()

    build_warehouse(raw, target, AS_OF)
    assert (
        get_stage_outputs() != outputs_before
    ), "a new job must not take a finished one for its own earlier attempt"
