"""Check that released recommendations match the stored factors and that a model failing its audit is not served."""

import numpy as np
import pandas as pd
import pytest

from shelfrank.operators.checks import DataError
from shelfrank.plans.queries import model_release
from shelfrank.plans.release import release_model
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.shop import Shop
from shelfrank.training.als import AlsParams
from shelfrank.training.model import Model
from shelfrank.training.registry import Registry
from tests.brute_force import solve_factors
from tests.helpers import collect_sorted

FAST_ALS_PARAMS = AlsParams(factors=3, iterations=2)


def assert_top_k(ranked_lists: pd.Series, scores_df: pd.DataFrame, k: int) -> None:
    """Assert that each list holds its entity's top k items by descending score, ignoring missing scores."""
    for entity_id, ranked_ids in ranked_lists.items():
        candidates = scores_df.loc[entity_id].dropna()
        assert candidates[ranked_ids].to_numpy() == pytest.approx(
            candidates.nlargest(k).to_numpy(), abs=1e-6
        )


def test_recommendations_match_released_factors(spark, medium_shop):
    release_df = (
        model_release(spark, medium_shop)
        .toPandas()
        .set_index(["entity", "entity_id"])
        .sort_index()
    )
    users_df, new_users_df, products_df = (
        release_df.loc[entity] for entity in ("user", "new_user", "product")
    )
    events_df = pd.read_parquet(
        f"{medium_shop}/shop_events.parquet", dtype_backend="numpy_nullable"
    )
    events_df = events_df.dropna(subset=["user_id", "product_id"]).astype(
        {"user_id": int, "product_id": int}
    )
    train_df = events_df[events_df.received_at < "2024-01-24"]
    fold_in_df = events_df[
        ~events_df.user_id.isin(train_df.user_id)
        & events_df.product_id.isin(train_df.product_id)
    ]
    strengths_df = (
        pd.concat([train_df, fold_in_df])
        .groupby(["user_id", "product_id"])
        .size()
        .unstack(fill_value=0)
    )
    all_users_df = pd.concat([users_df, new_users_df]).sort_index()
    assert set(new_users_df.index) == set(fold_in_df.user_id)
    assert all_users_df.pair_count.to_dict() == (strengths_df > 0).sum(axis=1).to_dict()
    assert (
        products_df.pair_count.to_dict()
        == (strengths_df.loc[users_df.index] > 0).sum().to_dict()
    )

    x, y = (
        pd.DataFrame(np.stack(df.factors), df.index, dtype=float)
        for df in (all_users_df, products_df)
    )
    expected_factors = solve_factors(
        strengths_df.loc[new_users_df.index].to_numpy(), y.to_numpy(), 0.1
    )
    assert x.loc[new_users_df.index].to_numpy() == pytest.approx(
        expected_factors, abs=1e-4
    )
    scores_df = (x @ y.T).mask(strengths_df.to_numpy() > 0)
    y_normalized = y.div(np.linalg.norm(y, axis=1), axis=0)
    assert_top_k(all_users_df.product_ids, scores_df, 10)
    assert_top_k(products_df.user_ids, scores_df.loc[users_df.index].T, 100)
    assert_top_k(
        products_df.product_ids,
        (y_normalized @ y_normalized.T).mask(np.eye(len(y), dtype=bool)),
        10,
    )
    assert all_users_df.user_ids.isna().all()

    brands = (
        pd.read_parquet(f"{medium_shop}/shop_products.parquet")
        .set_index("product_id")
        .brand.reindex(y.index)
    )
    brand_hits = (
        brands[ids].isin(brands[strengths_df.loc[user] > 0].dropna())
        for user, ids in all_users_df.product_ids.items()
    )
    assert pd.concat(brand_hits).mean() > 0.5


def test_model_failing_audit_is_not_published(spark, odd_shop, tmp_path, monkeypatch):
    shop = Shop(spark, odd_shop)
    registry = Registry(spark, str(tmp_path))
    target = Namespace.scratch(spark, "lists")
    original_save = registry.save_model

    def save_with_missing_product(run_id, model):
        return original_save(
            run_id, Model(model.users, model.products.where("product_code > 0"))
        )

    monkeypatch.setattr(registry, "save_model", save_with_missing_product)
    with pytest.raises(DataError, match="does not fit together"):
        release_model(
            shop.events, shop.events, shop.products, registry, target, FAST_ALS_PARAMS
        )
    assert (
        collect_sorted(registry.runs(), "status") == [("FAILED",)]
        and not target.table("user_lists").exists()
    )


def test_release_without_events_returns_no_rows(spark, empty_shop):
    assert model_release(spark, empty_shop).collect() == []
