"""Tests for the recommendation cache and request serving."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from shelfrank.serving.reports import compute_exposure
from shelfrank.session import configured
from shelfrank.sources.shop import SCHEMAS
from shelfrank.training.model import Model
from tests.helpers import collect_sorted, table

SECOND = timedelta(seconds=1)


@pytest.fixture
def model(spark):
    """Build a model where user 1 has seen the top product, user 2 has seen all, and the second-ranked has a null ID."""
    user_rows = [(1, [1.0], [0]), (2, [1.0], [0, 1, 2])]
    product_rows = [(0, 10, [3.0]), (1, None, [2.0]), (2, 12, [1.0])]
    return Model(
        table(
            spark,
            "user_id bigint, factors array<float>, seen_codes array<bigint>",
            user_rows,
        ),
        table(
            spark,
            "product_code bigint, product_id bigint, factors array<float>",
            product_rows,
        ),
        "first",
    )


def test_exposure_counts_product_with_two_codes_once_at_best_rank(spark, model):
    duplicate_id_model = replace(
        model, products=model.products.fillna({"product_id": 12})
    )
    catalog_df = table(spark, SCHEMAS["shop_products"], [(12,)])
    requests_df = table(spark, SCHEMAS["reco_requests"], [(1, 1)])
    assert collect_sorted(
        compute_exposure(duplicate_id_model, catalog_df, requests_df),
        "listed_users",
        "best_rank",
        "impressions",
    ) == [(1, 1, 1)]


def count_scanned_rows(df) -> int:
    """Execute the query and return the total number of rows output by its file scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )
