"""Tests for point-in-time feature retrieval, the online table, snapshots and approximate quantiles."""

from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from shelfrank.features.online import OnlineTable
from shelfrank.features.queries import approx_feature_quantiles
from shelfrank.features.snapshots import backfill
from shelfrank.features.view import USER_FEATURES
from shelfrank.operators.checks import DataError
from shelfrank.sources.shop import SCHEMAS
from shelfrank.sources.tables import Table
from tests.helpers import at, collect_sorted, stopped_before, table

COUNT = "count_interactions_last_7_days"
JANUARY = at("2024-01-01")
FEBRUARY = at("2024-02-01")
MARCH = at("2024-03-01")


@pytest.fixture
def history(spark):
    rows = [
        (1, None, count, 0, 0, None, Decimal(1), time)
        for count, time in [(10, JANUARY), (20, MARCH), (20, MARCH)]
    ]
    return table(spark, SCHEMAS["feature_history"], rows)


def test_feature_ttl_is_ninety_days_inclusive(spark, history):
    cases = [
        (1, at("2023-12-31"), None),
        (1, JANUARY, 10),
        (1, at("2024-02-28"), 10),
        (1, MARCH, 20),
        (1, at("2024-05-30 00:00:00"), 20),
        (1, at("2024-05-30 00:00:01"), None),
        (2, MARCH, None),
    ]
    entities_df = table(spark, "user_id bigint, time timestamp_ntz", cases)
    assert (
        collect_sorted(
            USER_FEATURES.attach(entities_df, "time", history), "user_id", "time", COUNT
        )
        == cases
    )


def test_missing_source_column_raises(history):
    with pytest.raises(
        DataError, match=f"user_features lacks the required columns: {COUNT}"
    ):
        USER_FEATURES.rows(history.drop(COUNT))


def test_ranges_can_be_materialized_in_any_order(spark, tmp_path, history):
    online_table = OnlineTable(spark, str(tmp_path), USER_FEATURES)
    online_table.materialize(history, MARCH, after=FEBRUARY)
    assert online_table.materialized_until() < JANUARY
    online_table.materialize(history, FEBRUARY)
    online_table.materialize(history, FEBRUARY)
    assert online_table.materialized_until() == MARCH
    assert collect_sorted(online_table.read(), COUNT, "expires_at") == [
        (20, at("2024-05-30"))
    ]


def test_materialization_resumes_after_interruption(spark, tmp_path, history):
    online_table = OnlineTable(spark, str(tmp_path), USER_FEATURES)
    online_table.catch_up(history, FEBRUARY)
    with stopped_before("versions"):
        online_table.catch_up(history, MARCH)
    assert (
        online_table.materialized_until(),
        collect_sorted(online_table.read(), COUNT),
    ) == (FEBRUARY, [(10,)])
    online_table.catch_up(history, MARCH)
    assert collect_sorted(online_table.read(), COUNT) == [(20,)]


def test_backfill_rerun_overwrites_only_requested_date(spark, tmp_path):
    snapshots_table = Table(spark, str(tmp_path))
    users_df = table(spark, "user_id bigint", [(1,)])
    events_df = table(
        spark,
        "user_id bigint, event_type string, event_timestamp timestamp_ntz",
        [(1, "view", JANUARY)],
    )
    backfill(snapshots_table, users_df, events_df, date(2024, 1, 1), date(2024, 1, 3))
    result_df = backfill(
        snapshots_table,
        users_df,
        events_df.union(events_df),
        date(2024, 1, 2),
        date(2024, 1, 2),
    )
    assert [
        count for _, count in collect_sorted(result_df, "event_timestamp", COUNT)
    ] == [0, 2, 1]


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop", "empty_shop"])
def test_approx_quantiles_are_within_rank_error(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    history_df = pd.read_parquet(
        f"{data_dir}/feature_history.parquet"
    ).drop_duplicates()
    estimates = approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == (20 if len(history_df) else 0)
    for name, percentile, row_count, estimate in estimates:
        values = history_df[name].astype(float)
        rank = percentile / 100 * len(history_df)
        tolerance = 0.005 * len(history_df) + 1
        assert row_count == len(history_df) and (values == estimate).any()
        assert (values < estimate).sum() <= rank + tolerance and (
            values <= estimate
        ).sum() >= rank - tolerance
