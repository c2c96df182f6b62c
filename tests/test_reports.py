"""Test the shop's reports against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfrank.features.monitoring import drift_between_builds
from shelfrank.insights import behavior, sales
from shelfrank.settings import AS_OF
from shelfrank.sources.shop import SCHEMAS
from shelfrank.warehouse.staging import EVENTS
from tests.helpers import collect_sorted, table

CART = "add_to_cart"


def hours_ago(hours: float):
    return AS_OF - timedelta(hours=hours)


def events(spark, rows):
    """Build staged events from (user_id, product_id, event_type, event_time, ...), duplicating each input row."""
    return EVENTS.select(
        table(
            spark, SCHEMAS["shop_events"], [(n, *row) for n, row in enumerate(rows)] * 2
        )
    )


@pytest.fixture
def products(spark):
    return table(
        spark,
        "product_id bigint, category string, stock bigint",
        [(1, "Books", 3), (2, "Toys", 0)],
    )


def test_funnel_counts_stages_only_in_order(spark, products):
    steps_by_pair = {
        (1, 1): [("view", 4), ("click", 4), (CART, 4), ("purchase", 4)],
        (2, 1): [("click", 5), ("view", 4), (CART, 3), ("purchase", 2)],
        (3, 1): [("view", 5), (CART, 4), ("click", 3), ("purchase", 2), (CART, 1)],
        (4, 1): [("view", 5), ("click", 4), ("purchase", 3)],
        (1, 2): [("click", 1)],
        (1, 99): [("view", 1)],
    }
    rows = [
        (*pair, event_type, hours_ago(hours))
        for pair, steps in steps_by_pair.items()
        for event_type, hours in steps
    ]
    expected = [("Books", 4, 3, 2, 1, 0.25), (None, 1, 0, 0, 0, 0)]
    assert collect_sorted(behavior.funnel(events(spark, rows), products)) == expected


def test_cart_is_abandoned_24_hours_after_last_action(spark, products):
    rows = [
        (1, 1, CART, hours_ago(24)),
        (1, 1, "purchase", hours_ago(-1)),
        (1, 2, "purchase", hours_ago(30)),
        (1, 2, CART, hours_ago(30)),
        (2, 1, CART, hours_ago(23.9)),
        (2, 2, CART, hours_ago(30)),
        (2, 2, "remove_from_cart", hours_ago(30)),
    ]
    abandoned_df = behavior.find_abandoned_carts(events(spark, rows), products, AS_OF)
    assert collect_sorted(abandoned_df) == [
        (1, 1, hours_ago(24), True),
        (1, 2, hours_ago(30), False),
    ]


def test_shared_session_id_yields_one_session_per_user(spark):
    rows = [
        (1, 1, "view", None, "s", "untimed"),
        (1, 1, "purchase", hours_ago(2), "s", None),
        (1, None, "view", hours_ago(2), "s", "later id"),
        (1, 2, "Purchase", hours_ago(1), "s", "phone"),
        (None, None, "view", None, "s", "tablet"),
        (1, 1, "view", hours_ago(9), "", "phone"),
    ]
    expected = [
        ("s", 1, 4, 2, 1, hours_ago(2), hours_ago(1), None),
        ("s", None, 1, 0, 0, None, None, "tablet"),
    ]
    assert collect_sorted(behavior.summarize_sessions(events(spark, rows))) == expected


@pytest.fixture
def orders(spark):
    rows = [
        (1, 1, 1, 2, 5.0, hours_ago(1)),
        (2, 1, 1, 0, 5.0, hours_ago(1)),
        (3, None, 1, 1, 3.0, hours_ago(1)),
        (4, 2, 2, 1, -1.0),
    ]
    return table(spark, SCHEMAS["shop_orders"], rows * 2)


def test_event_matches_at_most_one_order(spark, orders):
    rows = [
        (user, 1, "purchase", hours_ago(hours))
        for user, hours in ((1, 1), (None, 1), (1, 25))
    ] + [(1, 1, CART, hours_ago(1))]
    expected = [(date(2024, 1, 29), 0, 1, 0, 0, 1), (date(2024, 1, 30), 3, 2, 1, 2, 1)]
    assert collect_sorted(sales.reconcile(orders, events(spark, rows))) == expected


def test_revenue_excludes_invalid_orders(orders, products):
    expected = [
        (date(2024, 1, 30), "Books", 3, 1, 1, 3, 13.0),
        (None, "Toys", 1, 1, 1, 0, 0.0),
    ]
    assert collect_sorted(sales.daily_revenue(orders, products)) == expected


def test_drift_is_total_variation_distance_between_histograms(spark):
    builds = {hours_ago(200): [0, 2, 3, 11], hours_ago(100): [1, 10]}
    rows = [
        (n, None, c, 1, 0, None, Decimal(2), time)
        for time, counts in builds.items()
        for n, c in enumerate(counts)
    ]
    drift_df = drift_between_builds(
        table(spark, SCHEMAS["feature_history"], rows + rows[:1])
    )
    assert collect_sorted(drift_df) == [
        (hours_ago(200), 4, 4, 1, 0, 2, None),
        (hours_ago(100), 2, 5.5, 1, 0, 2, 0.75),
    ]
