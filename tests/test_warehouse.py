"""Tests for staging, the marts (against hand-computed results), and build failure handling."""

from decimal import Decimal

import pytest

from shelfrank.features.online import OnlineTable
from shelfrank.features.view import USER_FEATURES
from shelfrank.ingest.raw_load import EVENTS_FILE
from shelfrank.operators.checks import DataError
from shelfrank.plans.delivery import apply_delivery
from shelfrank.plans.warehouse import build_warehouse
from shelfrank.settings import AS_OF
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.shop import SCHEMAS, Shop
from shelfrank.sources.tables import Table
from shelfrank.warehouse import marts
from shelfrank.warehouse.incremental import IncrementalFact
from shelfrank.warehouse.staging import EVENTS, PRODUCTS, USERS
from shelfrank.warehouse.user_features import user_features
from tests.comparison import get_physical_plan
from tests.helpers import at, write_lines, collect_sorted, stopped_before, table

ROWS = {
    "users": [
        (1, "A", 30, "F", "Poland"),
        (2, "B", 40, "M", "Germany"),
        (3, "C", 50, "F", "Ukraine"),
    ],
    "products": [(1, "Electronics", "Sonic", 100.0), (2, "Books", "Quill", 20.0)],
    "events": [
        (1, 1, 1, "view", at("2024-01-30 10:00")),
        (2, 1, 1, "click", at("2024-01-30 10:30")),
        (3, 1, 2, "purchase", at("2024-01-29 08:00")),
        (4, 1, 2, "purchase", at("2024-01-29 20:00")),
        (5, 1, 1, "view", at("2024-01-24 00:00")),
        (6, 1, 2, "click", at("2024-01-23 23:59:59.999999")),
        (7, 2, 99, "view", at("2024-01-30 23:50")),
        (8, 2, 1, "purchase", at("2024-01-31 00:10")),
        (9, None, 1, "view", at("2024-01-30 12:00")),
        (10, 1, None, "remove_from_cart", at("2024-01-30 10:10")),
    ],
}


def raw_table(spark, name, rows=None):
    return table(spark, SCHEMAS[f"shop_{name}"], rows or ROWS[name])


@pytest.fixture
def raw(spark):
    namespace = Namespace.scratch(spark, "raw")
    for name in ROWS:
        namespace.store(name, raw_table(spark, name).coalesce(1))
    return namespace


def build_user_features(spark, events=None):
    products = PRODUCTS.select(raw_table(spark, "products"))
    fact = marts.fact_events(
        EVENTS.select(raw_table(spark, "events", events)), products
    )
    return user_features(fact, raw_table(spark, "users"), AS_OF)


def test_user_features_edge_cases(spark):
    assert collect_sorted(build_user_features(spark)) == [
        (1, "Poland", 6, 1, 2, "Books", Decimal("37.50"), AS_OF),
        (2, "Germany", 2, 0, 1, "Electronics", Decimal("0.00"), AS_OF),
        (3, "Ukraine", 0, 0, 0, None, Decimal("0.00"), AS_OF),
    ]


def test_session_duration_rounds_half_up(spark):
    end_times = {1: "00:01:00.300000", 2: "00:01:00.299999"}
    events = [
        (0, user, 1, "view", at(f"2024-01-05 {time}"))
        for user, end in end_times.items()
        for time in ("00:00", end)
    ]
    durations = collect_sorted(
        build_user_features(spark, events),
        "user_id",
        "avg_daily_session_duration_minutes",
    )
    assert durations[:2] == [(1, Decimal("1.01")), (2, Decimal("1.00"))]


def test_staging_logs_invalid_values_and_raises_in_strict_mode(spark, caplog):
    products = raw_table(
        spark, "products", [(1, "A", "B", 2.345, 11.0, 5, "2023-02-30"), (2,)]
    )
    assert collect_sorted(PRODUCTS.stage(products), "price", "rating") == [
        (Decimal("2.35"), None),
        (None, None),
    ]
    assert "rating: 1, created_at: 1" in caplog.text
    assert spark.table("stg_products").count() == 2
    with pytest.raises(DataError, match="rating: 1, created_at: 1"):
        PRODUCTS.stage(products, strict=True)


def test_staging_casts_csv_string_columns(spark):
    times = [
        "2024-03-31 02:30:00",
        "2024-03-31T02:30:00.000001",
        "2024-03-31",
        "2024-03-31 02:30:00Z",
        "today",
    ]
    string_schema = ", ".join(f"{column.source} string" for column in EVENTS.columns)
    raw_df = table(
        spark,
        string_schema,
        [(str(n), "12.0", "1.5", "view", time) for n, time in enumerate(times)],
    )
    assert collect_sorted(
        EVENTS.select(raw_df), "event_id", "user_id", "product_id", "event_timestamp"
    ) == [(n, 12, None, at(time) if n < 3 else None) for n, time in enumerate(times)]


def test_strict_build_fails_on_invalid_value(spark, raw):
    raw.store("users", raw_table(spark, "users", [(1, "A", 2**40)]))
    with pytest.raises(DataError, match="stg_users .*age: 1"):
        build_warehouse(raw, Namespace.scratch(spark, "analytics"), AS_OF, strict=True)


def test_staging_error_lists_missing_columns(spark):
    with pytest.raises(
        DataError, match="users lacks the required columns: age, premium"
    ):
        USERS.select(raw_table(spark, "users").drop("age", "premium"))


def test_fact_events_avoids_shuffle_and_prunes_unused_columns(spark, small_shop):
    shop = Shop(spark, small_shop)
    plan = get_physical_plan(
        marts.fact_events(EVENTS.select(shop.events), PRODUCTS.select(shop.products))
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        token in plan for token in ("hashpartitioning", "session_id", "price")
    )


def test_duplicate_product_id_fails_build_before_any_write(spark, raw):
    raw.store("products", raw_table(spark, "products", ROWS["products"] * 2))
    target = Namespace.scratch(spark, "analytics")
    with pytest.raises(DataError, match="product_id is not unique"):
        build_warehouse(raw, target, AS_OF)
    assert not target.table("fact_events").exists() and not spark.catalog.tableExists(
        target.qualified("stg_events")
    )


def test_failed_model_leaves_downstream_unchanged_and_build_resumes(spark, raw):
    target = Namespace.scratch(spark, "analytics")
    build_warehouse(raw, target, AS_OF)
    old_features = collect_sorted(target.read("mart_user_features"))

    raw.store("events", raw_table(spark, "events", ROWS["events"][:2]))
    with stopped_before("fact_events"):
        build_warehouse(raw, target, AS_OF)
    assert collect_sorted(target.read("mart_user_features")) == old_features
    committed_folders = target.table("dim_users").folders()

    report = build_warehouse(raw, target, AS_OF)
    assert target.table("dim_users").folders() == committed_folders
    assert {count for (count,) in collect_sorted(report, "event_count")} == {2, None}


def test_incremental_merge_is_idempotent_and_resumes_after_failure(spark, tmp_path):
    def merge_load(load_no, events):
        fact = IncrementalFact(
            Table(spark, str(tmp_path)), PRODUCTS.select(raw_table(spark, "products"))
        )
        fact.merge(EVENTS.select(raw_table(spark, "events", events)), load_no)
        return fact

    first_batch = ROWS["events"][:3] * 2
    second_batch = ROWS["events"][2:5]
    merge_load(1, first_batch)
    with stopped_before("versions"):
        merge_load(2, second_batch)
    merge_load(2, second_batch)
    fact = merge_load(1, first_batch)
    assert fact.finished_loads() == [1, 2]
    assert collect_sorted(fact.table.read(), "event_key", "load_no") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 2),
    ]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(
        fact.table.read().filter("event_date = '2024-01-29'")
    )


def test_deliveries_append_facts_and_rebuild_them_only_when_products_change(
    spark, raw, tmp_path
):
    target = Namespace.scratch(spark, "analytics")
    online = OnlineTable(spark, f"{tmp_path}/online", USER_FEATURES)
    build_warehouse(raw, target, AS_OF)
    (initial_folder,) = target.table("fact_events").folders()

    def ingest(day):
        features = apply_delivery(str(tmp_path / day), raw, target, online, AS_OF)
        return collect_sorted(
            features,
            "user_id",
            "total_lifetime_interactions",
            "favorite_category_last_7_days",
        )

    new_event = "11,4,2,click,2024-01-30 09:00:00,,"
    existing_event = "1,3,2,click,,,"
    write_lines(
        tmp_path / "monday/events_data.csv",
        EVENTS_FILE.header,
        new_event,
        existing_event,
        "11,3,1,view,,,",
        "broken",
    )
    with stopped_before("user_product_interactions"):
        ingest("monday")
    assert (
        ingest("monday")
        == ingest("monday")
        == [(1, 7, "Books"), (2, 2, "Electronics"), (3, 0, None)]
    )
    assert target.table("fact_events").folders()[0] == initial_folder
    assert {
        target.read(name).count()
        for name in ("stg_events", "fact_events", "user_product_interactions")
    } == {11}
    assert collect_sorted(
        raw.read("events_rejected"), "line_text", "reject_reason"
    ) == [("broken", "shape")]
    assert "PartitionFilters: [isnotnull" in get_physical_plan(
        target.read("fact_events").filter("event_date = '2024-01-29'")
    )

    write_lines(tmp_path / "tuesday/users_data.csv", "4,New,x,,,,")
    write_lines(
        tmp_path / "tuesday/products_data.csv",
        "2,Maps,,1,,,",
        "2,Toys,,x,,,",
        "99,Art,,,,,",
    )
    assert ingest("tuesday") == [
        (1, 7, "Electronics"),
        (2, 2, "Art"),
        (3, 0, None),
        (4, 1, "Toys"),
    ]
    assert (
        target.read("user_product_interactions").filter("category = 'Toys'").count()
        == 4
    )
    assert collect_sorted(online.read(), "user_id", "count_clicks_last_7_days") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
