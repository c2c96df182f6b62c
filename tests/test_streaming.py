"""Streaming jobs match the batch results despite restarts, crashes and replayed micro-batches."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.features.online import OnlineTable
from shelfrank.features.view import USER_FEATURES
from shelfrank.ingest.expected_sql import EVENTS_CSV_INGEST
from shelfrank.ingest.raw_load import EVENTS_FILE
from shelfrank.settings import AS_OF, CACHE_TTL
from shelfrank.sources.shop import Shop
from shelfrank.streaming.attribution import OrderAttribution
from shelfrank.streaming.counters import (
    FeaturePush,
    PairStrengths,
    RecentCounts,
    UserActivity,
)
from shelfrank.streaming.ingest import CsvIngest, FactStream
from shelfrank.streaming.job import read_line_stream, read_table_stream, await_queries
from shelfrank.streaming.model_updates import ModelUpdates
from shelfrank.streaming.requests import RequestServing
from shelfrank.streaming.trending import TrendingProducts
from shelfrank.streaming.visits import Visits
from shelfrank.training.interactions import PAIR_KEYS, get_distinct_pairs
from shelfrank.training.model import ModelStore
from shelfrank.training.registry import Registry
from shelfrank.warehouse import marts
from shelfrank.warehouse.staging import EVENTS, PRODUCTS
from tests.brute_force import simulate_cache
from tests.comparison import connect_duckdb
from tests.helpers import sort_rows, collect_sorted, stopped_before
from tests.odd_shop import write_rows

HOUR = timedelta(hours=1)
HALF_HOUR = timedelta(minutes=30)


class LandingFolder:
    """A streaming source directory that receives ordered rows one batch at a time."""

    def __init__(
        self, spark, parent_dir: Path, table_name: str, rows: list, shares=(0.3, 0.7)
    ):
        self._spark = spark
        self._table = table_name
        self._folder = parent_dir / table_name
        self._folder.mkdir()
        bounds = [0, *(int(share * len(rows)) for share in shares), len(rows)]
        self._pieces = enumerate(
            rows[start:stop] for start, stop in zip(bounds, bounds[1:])
        )

    def land_next(self) -> None:
        batch_index, rows = next(self._pieces)
        if self._table == "lines":
            (self._folder / f"{batch_index}.csv").write_text(
                "".join(f"{line}\n" for line in rows)
            )
        elif rows:
            write_rows(self._folder / f"{batch_index}.parquet", self._table, rows)

    def stream(self):
        if self._table == "lines":
            return read_line_stream(self._spark, str(self._folder))
        return read_table_stream(self._spark, self._table, str(self._folder))


def run_with_failures(
    job, landings: list[LandingFolder], *inputs, last_commit: str | None = None
) -> None:
    """Run a job over three batches with injected failures.

    The first batch is replayed by deleting its checkpoint commit. If ``last_commit`` is set, the third crashes once.
    """

    def run():
        await_queries(
            type(job)(job.spark, job.folder).start(
                *(landing.stream() for landing in landings), *inputs
            )
        )

    for batch_index in range(3):
        for landing in landings:
            landing.land_next()
        if batch_index == 1:
            for commit in Path(job.folder).glob("checkpoints/*/commits/*"):
                commit.unlink()
        if batch_index == 2 and last_commit:
            with stopped_before(last_commit, StreamingQueryException):
                run()
        run()


@pytest.fixture(scope="module")
def shop(spark, odd_shop):
    return Shop(spark, odd_shop)


@pytest.fixture(scope="module")
def events(shop):
    """Return events in arrival order, with duplicates non-adjacent where that order allows."""
    return sorted(shop.events.collect(), key=lambda event: event.received_at)


@pytest.fixture
def arriving(spark, tmp_path, events):
    return [LandingFolder(spark, tmp_path, "shop_events", events)]


@pytest.fixture(params=["in order", "earliest last"])
def in_any_order(request, spark, tmp_path, events):
    """Deliver events in or out of order. The latter also separates duplicates and delays some events by weeks."""
    is_delayed = [i < len(events) // 5 or i % 9 == 0 for i in range(len(events))]
    out_of_order = [
        event for _, event in sorted(zip(is_delayed, events), key=lambda pair: pair[0])
    ]
    return [
        LandingFolder(
            spark,
            tmp_path,
            "shop_events",
            events if request.param == "in order" else out_of_order,
        )
    ]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def filter_on_time_events(events, late=48 * HOUR):
    return [
        e
        for e in events
        if e.user_id and e.event_time and -HOUR <= e.received_at - e.event_time <= late
    ]


def test_csv_ingest(spark, shop, tmp_path, folder):
    lines_df = shop.delivered_lines(EVENTS_FILE.file_name)
    job = CsvIngest(spark, folder)
    landing = LandingFolder(
        spark, tmp_path, "lines", [text for _, text in collect_sorted(lines_df)]
    )
    run_with_failures(job, [landing], last_commit=job.events.path)

    parsed_lines = sorted(connect_duckdb(shop.folder).sql(EVENTS_CSV_INGEST).fetchall())
    first_event_by_id = {
        line[1]: line[1:-1] for line in reversed(parsed_lines) if line[-1] is None
    }
    assert collect_sorted(job.events.read()) == sort_rows(first_event_by_id.values())
    text_by_line = dict(collect_sorted(lines_df))
    invalid_lines = [
        (text_by_line[line[0]], line[-1]) for line in parsed_lines if line[-1]
    ]
    assert collect_sorted(job.quarantine.read().drop("line_id")) == sort_rows(
        invalid_lines
    )


def test_fact_events(spark, shop, in_any_order, folder):
    job = FactStream(spark, folder)
    products_df = PRODUCTS.select(shop.products)
    run_with_failures(job, in_any_order, products_df, last_commit=job.table.path)
    assert collect_sorted(job.table.read()) == collect_sorted(
        marts.fact_events(EVENTS.select(shop.events), products_df).distinct()
    )


def test_user_activity_with_rocksdb_state_store(
    spark, shop, arriving, folder, monkeypatch
):
    monkeypatch.setattr("shelfrank.streaming.job.is_local", lambda spark: False)
    job = UserActivity(spark, folder)
    run_with_failures(job, arriving, last_commit=job.table.path)
    assert "RocksDB" in Path(folder, "checkpoints/main/offsets/0").read_text()
    assert collect_sorted(job.table.read()) == collect_sorted(
        marts.compute_lifetime_activity(EVENTS.select(shop.events))
    )
    assert collect_sorted(job.read(shop.users), "user_id") == collect_sorted(
        shop.users, "user_id"
    )


def test_pair_strengths(spark, events, arriving, folder):
    job = PairStrengths(spark, folder)
    times_by_pair = defaultdict(list)
    run_with_failures(job, arriving)
    for event in events:
        times_by_pair[event.user_id, event.product_id].append(event.event_time)
    expected = [
        (*pair, len(times), max(filter(None, times), default=None))
        for pair, times in times_by_pair.items()
        if all(pair)
    ]
    assert collect_sorted(job.table.read()) == sort_rows(expected)


def test_recent_counts(spark, events, in_any_order, folder):
    job = RecentCounts(spark, folder)
    type_counts = defaultdict(Counter)
    run_with_failures(job, in_any_order, last_commit=job.table.path)
    for event in filter_on_time_events(events):
        for day_offset in range(1, 8):
            type_counts[
                event.user_id,
                datetime.combine(event.event_time, time.min) + timedelta(day_offset),
            ][event.event_type] += 1
    assert collect_sorted(job.table.read()) == sorted(
        (*key, n.total(), n["click"], n["purchase"]) for key, n in type_counts.items()
    )
    assert spark.read.parquet(f"{folder}/set_aside").count() == len(events) - len(
        filter_on_time_events(events)
    )


def test_trending_products(spark, events, in_any_order, folder):
    job = TrendingProducts(spark, folder)
    run_with_failures(job, in_any_order, last_commit=job.table.path)
    interactions = {
        (
            event.event_time.replace(minute=0, second=0, microsecond=0),
            event.product_id,
            event.user_id,
        )
        for event in filter_on_time_events(events, late=HOUR)
        if event.product_id
    }
    ranked = sorted(
        (hour, -n_users, product)
        for (hour, product), n_users in Counter(row[:2] for row in interactions).items()
    )
    assert collect_sorted(job.table.read()) == [
        (hour, rank, product, -neg_n_users)
        for hour, hour_entries in groupby(ranked, key=lambda entry: entry[0])
        for rank, (_, neg_n_users, product) in zip(range(1, 11), hour_entries)
    ]


def test_visits(spark, events, in_any_order, folder):
    job, visits = Visits(spark, folder), []
    run_with_failures(job, in_any_order, last_commit=job.table.path)
    for event in sorted(
        set(filter_on_time_events(events)),
        key=lambda event: (event.user_id, event.event_time),
    ):
        previous = visits[-1][-1] if visits else None
        if (
            not previous
            or previous.user_id != event.user_id
            or event.event_time - previous.event_time > HALF_HOUR
        ):
            visits.append([])
        visits[-1].append(event)
    assert collect_sorted(job.table.read()) == [
        (
            v[0].user_id,
            v[0].event_time,
            v[-1].event_time,
            len(v),
            sum(e.event_type == "purchase" for e in v),
        )
        for v in visits
    ]


def test_batch_rewrites_only_potentially_affected_visits(spark, arriving, folder):
    job = Visits(spark, folder)
    run_with_failures(job, arriving)
    assert (
        0
        < job.table.written_since(job.table.version() - 1).count()
        < job.table.read().count() / 2
    )


@pytest.mark.parametrize(
    "shares",
    [((0.8, 1), (0, 0.4)), ((0, 0.5), (0.6, 0.9))],
    ids=["orders lead", "requests lead"],
)
def test_order_attribution(spark, shop, tmp_path, folder, eager_splitting, shares):
    orders = shop.orders.orderBy("purchase_date").collect()
    requests = shop.requests.orderBy("requested_at").collect()
    job = OrderAttribution(spark, folder)
    tables = {"shop_orders": orders, "reco_requests": requests}
    landings = [
        LandingFolder(spark, tmp_path, *table, splits)
        for table, splits in zip(tables.items(), shares)
    ]
    run_with_failures(job, landings, last_commit=job.table.path)

    def attribute_order(user_id, purchased_at):
        candidates = [
            r
            for r in requests
            if r.user_id == user_id
            and purchased_at - HALF_HOUR <= r.requested_at <= purchased_at
        ]
        latest = max(
            candidates,
            key=lambda request: (request.requested_at, request.request_id),
            default=None,
        )
        return (
            (latest.request_id, (purchased_at - latest.requested_at).total_seconds())
            if latest
            else (None, None)
        )

    valid_orders = {
        (o.order_id, o.user_id, o.purchase_date)
        for o in orders
        if o.user_id and o.purchase_date
    }
    assert collect_sorted(job.table.read()) == sort_rows(
        (*order, *attribute_order(*order[1:])) for order in valid_orders
    )


def test_feature_push(spark, shop, tmp_path, folder):
    rows = shop.feature_history.collect()
    online = OnlineTable(spark, str(tmp_path / "online"), USER_FEATURES)
    job = FeaturePush(spark, folder)
    run_with_failures(
        job,
        [LandingFolder(spark, tmp_path, "feature_history", rows)],
        online,
        AS_OF,
        last_commit=online.table.path,
    )
    latest_by_user = dict(
        sorted(
            (row.user_id, row.event_timestamp)
            for row in rows
            if row.event_timestamp <= AS_OF
        )
    )
    assert (
        dict(collect_sorted(online.read(), "user_id", "event_timestamp"))
        == latest_by_user
    )
    assert (
        job.set_aside.read().count()
        == sum(row.event_timestamp > AS_OF for row in rows)
        > 0
    )
    median_expiry = sorted(latest_by_user.values())[
        len(latest_by_user) // 2
    ] + timedelta(days=90)
    expired = {
        user: timestamp + timedelta(days=90) < median_expiry
        for user, timestamp in latest_by_user.items()
    }
    assert (
        dict(
            collect_sorted(
                online.with_expiry_flag(median_expiry), "user_id", "is_expired"
            )
        )
        == expired
    )


def test_feature_push_defaults_to_current_time(spark, shop, tmp_path, folder):
    rows = shop.feature_history.collect()
    online = OnlineTable(spark, str(tmp_path / "online"), USER_FEATURES)
    job = FeaturePush(spark, folder)
    future_row = (*rows[0][:-1], datetime(2999, 1, 1))
    landing = LandingFolder(
        spark, tmp_path, "feature_history", [*rows, future_row], shares=()
    )
    landing.land_next()
    await_queries(job.start(landing.stream(), online))
    assert collect_sorted(job.set_aside.read()) == [future_row]


def test_request_serving(spark, shop, tmp_path, folder, eager_splitting):
    requests = shop.requests.orderBy("requested_at", "request_id").collect()
    model = ModelStore(shop).served()
    job = RequestServing(spark, folder)
    run_with_failures(
        job,
        [LandingFolder(spark, tmp_path, "reco_requests", requests)],
        model,
        last_commit=job.cache.table.path,
    )

    known_users = {user for (user,) in collect_sorted(model.users, "user_id")}
    simulated = simulate_cache(
        [request for request in requests if request.user_id in known_users], CACHE_TTL
    )
    expected = [
        (request_id, "miss" if is_miss else "hit", computed_at)
        for request_id, is_miss, computed_at in simulated
    ]
    expected += [
        (request.request_id, "fallback", None)
        for request in requests
        if request.user_id not in known_users
    ]
    responses_df = job.answers.read()
    assert collect_sorted(
        responses_df, "request_id", "outcome", "computed_at"
    ) == sorted(expected)
    recommendations_df = (
        responses_df.filter("note IS NULL")
        .selectExpr("user_id", "inline(items)")
        .distinct()
    )
    assert collect_sorted(recommendations_df) == collect_sorted(model.recommend())
    assert responses_df.filter("(note IS NULL) = (outcome = 'fallback')").isEmpty()

    user_by_request = {request.request_id: request.user_id for request in requests}
    recommendations = collect_sorted(recommendations_df)
    for user, hits, misses, expires_at, product_ids in job.usage().collect():
        lookups = [
            (is_miss, computed_at)
            for request_id, is_miss, computed_at in simulated
            if user_by_request[request_id] == user
        ]
        assert (hits + misses, misses) == (
            len(lookups),
            sum(is_miss for is_miss, _ in lookups),
        )
        assert expires_at == max(computed_at for _, computed_at in lookups) + CACHE_TTL
        assert product_ids == ",".join(
            str(product)
            for row_user, _, product, _ in recommendations
            if row_user == user
        )
    assert job.usage().count() == len(known_users & set(user_by_request.values()))


def test_model_updates_improve_next_week_predictions(
    spark, medium_shop, tmp_path, folder
):
    shop = Shop(spark, medium_shop)
    registry = Registry(spark, str(tmp_path / "registry"))
    base = ModelStore(shop).served()
    job = ModelUpdates(spark, folder)
    history_df = shop.events.filter("received_at < TIMESTAMP_NTZ '2024-01-24'")
    landing = LandingFolder(
        spark, tmp_path, "shop_events", history_df.orderBy("received_at").collect()
    )
    run_with_failures(job, [landing], base, registry, last_commit=job.versions.path)

    versions, run_ids, parent_ids = zip(
        *collect_sorted(job.versions.read(), "version", "run_id", "parent_run_id")
    )
    assert (versions, parent_ids, registry.served().run_id) == (
        (1, 2, 3),
        (base.run_id, *run_ids[:2]),
        run_ids[-1],
    )
    old_factors, new_factors = (
        collect_sorted(model.products, "product_code", "factors")
        for model in (base, registry.served())
    )
    assert not np.allclose(
        [vector for _, vector in old_factors],
        [vector for _, vector in new_factors[: len(old_factors)]],
    )
    next_week_df = get_distinct_pairs(shop.events).join(history_df, PAIR_KEYS, "anti")
    old_hits, new_hits = (
        model.recommend().join(next_week_df, PAIR_KEYS).count()
        for model in (base, registry.served())
    )
    assert new_hits > old_hits

    added_df = registry.served().products.join(base.products, "product_code", "anti")
    assert collect_sorted(added_df, "product_id") == collect_sorted(
        get_distinct_pairs(history_df)[["product_id"]].subtract(
            base.products[["product_id"]]
        )
    )
    assert not registry.served().recommend().join(added_df, "product_id").isEmpty()
    user_counts = collect_sorted(
        job.versions.read(), "version", "n_users", "refitted_users"
    )
    assert [registry.load(run_id).users.count() for run_id in run_ids] == [
        n_users for _, n_users, _ in user_counts
    ]
    assert (
        job.changed_users(base).written_since(2).count()
        == user_counts[-1][2]
        < user_counts[-1][1]
    )


def test_requests_outside_attribution_window_are_pruned(spark, shop, tmp_path, folder):
    requests = shop.requests.orderBy("requested_at").collect()
    job = OrderAttribution(spark, folder)
    run_with_failures(
        job,
        [
            LandingFolder(spark, tmp_path, *table)
            for table in (("shop_orders", []), ("reco_requests", requests))
        ],
    )
    purchased_at = requests[len(requests) // 5].requested_at
    candidates_df = job.requests_in_reach(purchased_at, purchased_at)
    assert collect_sorted(candidates_df) == sort_rows(
        r
        for r in requests
        if purchased_at - HALF_HOUR <= r.requested_at <= purchased_at
    )
    assert len({Path(file).parent for file in candidates_df.inputFiles()}) == 1
