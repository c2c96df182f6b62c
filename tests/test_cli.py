"""End-to-end CLI tests, from CSV ingestion to serving recommendations."""

import pandas as pd
import pytest

from shelfrank.cli import main
from shelfrank.deployment import Deployment
from shelfrank.ingest.raw_load import EVENTS_FILE, USERS_FILE
from shelfrank.streaming.requests import RequestServing
from tests.helpers import write_lines, collect_sorted

UNUSED_ID = str(2**62)


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, str(tmp_path / "site"))


@pytest.fixture
def run(site, capsys):
    def run_command(*args):
        main([*map(str, args), "--root", site.root], site.spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def tables(small_shop, tmp_path, run):
    """Write the shop tables to CSV with pandas, run `load` and `build`, and return the source DataFrames."""
    tables = {
        name: pd.read_parquet(f"{small_shop}/shop_{name}.parquet")
        for name in ("users", "products", "events")
    }
    tables["users"].loc[0, "user_name"] = 'two "quoted"\nlines'
    tables["events"] = (
        tables["events"]
        .drop(columns="received_at")
        .rename(columns={"event_time": "timestamp"})
    )
    for name, pdf in tables.items():
        pdf.to_csv(tmp_path / f"{name}_data.csv", index=False)
    assert "skipped" in run("load", tmp_path, "--multiline")
    assert "mart_user_features" in run("build", "--as-of", "2024-01-31")
    return tables


def test_end_to_end_from_csv_to_recommendations(
    spark, small_shop, tmp_path, site, run, tables
):
    landing_dir = tmp_path / "landing"
    events = tables["events"]
    (landing_dir / "reco_requests").mkdir(parents=True)
    requests = pd.read_parquet(f"{small_shop}/reco_requests.parquet")
    for is_after_cutoff, batch in requests.groupby(
        requests.requested_at > "2024-01-15"
    ):
        batch.to_parquet(
            landing_dir / f"reco_requests/{is_after_cutoff:d}.parquet", index=False
        )

    sql_output = run(
        "sql",
        "SELECT concat(count(user_id), '/', count(event_timestamp)) FROM analytics.stg_events",
    )
    assert f"{events.user_id.count()}/{events.timestamp.count()}" in sql_output
    with pytest.raises(SystemExit, match="no finished run"):
        run("serve", landing_dir / "reco_requests")
    assert "FINISHED" in run("train", "--factors", 4, "--iterations", 2)
    run("serve", landing_dir / "reco_requests")
    run("stream", "serving", landing_dir, "--files-per-batch", 1)

    stream_sink = RequestServing(spark, site.stream_folder("serving")).answers
    assert len(stream_sink.folders()) == 2
    exploded_df = stream_sink.read().selectExpr(
        "request_id", "user_id", "inline(items)", "note"
    )
    assert collect_sorted(exploded_df.drop("score")) == collect_sorted(
        site.analytics.read("answers").drop("score")
    )

    model = site.registry.served()
    (known_user_id,) = model.users.selectExpr("max(user_id)").first()
    serve_output = run("serve", "--users", known_user_id, UNUSED_ID)
    assert (
        serve_output.count(f"{known_user_id}|") == 10
        and "Cold-start fallback" in serve_output
    )
    assert model.run_id in run("audit")
    output_tables = {
        "fold-in": "user_lists",
        "neighbors": "product_neighbors",
        "audiences": "product_audiences",
    }
    for command, table in output_tables.items():
        run(command)
        assert not site.analytics.read(table).isEmpty()
    assert "loss" in run("continue-training", "--sweeps", 1)
    assert run("search", "--factors", 2, 3, "--iterations", 1).count("true") == 1
    assert (
        site.registry.last_trained().run_id
        == model.run_id
        != site.registry.served().run_id
    )


def test_snapshot_backfill_export_and_merge(tmp_path, site, run, tables):
    run("backfill", "2024-01-20", "2024-01-20")
    assert "2024-04-19 00:00:00" in run("materialize", "--as-of", "2024-01-31")
    run("backfill", "2024-01-30", "2024-02-01")
    assert "2024-04-30 00:00:00" in run("materialize", "--as-of", "2024-01-31")
    assert "2024-05-01 00:00:00" in run(
        "materialize", "--from", "2024-01-31", "--as-of", "2024-02-01"
    )

    names_by_id = {
        str(user.user_id): user.user_name or None
        for user in tables["users"].itertuples()
    }
    run("export", tmp_path / "export")
    run("load", tmp_path / "export", "--multiline")
    assert (
        dict(collect_sorted(site.raw.read("users"), "user_id", "user_name"))
        == names_by_id
    )

    updated_id = next(iter(names_by_id))
    write_lines(
        tmp_path / "changes/users_data.csv",
        USERS_FILE.header,
        f"{updated_id},Renamed,,,,,",
        f"{UNUSED_ID},New,,,,,",
    )
    click = f"{UNUSED_ID},{UNUSED_ID},,click,2024-02-01 10:00:00,,"
    write_lines(tmp_path / "changes/events_data.csv", EVENTS_FILE.header, click)
    run("merge", tmp_path / "changes", "--as-of", "2024-02-02")
    expected_names = names_by_id | {updated_id: "Renamed", UNUSED_ID: "New"}
    assert (
        dict(collect_sorted(site.raw.read("users"), "user_id", "user_name"))
        == expected_names
    )
    assert (
        site.online_features.read()
        .where(f"user_id = {UNUSED_ID}")
        .first()
        .count_clicks_last_7_days
        == 1
    )


def test_exports_builtin_query_to_csv(spark, small_shop, tmp_path, capsys):
    main(["query", "popular_products", small_shop, "--csv", str(tmp_path)], spark)
    (csv_path,) = tmp_path.rglob("*.csv")
    assert pd.read_csv(csv_path).rec_rank.tolist() == list(range(1, 11))
    assert "total_strength" in capsys.readouterr().out
