"""Tests for CSV loading, upserts and exports. The malformed lines are synthetic test data."""

import csv
import hashlib
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from shelfrank.ingest.events import ingest_events
from shelfrank.ingest.export import export_csv, export_delivery
from shelfrank.ingest.queries import raw_export_reload
from shelfrank.ingest.raw_load import (
    EVENTS_FILE,
    MARKETING_FILE,
    USERS_FILE,
    load_raw_tables,
)
from shelfrank.ingest.users import upsert_users
from shelfrank.sources.csv_files import try_split_fields, read_lines
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.shop import SCHEMAS, Shop
from shelfrank.sources.tables import KeyedTable, Table
from tests.helpers import at, write_lines, sort_rows, collect_sorted, table

values = st.text(
    st.sampled_from('",\\ \r\n\x00\uffff\ufeff\u2028#') | st.characters(codec="utf-8"),
    max_size=6,
)
records = st.lists(st.tuples(values, values, values), min_size=20, max_size=60)


def test_load_overwrites_delivered_tables_and_skips_missing_files(spark, tmp_path):
    raw = Namespace.scratch(spark, "raw")
    manifest = [USERS_FILE, MARKETING_FILE]
    write_lines(
        tmp_path / "monday/users_data.csv",
        USERS_FILE.header,
        "1,Old,30,F,X,2020-01-01,True",
    )
    write_lines(
        tmp_path / "monday/marketing_data.csv",
        "discount,campaign,channel",
        '0.1,"Sale, ""big""",',
    )
    load_raw_tables(str(tmp_path / "monday"), raw, manifest)

    valid = "2,New,x,,,,"
    malformed = '3,"Unclosed,30,F,X,2020-01-01,True'
    write_lines(
        tmp_path / "tuesday/users_data.csv",
        USERS_FILE.header,
        malformed,
        valid,
        "",
        USERS_FILE.header,
        valid,
        "4,5",
    )
    for _ in range(2):
        assert collect_sorted(
            load_raw_tables(str(tmp_path / "tuesday"), raw, manifest)
        ) == [
            ("marketing_data.csv", "marketing", "skipped", 0, 0),
            ("users_data.csv", "users", "loaded", 2, 2),
        ]
    assert (
        collect_sorted(raw.read("users"), "user_id", "age", "gender")
        == [("2", "x", None)] * 2
    )
    assert collect_sorted(raw.read("users_rejected"), "line_text") == [
        (malformed,),
        ("4,5",),
    ]
    assert collect_sorted(raw.read("marketing"), "campaign", "channel", "discount") == [
        ('Sale, "big"', None, "0.1")
    ]


def test_load_strips_bom_and_crlf_line_endings(spark, tmp_path):
    raw = Namespace.scratch(spark, "raw")
    write_lines(
        tmp_path / "marketing_data.csv",
        f"\ufeff{MARKETING_FILE.header}\r",
        '"a\rb",Mail,0.1\r',
        "\r",
    )
    assert collect_sorted(
        load_raw_tables(str(tmp_path), raw, [MARKETING_FILE]), "rows_rejected"
    ) == [(0,)]
    assert collect_sorted(raw.read("marketing"), "campaign", "discount") == [
        ("a\rb", "0.1")
    ]


def test_invalid_events_are_quarantined_with_first_reject_reason(spark, tmp_path):
    reject_reasons = {
        "1,2,3": "shape",
        "x,1,1,view,never,s,d": "id",
        "2,1,1,view,2024-02-30 00:00:00,s,d": "time",
    }
    file = write_lines(
        tmp_path / "events.csv",
        EVENTS_FILE.header,
        '7,12.0,," View",2024-01-05 10:00:00,"a,b",',
        *reject_reasons,
    )
    events_table = Table(spark, f"{tmp_path}/events")
    quarantine_table = Table(spark, f"{tmp_path}/quarantine")
    ingest_events(read_lines(spark, file), events_table, quarantine_table)
    assert collect_sorted(events_table.read().drop("line_id")) == [
        (7, 12, None, " View", at("2024-01-05 10:00"), "a,b", None)
    ]
    assert collect_sorted(
        quarantine_table.read(), "line_text", "reject_reason"
    ) == sorted(reject_reasons.items())


def test_upsert_users_is_idempotent(spark, tmp_path):
    users_table = KeyedTable(spark, f"{tmp_path}/users", ["user_id"])
    quarantine_table = Table(spark, f"{tmp_path}/quarantine")
    users_table.upsert(
        table(spark, SCHEMAS["shop_users"], [(1, "Kept", 20), (2, "Old", 30)])
    )
    file = write_lines(
        tmp_path / "users.csv",
        "2,First,1,,,,",
        "3,New,x,,,,",
        "2.0,Last,,,,,",
        "?,,,,,,",
    )
    lines_df = read_lines(spark, file)

    first_result = collect_sorted(
        upsert_users(lines_df, users_table, quarantine_table),
        "user_id",
        "user_name",
        "age",
        "outcome",
    )
    assert first_result == [
        (1, "Kept", 20, "kept"),
        (2, "Last", None, "updated"),
        (3, "New", None, "inserted"),
    ]
    rows_before_rerun = collect_sorted(users_table.read())
    upsert_users(lines_df, users_table, quarantine_table)
    assert collect_sorted(users_table.read()) == rows_before_rerun
    assert collect_sorted(quarantine_table.read(), "line_text", "reject_reason") == [
        ("?,,,,,,", "id")
    ]


def test_export_writes_standard_csv_and_replaces_previous_export(
    spark, odd_shop, tmp_path
):
    users_df = Shop(spark, odd_shop).users
    export_csv(users_df.limit(1), str(tmp_path))
    (export_dir,) = export_csv(users_df, str(tmp_path)).folders()
    (file,) = Path(export_dir).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as f:
        names = {
            int(record["user_id"]): record["user_name"] for record in csv.DictReader(f)
        }
    assert names == {user.user_id: user.user_name or "" for user in users_df.collect()}


@settings(max_examples=15, deadline=None)
@given(records, st.booleans())
@example([("1", "A\uffffB", "30"), ("2", "C", "31")], False)
def test_field_splitting_matches_stdlib_csv_reader(spark, rows, quote_all):
    def quote_field(value: str) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if quote_all or set(value) & set('",\r\n')
            else value
        )

    lines = [",".join(map(quote_field, row)) for row in rows]
    parsed_df = (
        table(spark, "line string", zip(lines))
        .coalesce(1)
        .select(try_split_fields("line", ["a", "b", "c"]))
    )
    assert [[*fields] for (fields,) in parsed_df.collect()] == [
        [v or None for v in row] for row in csv.reader(lines)
    ]


def test_unicode_noncharacter_does_not_corrupt_next_record(spark, tmp_path):
    users_table = KeyedTable(spark, f"{tmp_path}/users", ["user_id"])
    quarantine_table = Table(spark, f"{tmp_path}/quarantine")
    users_table.upsert(table(spark, SCHEMAS["shop_users"], [(31, "Untouched", 20)]))
    lines = (
        USERS_FILE.header,
        "1,A\uffffB,30,F,PL,2023-01-01,true",
        "2,C,31,M,DE,2023-01-01,true",
    )
    merged_df = upsert_users(
        read_lines(spark, write_lines(tmp_path / "users_data.csv", *lines)),
        users_table,
        quarantine_table,
    )
    assert collect_sorted(merged_df, "user_id", "user_name", "age") == [
        (1, "A\uffffB", 30),
        (2, "C", 31),
        (31, "Untouched", 20),
    ]
    raw = Namespace.scratch(spark, "raw")
    load_raw_tables(str(tmp_path), raw, [USERS_FILE])
    assert collect_sorted(raw.read("users"), "user_name", "country") == [
        ("A\uffffB", "PL"),
        ("C", "DE"),
    ]


@settings(max_examples=5, deadline=None)
@given(records)
@example(
    [
        ("", "", ""),
        tuple(MARKETING_FILE.header.split(",")),
        ("a\r", "\n\n", "\r"),
        ("#", "\uffff", '\\"\r\n'),
    ]
)
@example([('"\x00', '\x00"', "\x00")])
def test_arbitrary_text_round_trips_through_export_and_load(
    spark, tmp_path_factory, rows
):
    export_dir = str(tmp_path_factory.mktemp("export") / "delivery")
    raw = Namespace.scratch(spark, "raw")
    marketing_df = table(
        spark, "campaign string, channel string, discount string", rows
    )
    export_delivery(spark, {"marketing": marketing_df}, export_dir)
    report_df = load_raw_tables(export_dir, raw, [MARKETING_FILE], multiline=True)
    assert collect_sorted(report_df, "rows_loaded", "rows_rejected") == [(len(rows), 0)]
    assert collect_sorted(raw.read("marketing")) == sort_rows(
        [value or None for value in row] for row in rows
    )


def test_export_splits_large_partition_into_size_limited_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfrank.sources.csv_files.PART_BYTES", 20_000, raising=False)
    rows = [(f"{n:03d}\n{'ż' * 200}", "Mail", None) for n in range(300)]
    marketing_df = table(
        spark, "campaign string, channel string, discount string", rows
    ).coalesce(1)
    export_delivery(spark, {"marketing": marketing_df}, f"{tmp_path}/delivery")
    exported_table = export_csv(marketing_df, f"{tmp_path}/single")
    raw = Namespace.scratch(spark, "raw")
    for export_dir in (
        f"{tmp_path}/delivery/marketing_data.csv",
        *exported_table.folders(),
    ):
        assert (
            max(
                part_file.stat().st_size for part_file in Path(export_dir).glob("*.csv")
            )
            < 21_000
        )
    load_raw_tables(f"{tmp_path}/delivery", raw, [MARKETING_FILE], multiline=True)
    assert (
        collect_sorted(raw.read("marketing"))
        == collect_sorted(exported_table.read())
        == rows
    )


def test_malformed_multiline_records_are_quarantined(spark, tmp_path):
    raw = Namespace.scratch(spark, "raw")
    write_lines(
        tmp_path / "marketing_data.csv",
        MARKETING_FILE.header,
        '"too\nfew",1',
        '"two\nlines",Mail,0.1',
        "1,2,3,4",
    )
    report_df = load_raw_tables(str(tmp_path), raw, [MARKETING_FILE], multiline=True)
    assert collect_sorted(report_df, "rows_loaded", "rows_rejected") == [(1, 2)]


def test_export_delivery_is_atomic(spark, odd_shop, tmp_path):
    tables = Shop(spark, odd_shop).raw_tables()
    export_dir = tmp_path / "delivery"
    failing_df = tables["orders"].filter("raise_error('broken') IS NULL")
    with pytest.raises(SparkRuntimeException):
        export_delivery(spark, tables | {"orders": failing_df}, str(export_dir))
    assert not export_dir.exists()
    export_delivery(spark, tables, str(export_dir))
    assert len(list(export_dir.iterdir())) == 5


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_reloaded_columns_match_source_counts_and_checksums(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    expected = []
    for table_name, source_df in Shop(spark, data_dir).raw_tables().items():
        source_df = source_df.drop("received_at").withColumnRenamed(
            "event_time", "timestamp"
        )
        for (column, dtype), column_values in zip(
            source_df.dtypes, source_df.toArrow().to_pydict().values()
        ):
            texts = [str(value) for value in column_values if value not in (None, "")]
            checksum = sum(
                int(hashlib.md5(text.encode()).hexdigest()[:8], 16) for text in texts
            )
            counts = (
                len(column_values),
                len(column_values) - len(texts),
                sum("\r" in text or "\n" in text for text in texts),
            )
            expected.append(
                (
                    table_name,
                    column,
                    *counts,
                    checksum if dtype in ("string", "bigint") else None,
                )
            )
    assert (
        collect_sorted(raw_export_reload(spark, data_dir)) == sort_rows(expected)
        and len(expected) == 30
    )
