"""Tests that WARC archives round-trip at any split size. Records embedded in payloads and corruption are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from shelfrank.llm.storage import create_file, temp_path_for, publish
from shelfrank.llm.warc import read_warc, resolve_revisits, write_warc
from shelfrank.llm.warc_format import build_record, candidate_records
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
FAKE_RECORD = build_record(
    {"WARC-Type": "response", "Page-ID": -1}, b"not a record", None
).decode()
# The enclosing record's terminator also completes this fake record, so it is followed by a real record.
UNTERMINATED_FAKE_RECORD = FAKE_RECORD.removesuffix("\r\n\r\n")
HTML = [
    *EDGE_CASE_TEXTS,
    FAKE_RECORD * 40,
    f"\r\n\r\n{UNTERMINATED_FAKE_RECORD}",
    "WARC/1.1\r\n" * 50,
    generate_prose(0, 9000),
    *["same"] * 30,
]

parametrize_compression = pytest.mark.parametrize(
    "gzip_level", [None, 3], ids=["plain", "gzip"]
)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@parametrize_compression
@pytest.mark.parametrize("split_bytes", [701, 1 << 20])
def test_round_trip(spark, tmp_path, like_a_large_corpus, gzip_level, split_bytes):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://example.org/{n}", html) for n, html in enumerate(HTML)],
    )
    output_dir = str(tmp_path / "with space")
    pages_df = with_clashing_columns(pages_df, "payload", "original", "payload_key")
    write_warc(pages_df, output_dir, gzip_level=gzip_level, archive_bytes=20_000)
    records_df = resolve_revisits(
        read_warc(spark, output_dir, split_bytes), ["page_id", "payload"]
    )

    payloads = [(html or "").encode() for html in HTML]
    last_page_ids = {payload: n for n, payload in enumerate(payloads)}
    columns = ("page_id", "url", "payload_digest", "record_type", "original.page_id")
    assert collect_sorted(
        records_df.selectExpr(*columns, "coalesce(original.payload, payload)")
    ) == [
        (
            n,
            f"http://example.org/{n}",
            sha1(p),
            *(
                ("response", None)
                if last_page_ids[p] == n
                else ("revisit", last_page_ids[p])
            ),
            p,
        )
        for n, p in enumerate(payloads)
    ]
    assert records_df.select("record_id").distinct().count() == len(HTML)
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()


@pytest.mark.parametrize("name, level", [("a.warc", None), ("a.warc.gz", 0)])
def test_nested_archive_yields_candidates_but_no_records(spark, tmp_path, name, level):
    inner = b"".join(
        build_record({"WARC-Type": "inner"}, b"x" * n, level) for n in range(20)
    )
    archive = tmp_path / name
    archive.write_bytes(
        b"".join(
            build_record({"WARC-Type": "resource"}, block, level)
            for block in [inner, b""] * 4
        )
    )
    assert (
        len(list(candidate_records(f"file:{archive}", 0, archive.stat().st_size))) == 88
    )
    for split_bytes in (97, 1 << 20):
        actual = collect_sorted(
            read_warc(spark, str(archive), split_bytes),
            "offset",
            "record_type",
            "payload",
        )
        assert [row[1:] for row in actual] == [
            ("resource", inner),
            ("resource", b""),
        ] * 4


@parametrize_compression
def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path, gzip_level):
    pages_df = table(
        spark, PAGE_SCHEMA, [(n, None, generate_prose(n, 50)) for n in range(9)]
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path), gzip_level=gzip_level)
    (archive,) = tmp_path.glob("*.warc*")
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="no whole record at byte"):
        read_warc(spark, str(tmp_path), 2000).collect()
    assert read_warc(spark, str(tmp_path), 2000, strict=False).count() == 8


def test_read_ignores_uncommitted_write_attempts(spark, tmp_path):
    archive_uri = f"file:{tmp_path}/0.warc"
    uncommitted_path = temp_path_for(archive_uri)
    committed_path = temp_path_for(archive_uri)
    for attempt_path, block in (
        (uncommitted_path, b"lost"),
        (committed_path, b"committed"),
    ):
        with create_file(attempt_path) as stream:
            stream.write(build_record({}, block, None))
    for _ in range(2):
        publish(committed_path, archive_uri)
    assert collect_sorted(read_warc(spark, str(tmp_path)), "payload") == [
        (b"committed",)
    ]


def test_handles_small_payloads_ties_null_ids_and_edge_case_urls(spark, tmp_path):
    long_url = "http://example.org/" + "é" * 40_000
    rows = [
        (1, None, "ab"),
        (2, long_url, "ab"),
        (None, "a b\r\nWARC-Type: x", "abc"),
        *[(3, "", "abc")] * 2,
    ]
    write_warc(
        table(spark, PAGE_SCHEMA, rows),
        str(tmp_path),
        min_revisit_bytes=3,
        gzip_level=None,
    )
    responses = [(n, url, "response") for n, url, _ in rows if n]
    expected = sort_rows([*responses, (None, "a%20b%0D%0AWARC-Type:%20x", "revisit")])
    assert (
        collect_sorted(read_warc(spark, str(tmp_path)), "page_id", "url", "record_type")
        == expected
    )


def test_archives_use_standard_gzip_and_warc_format(spark, tmp_path):
    write_warc(
        table(spark, PAGE_SCHEMA, [(1, "http://example.org/", "é")]), str(tmp_path)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )


def test_handles_empty_input(spark, tmp_path):
    write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path / "new"))
    assert (
        resolve_revisits(read_warc(spark, str(tmp_path / "new")), ["page_id"]).collect()
        == []
    )
