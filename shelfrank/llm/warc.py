"""Write pages to WARC archives, deduplicating payloads with revisit records, and read archives in parallel splits."""

import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.batches import SLICE_BYTES, bounded_slices
from shelfrank.llm.columns import attach, digest, null_to_empty
from shelfrank.llm.record_chains import (
    resolve_split_entries,
    validate_chain,
    verified_records,
)
from shelfrank.llm.storage import (
    BufferedRangeReader,
    create_file,
    temp_path_for,
    resolve_output_folder,
    open_file,
    publish,
)
from shelfrank.llm.warc_format import (
    build_record,
    candidate_records,
    parse_record,
    payload_digest,
)
from shelfrank.operators.skew import lookup_join
from shelfrank.sources import files
from shelfrank.sources.scratch import Workspace

ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for null URLs, since WARC requires a target URI on every response record.
_NO_URL = "urn:x-unknown"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes
    a response record and the rest become revisit records that refer to it. Rows tied for the largest ID are all
    written as responses, and a null ID never counts as the largest.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Spaces and control characters in URLs are
    percent-encoded, extra columns are ignored, and empty input produces no archives. Set ``gzip_level`` to None to
    write uncompressed files.
    """
    spark = pages.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    suffix = "warc" if gzip_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in bounded_slices(batches, "payload")
            for row in batch.to_pylist()
        )
        for file_index, first_row in zip(count(), rows):
            path = f"{output_dir}/{TaskContext.get().partitionId():07d}-{file_index:05d}.{suffix}"
            size = 0
            with create_file(temp_path := temp_path_for(path)) as stream:
                for page in chain([first_row], rows):
                    size += stream.write(
                        build_record(
                            *_build_header_and_block(
                                page, output_dir, f"{path}#{size}", date
                            ),
                            gzip_level,
                        )
                    )
                    if size >= archive_bytes:
                        break
            yield pa.record_batch({"draft": [temp_path], "path": [path]})

    payload = null_to_empty(col("html")).cast("binary").alias("payload")
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    payload_key = digest(col("payload"))
    by_payload = payloads.where(length("payload") >= min_revisit_bytes).groupBy(
        payload_key.alias("payload_key")
    )
    duplicates = (
        by_payload.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    with Workspace(spark) as workspace:
        # Row order can differ between task attempts. Materialize the file list to publish only one attempt's output.
        temp_files = workspace.store(
            attach(payloads, payload_key, workspace.store(duplicates)).mapInArrow(
                write_partition, "draft string, path string"
            )
        )
        temp_files.foreach(lambda archive: publish(*archive))
    files.create_text(spark, f"{output_dir}/_SUCCESS", "")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into a DataFrame with one row per record.

    Records embedded in another record's payload are not returned as rows. ``payload_digest`` is computed from the
    payload bytes, except for revisit records, whose header supplies the digest of the original payload.
    A corrupt or truncated file fails the read. If ``strict`` is False, the records before the corruption are
    returned instead.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            record_ranges = verified_records(split)
            if strict:
                validate_chain(split, record_ranges, split_bytes)
            if record_ranges:
                yield from _read_records(split["path"], record_ranges)

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    splits = resolve_split_entries(
        archive_files.select("path", "length"), candidate_records, split_bytes
    )
    return splits.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to, or null otherwise."""
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.select(
        col("record_id").alias("refers_to_id"), struct(*columns).alias("original")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(records.where(is_revisit), originals, ["refers_to_id"])
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _build_header_and_block(
    page: dict, output_dir: str, record_location: str, date: str
) -> tuple[dict, bytes]:
    """Build the WARC header fields and content block for a page."""
    payload = page["payload"]
    url = page["url"]
    original_page_id = page["original"]
    sha1 = payload_digest(payload)
    is_revisit = original_page_id is not None and page["page_id"] != original_page_id
    # Derive a revisited response's ID from its payload, not its file location, so other tasks can reference it.
    original_record_id = (
        None
        if original_page_id is None
        else _record_id(f"{output_dir}#{original_page_id}#{sha1}")
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_record_id
            if original_record_id and not is_revisit
            else _record_id(record_location)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _NO_URL
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": original_record_id if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return fields, http_header.encode() + (b"" if is_revisit else payload)


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _read_records(
    path: str, record_ranges: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        source = BufferedRangeReader(file, record_ranges[0][0], record_ranges[-1][1])
        rows, buffered_bytes = [], 0
        for offset, next_offset in record_ranges:
            fields, payload = parse_record(source.read(offset, next_offset - offset))
            rows.append(
                {
                    "path": path,
                    "offset": offset,
                    "payload": payload,
                    **_header_columns(fields, payload),
                }
            )
            buffered_bytes += len(payload)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _header_columns(fields: dict[str, str], payload: bytes) -> dict:
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    page_id = fields.get("page-id")
    header_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "url": None if url == _NO_URL else url,
        "date": fields.get("warc-date"),
        "page_id": int(page_id) if page_id else None,
        "payload_digest": (
            header_digest if record_type == "revisit" else payload_digest(payload)
        ),
    }
