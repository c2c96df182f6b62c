"""Tests for token record round trips, ordered and shuffled, and for detection of injected corruption."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from shelfrank.llm.token_records import (
    CorruptRecordError,
    TokenRecords,
    frame,
    unframe,
    write_token_records,
)
from tests.helpers import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(n, 5 * n) for n in range(60)),
    generate_prose(0, 20_000),
]
ROWS = [((n * 37 % 101 - 50) * 2**33, text) for n, text in enumerate(TEXTS)]


def decode_records(records_df) -> list[tuple]:
    return [
        (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist())
        for r in records_df.collect()
    ]


@pytest.fixture(scope="module")
def expected(encode):
    encoded_docs = [(doc_id, [*encode(text), 1]) for doc_id, text in sorted(ROWS)]
    starts = accumulate((len(token_ids) for _, token_ids in encoded_docs), initial=0)
    return [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, token_ids), start in zip(encoded_docs, starts)
    ]


@pytest.fixture
def written(spark, tmp_path, tokenizer_path, like_a_large_corpus):
    docs_df = with_clashing_columns(
        documents(spark, ROWS).repartition(3), "origin", "tie", "start"
    )
    return write_token_records(
        docs_df, str(tmp_path / "with space%20"), tokenizer_path, 1, shard_bytes=4000
    )


def test_supports_ordered_shuffled_and_filtered_reads(written, expected):
    assert decode_records(written.read()) == expected
    shuffled = decode_records(written.shuffled(seed=1))
    assert sorted(shuffled) == expected != shuffled
    assert (
        shuffled
        == decode_records(written.shuffled(seed=1))
        != decode_records(written.shuffled(seed=2))
    )
    assert decode_records(written.read(col("doc_id") == expected[40][0])) == [
        expected[40]
    ]


def test_shards_conform_to_documented_format(written, expected, tmp_path):
    def masked_crc32(data: bytes) -> int:
        crc = zlib.crc32(data)
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32

    shards = sorted(tmp_path.glob("*/shards/*.rec"))
    data, actual = b"".join(map(Path.read_bytes, shards)), []
    while data:
        length, length_crc = struct.unpack_from("<QI", data)
        payload, (payload_crc,) = data[12 : 12 + length], struct.unpack_from(
            "<I", data, 12 + length
        )
        assert (length_crc, payload_crc) == (
            masked_crc32(data[:8]),
            masked_crc32(payload),
        )
        actual.append(
            (
                struct.unpack_from("<q", payload, 1)[0],
                np.frombuffer(payload[9:], "<u2").tolist(),
            )
        )
        data = data[16 + length :]
    assert len(shards) > 8 and actual == [
        (doc_id, ids) for doc_id, _, _, ids in expected
    ]


def test_read_fails_on_corrupt_shard(written, tmp_path):
    shard = min(tmp_path.glob("*/shards/*.rec"))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match=f"{shard.name} at byte"):
        written.read().collect()


def test_detects_bit_flip_or_truncation_at_any_offset():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe(corrupted)


def test_handles_duplicate_and_null_doc_ids_and_wide_token_ids(
    spark, tmp_path, tokenizer_path, encode, at_either_scale
):
    rows = [(None, "last"), *[(7, "same")] * 30, (7, "other"), (-1, None)]
    records = decode_records(
        write_token_records(
            documents(spark, rows), str(tmp_path), tokenizer_path, 70_000
        ).read()
    )
    assert [doc_id for doc_id, *_ in records] == [-1, *[7] * 31, None]
    assert [start for _, start, *_ in records[1:]] == [
        start + size for _, start, size, _ in records[:-1]
    ]
    assert sort_rows((r[0], r[3]) for r in records) == sort_rows(
        (n, [*encode(text), 70_000]) for n, text in rows
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer_path
):
    write_token_records(documents(spark, []), str(tmp_path), tokenizer_path, 1)
    assert TokenRecords(spark, str(tmp_path)).read().count() == 0
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, ROWS), str(tmp_path), tokenizer_path, 1)
