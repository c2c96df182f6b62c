"""Tests that the corpus jobs keep off-heap memory usage low. All texts are synthetic."""

from hashlib import sha512
from unittest.mock import Mock

import pyarrow as pa
import pytest

from shelfrank.llm import recipe
from shelfrank.llm.batches import SLICE_BYTES, bounded_slices, limit_batch_bytes
from shelfrank.llm.packing import tokenize_into_chunks
from shelfrank.llm.tokenizer import Encoder
from shelfrank.session import configured
from shelfrank.sources import scratch
from tests.llm.corpus import documents
from tests.llm.test_tokenizer import read_tokenizer_definition

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


@pytest.fixture
def encoder():
    return Encoder(read_tokenizer_definition(recipe.SEQUENCE_TOKENIZER))


@pytest.fixture
def no_way_of_reading(spark):
    with configured(spark, {VECTORED_READS_KEY: "true"}):
        spark.conf.unset(VECTORED_READS_KEY)
        yield


def make_long_words(seeds: range) -> str:
    return "".join(f" {sha512(str(seed).encode()).hexdigest()}" for seed in seeds)


def test_cache_miss_does_not_copy_cache(encoder, encode):
    pool = pa.default_memory_pool()
    cached_text = make_long_words(range(10_000))
    encoder.encode(pa.array([cached_text]))
    text = make_long_words(range(9_999, 10_001))
    bytes_before = pool.total_bytes_allocated()
    ids, _ = encoder.encode(pa.array([text]))
    assert pool.total_bytes_allocated() - bytes_before < len(cached_text) / 4
    assert ids.tolist() == encode(text)


def test_multipart_cache_stays_bounded_and_correct(encoder, encode, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.tokenizer.CACHE_BYTES", 200_000)
    monkeypatch.setattr("shelfrank.llm.tokenizer._CACHE_PART_BYTES", 20_000)
    bytes_before = pa.total_allocated_bytes()
    for start in range(0, 2400, 30):
        text = make_long_words(range(start, start + 40)) + make_long_words(
            range(start, start - 300, -7)
        )
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)
        assert pa.total_allocated_bytes() - bytes_before < 400_000


def test_tokenizer_input_batches_are_limited_to_slice_size(
    spark, tokenizer_path, encode, monkeypatch
):
    text = "again and " * 1000
    total_bytes = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    map_in_arrow = type(docs_df).mapInArrow
    max_bytes = SLICE_BYTES + 2 * len(text)

    def track_batch_size(batch):
        total_bytes.add(batch.nbytes)
        n_oversized.add(int(batch.nbytes > max_bytes))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    with configured(spark, {BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(BATCH_BYTES_KEY)
        n_tokens = (
            tokenize_into_chunks(docs_df, tokenizer_path, 2, 1024)
            .selectExpr("sum(length)")
            .first()[0]
        )
    assert n_tokens == 1000 * (len(encode(text)) + 1)
    assert total_bytes.value > 1000 * len(text)
    assert n_oversized.value == 0


def test_preserves_explicit_batch_size_config(spark):
    with configured(spark, {BATCH_BYTES_KEY: "5m"}):
        limit_batch_bytes(spark)
        assert spark.conf.get(BATCH_BYTES_KEY) == "5m"


def test_releases_unused_memory_after_last_slice(monkeypatch):
    pool = Mock()
    batches = [pa.record_batch({"text": ["one", None]})] * 2
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert [pool.release_unused.call_count for _ in bounded_slices(batches)] == [0, 0]
    assert pool.release_unused.call_count == 1


def test_packing_disables_vectored_reads_on_mounted_filesystem(
    spark, no_way_of_reading
):
    assert (
        recipe.pack_sequences(
            spark, documents(spark, [(1, "one two", None, None)]), ""
        ).count()
        == 1
    )
    assert spark.conf.get(VECTORED_READS_KEY, None) == "false"


def test_preserves_explicit_vectored_reads_config(spark):
    with configured(spark, {VECTORED_READS_KEY: "true"}):
        scratch.limit_read_buffers(spark)
        assert spark.conf.get(VECTORED_READS_KEY) == "true"


def test_does_not_disable_vectored_reads_on_object_store(
    spark, no_way_of_reading, monkeypatch
):
    monkeypatch.setattr(scratch, "absolute", lambda *_: "s3a://made-up/shared")
    scratch.limit_read_buffers(spark)
    assert spark.conf.get(VECTORED_READS_KEY, None) is None
