"""Store token ids as length-delimited binary records, with an offset index for random access.

Each dataset is a folder. ``shards/*.rec`` contain the records, in ``doc_id`` order when read in filename order.
``index/`` is a Parquet table of record locations. ``format.json`` is written last and acts as the success marker.

All numbers are little-endian::

    record   uint64 payload length | uint32 masked CRC-32 of that length | payload | uint32 masked CRC-32 of payload
    payload  uint8 1 if doc_id is not null | int64 doc_id | token ids, as uint16 if all fit, otherwise uint32
"""

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from shelfrank.llm.batches import (
    SLICE_BYTES,
    binary_array,
    bounded_slices,
    sizes_to_offsets,
    runs,
)
from shelfrank.llm.storage import resolve_output_folder, open_file, published_file
from shelfrank.llm.tokenizer import TOKEN_DTYPE, SharedTokenizer
from shelfrank.sources import files

SHARD_BYTES = 256 << 20
READ_TASK_BYTES = 64 << 20

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEAD_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_DOC_ID = "<?q"
_MASK_DELTA = 0xA282EAD8
_INDEX_DDL = "doc_id long, writer long, shard long, offset long, n_bytes long, n_tokens long, tokens_before long"
_INDEX_ARROW_SCHEMA = pa.schema(
    (column.split()[0], pa.int64()) for column in _INDEX_DDL.split(",")
)
_INDEX_BATCH_ROWS = 10_000


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, masked (rotated and offset) so it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def frame(payload: bytes) -> bytes:
    """Frame a payload as a record with a length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def unframe(record: bytes) -> bytes:
    """Validate the length and checksums of a single record and return its payload."""
    length = record[:_LENGTH_BYTES]
    payload = record[_HEAD_BYTES:-_CHECKSUM_BYTES]
    if record[_LENGTH_BYTES:_HEAD_BYTES] != masked_checksum(length) or int.from_bytes(
        length, "little"
    ) != len(payload):
        raise CorruptRecordError(
            "the record's length is damaged, or the record is cut short"
        )
    if record[-_CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError("the record's payload is damaged")
    return payload


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> "TokenRecords":
    """Tokenize each ``text``, append ``eos_id``, and write one record per row to a new folder.

    Null text is treated as empty, so its record contains only the EOS token. Rows with the same ``doc_id`` are all
    written, ordered by text hash; null ids sort last. Other columns are ignored. Empty input produces a dataset
    with no shards.
    """
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    id_type = "<u2" if max(tokenizer.largest_id, eos_id) < 1 << 16 else "<u4"

    def encode_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, int, bytes]]:
        for batch in bounded_slices(batches):
            ids, offsets = tokenizer.encode(batch["text"], eos_id)
            ids = ids.astype(id_type)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                header = struct.pack(_DOC_ID, doc_id is not None, doc_id or 0)
                yield doc_id, end - start, frame(header + ids[start:end].tobytes())

    # Use the input partition id as the last sort key so that duplicate rows can be spread across writers.
    input_df = documents.selectExpr(
        "CAST(doc_id AS long)", "CAST(text AS string)", "spark_partition_id() AS origin"
    )
    sorted_df = input_df.withColumn("tie", xxhash64("text")).orderBy(
        asc_nulls_last("doc_id"), "tie", "origin"
    )
    index = sorted_df.mapInArrow(
        lambda batches: _write_shards(encode_rows(batches), folder, shard_bytes),
        _INDEX_DDL,
    )
    index.write.parquet(f"{folder}/index")

    writer_totals = (
        _read_index(spark, folder)
        .groupBy("writer")
        .sum("n_tokens", "n_bytes")
        .collect()
    )
    token_counts = {writer: n_tokens for writer, n_tokens, _ in writer_totals}
    metadata = {
        "id_type": id_type,
        "n_bytes": sum(n_bytes for *_, n_bytes in writer_totals),
        "tokens_by_writer": [
            token_counts.get(writer, 0)
            for writer in range(max(token_counts, default=-1) + 1)
        ],
    }
    files.create_text(spark, f"{folder}/format.json", json.dumps(metadata))
    return TokenRecords(spark, folder)


class TokenRecords:
    """Reader for a token record dataset.

    Reads return ``doc_id``, ``start``, ``n_tokens`` and ``tokens`` (little-endian uint32). ``start`` is the total
    token count of all preceding records. A corrupt record fails the read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.absolute(spark, folder)
        self._format = json.loads(files.read_text(spark, f"{self.folder}/format.json"))

    def index(self) -> DataFrame:
        """Return one index row per record, with its ``doc_id``, size and location."""
        return _read_index(self.spark, self.folder)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read records in file order, optionally filtered by a predicate on the index."""
        return self._fetch(
            self.index() if where is None else self.index().filter(where),
            "writer",
            "shard",
            "offset",
        )

    def shuffled(self, seed: int) -> DataFrame:
        """Read all records in a seeded pseudorandom order. Only index rows are shuffled, not the token data."""
        return self._fetch(
            self.index(), xxhash64(lit(seed), "writer", "shard", "offset")
        )

    def _fetch(self, index: DataFrame, *sort_keys: str | Column) -> DataFrame:
        folder = self.folder
        id_type = self._format["id_type"]
        writer_starts = sizes_to_offsets(
            np.array(self._format["tokens_by_writer"], np.int64)
        )

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in runs(
                    sizes_to_offsets(batch["n_bytes"].to_numpy())[:-1] // SLICE_BYTES
                ):
                    entries = batch.slice(start, end - start)
                    doc_ids, ids = zip(
                        *(
                            _parse(payload, id_type)
                            for payload in _read_payloads(entries, folder)
                        )
                    )
                    sizes = np.fromiter(map(len, ids), np.int64)
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(doc_ids, pa.int64()),
                            "start": writer_starts[entries["writer"].to_numpy()]
                            + entries["tokens_before"].to_numpy(),
                            "n_tokens": sizes,
                            "tokens": binary_array(
                                np.concatenate(ids, dtype=TOKEN_DTYPE),
                                sizes_to_offsets(sizes),
                            ),
                        }
                    )

        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            self._format["n_bytes"] // READ_TASK_BYTES,
        )
        partitioned_index = index.repartitionByRange(
            num_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return partitioned_index.mapInArrow(
            read_records, "doc_id long, start long, n_tokens long, tokens binary"
        )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_DDL).parquet(f"{folder}/index")


def _shard_path(folder: str, writer: int, shard: int) -> str:
    return f"{folder}/shards/{writer:07d}-{shard:05d}.rec"


def _write_shards(
    records: Iterator[tuple], folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Stream one task's records to shard files and yield their index rows in batches."""
    writer = TaskContext.get().partitionId()
    tokens_before = 0
    entries = []
    for shard, first_record in zip(count(), records):
        with published_file(_shard_path(folder, writer, shard)) as stream:
            offset = 0
            for doc_id, n_tokens, record in chain([first_record], records):
                entries.append(
                    (
                        doc_id,
                        writer,
                        shard,
                        offset,
                        len(record),
                        n_tokens,
                        tokens_before,
                    )
                )
                offset += stream.write(record)
                tokens_before += n_tokens
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.record_batch(list(zip(*entries)), _INDEX_ARROW_SCHEMA)
                    entries = []
                if offset >= shard_bytes:
                    break
    if entries:
        yield pa.record_batch(list(zip(*entries)), _INDEX_ARROW_SCHEMA)


def _read_payloads(entries: pa.RecordBatch, folder: str) -> Iterator[bytes]:
    """Yield the payload for each index row, coalescing contiguous records into a single read."""
    writers, shards, offsets, sizes = (
        entries[name].to_numpy() for name in ("writer", "shard", "offset", "n_bytes")
    )
    is_range_boundary = (
        (np.diff(writers) != 0)
        | (np.diff(shards) != 0)
        | (np.diff(offsets) != sizes[:-1])
    )
    for first, end in runs(sizes_to_offsets(is_range_boundary)):
        path = _shard_path(folder, writers[first], shards[first])
        bounds = sizes_to_offsets(sizes[first:end]).tolist()
        with open_file(path) as shard_file:
            data = shard_file.read_at(bounds[-1], offsets[first])
        for byte_start, byte_end in pairwise(bounds):
            try:
                yield unframe(data[byte_start:byte_end])
            except CorruptRecordError as error:
                raise CorruptRecordError(
                    f"{path} at byte {offsets[first] + byte_start}: {error}"
                ) from None


def _parse(payload: bytes, id_type: str) -> tuple[int | None, np.ndarray]:
    has_id, doc_id = struct.unpack_from(_DOC_ID, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, id_type, offset=struct.calcsize(_DOC_ID)
    )
