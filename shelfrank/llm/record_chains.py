"""Parallel record boundary detection for large files whose payloads may contain false record headers.

Each task scans one file split and emits every candidate offset together with its successor's offset. Only candidates
reachable from offset 0 are real records. Pointer jumping resolves this chain at two levels: each task computes its
candidates' exit offsets locally, then iterative Spark joins over those exits find the entry offset of every split.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.scratch import Workspace, materialize

# Maps (path, start, end) to sorted (offset, successor) pairs for the candidates starting in that range.
# Each successor must be greater than its offset.
Scanner = Callable[[str, int, int], Iterable[tuple[int, int]]]

_TASK_BYTES = 128 << 20


class BrokenChainError(ValueError):
    """Raised when a file is not a contiguous sequence of complete records."""


def resolve_split_entries(
    files_df: DataFrame, scanner: Scanner, split_bytes: int
) -> DataFrame:
    """Return the splits in which a record starts, with their entry offsets, as input for ``verified_records``.

    ``files_df`` must have ``path`` and ``length`` columns.
    """
    spark = files_df.sparkSession
    total_bytes, max_length = (
        size or 0 for size in files_df.agg(F.sum("length"), F.max("length")).first()
    )
    num_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)
    starts_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = (
        files_df.filter("length > 0")
        .selectExpr("path", "length", starts_expr)
        .repartition(num_tasks)
    )

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            offset_pairs = list(
                scanner(split["path"], split["start"], split["start"] + split_bytes)
            )
            offsets, successors = np.array(offset_pairs, np.int64).reshape(-1, 2).T
            links = {
                "offsets": offsets,
                "successors": successors,
                "exits": _find_exit_offsets(offsets, successors),
            }
            yield pa.RecordBatch.from_pylist([split | links])

    schema = "path string, length long, start long, offsets array<long>, successors array<long>, exits array<long>"
    with Workspace(spark) as workspace:
        candidates = workspace.store(splits.mapInArrow(emit_candidates, schema))
        entries = _find_entry_offsets(
            candidates, max((max_length - 1) // split_bytes, 0), workspace
        )
        entries = entries.selectExpr(
            "path", f"offset - offset % {split_bytes} AS start", "offset AS entry"
        )
        return materialize(
            candidates.drop("exits").join(entries, ["path", "start"])
        ).repartition(num_tasks)


def verified_records(split: dict) -> list[tuple[int, int]]:
    """Return (offset, successor) pairs for the candidates reachable from the split's entry offset."""
    offsets = np.array(split["offsets"], np.int64)
    successors = np.array(split["successors"], np.int64)
    reachable = offsets == split["entry"]
    pointers = _next_candidates(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return list(zip(offsets[reachable].tolist(), successors[reachable].tolist()))


def validate_chain(
    split: dict, records: list[tuple[int, int]], split_bytes: int
) -> None:
    """Raise ``BrokenChainError`` unless the record chain reaches the end of the split or file."""
    chain_end = records[-1][1] if records else split["entry"]
    if chain_end < min(split["start"] + split_bytes, split["length"]):
        raise BrokenChainError(
            f"{split['path']} has no whole record at byte {chain_end}"
        )


def _next_candidates(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in this split."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's chain that is not a candidate in this split."""
    pointers = _next_candidates(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _find_entry_offsets(
    candidates: DataFrame, max_hops: int, workspace: Workspace
) -> DataFrame:
    """Return the offsets reachable via exits from the start of each file, doubling the hop count per iteration."""
    reachable = candidates.filter("start = 0").selectExpr("path", "0L AS offset")
    exits = candidates.selectExpr(
        "path", "length", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    exits = exits.filter("target < length").drop("length")
    entry_candidates = (
        exits.selectExpr("path", "target AS offset").distinct().union(reachable)
    )
    hops = exits.join(entry_candidates, ["path", "offset"], "semi")
    for _ in range(max_hops.bit_length()):
        hops = workspace.store(hops)
        reachable = workspace.store(
            reachable.union(
                hops.join(reachable, ["path", "offset"]).select("path", "target")
            )
        )
        next_hops = hops.selectExpr("path", "offset AS target", "target AS further")
        hops = hops.join(next_hops, ["path", "target"]).selectExpr(
            "path", "offset", "further AS target"
        )
    return reachable
