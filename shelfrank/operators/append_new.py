"""Incremental appends and upserts that keep one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.scratch import cached
from shelfrank.sources.tables import KeyedTable, CommitMarker, Table


def append_new_rows(
    table: Table, df: DataFrame, key: str, marker: CommitMarker, by: str | None = None
) -> DataFrame:
    """Append the rows whose ``key`` is not yet in the table, and return the rows committed under ``marker``.

    ``key`` must be an integer column that is unique within ``df``.

    Each part records its key range in its metadata. Only the key column of overlapping parts is read, so when IDs
    increase over time the cost scales with the batch size rather than the table size.
    """
    if not table.has(marker):
        with cached(df):
            min_key, max_key = df.selectExpr(f"min({key})", f"max({key})").first()
            metadata, new_rows = {
                "mark": list(marker),
                "range": [] if min_key is None else [min_key, max_key],
            }, df
            if min_key is not None and table.exists():
                overlapping = table.read(
                    lambda part: _may_overlap(
                        part.get("range", metadata["range"]), min_key, max_key
                    )
                )
                existing_keys = overlapping.filter(
                    f"{key} BETWEEN {min_key}L AND {max_key}L"
                ).select(key)
                new_rows = df.join(existing_keys, key, "anti").select(*df.columns)
            table.append(new_rows, marker, note=metadata, by=by)
    return table.read(lambda part: part.get("mark") == list(marker))


def add_counts(
    table: KeyedTable,
    increments: DataFrame,
    marker: CommitMarker,
    where: Column | str = "true",
) -> None:
    """Add ``increments`` (one row per key) to the table's non-key columns and upsert the totals.

    ``where`` filters the existing rows and must match every key in ``increments``.
    """
    totals = increments
    if table.exists():
        existing = table.read(among=increments.select(table.keys), where=where)
        sum_exprs = (
            F.sum(name).alias(name) for name in increments.drop(*table.keys).columns
        )
        totals = (
            increments.unionByName(existing)
            .groupBy(table.keys)
            .agg(*sum_exprs)
            .select(increments.columns)
        )
    table.upsert(totals, marker)


def _may_overlap(key_range: Sequence[int], min_key: int, max_key: int) -> bool:
    return bool(key_range) and key_range[0] <= max_key and min_key <= key_range[1]
