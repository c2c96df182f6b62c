"""Fail-fast data validation checks and size guards."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit


class DataError(ValueError):
    """Raised when input data violates a constraint that the job depends on."""


def require_columns(rows: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``DataError`` listing any required columns missing from ``rows``."""
    present = set(rows.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise DataError(f"{source} lacks the required columns: {', '.join(missing)}")


def require_unique(rows: DataFrame, key: str, source: str) -> None:
    """Raise ``DataError`` on duplicate keys, which would fan out a join. Null keys never match and are ignored."""
    duplicates = (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .filter("count > 1")
        .head(5)
    )
    if duplicates:
        examples = ", ".join(str(row[key]) for row in duplicates)
        raise DataError(f"{key} is not unique in {source}, for example: {examples}")


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``."""
    collected = rows.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def broadcast_if_small(
    rows: DataFrame, row_count: int, max_rows: int = 500_000
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``max_rows``.

    Assumes narrow rows. Larger tables fall back to a shuffle join.
    """
    return broadcast(rows) if row_count <= max_rows else rows


def key_filter(rows: DataFrame, key: str, max_keys: int = 1000) -> Column:
    """Build a data-skipping predicate that matches every integer ``key`` in ``rows``.

    Returns an IN filter for up to ``max_keys`` distinct keys. Above that the predicate is always true, since that
    many keys would touch every file anyway.
    """
    distinct_keys = collect_if_small(rows.select(key).dropna().distinct(), max_keys)
    return (
        lit(True)
        if distinct_keys is None
        else col(key).isin(distinct_keys[key].to_pylist())
    )
