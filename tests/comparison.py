"""Helpers for comparing Spark results against DuckDB."""

import io
import re
import threading
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfrank.sources.shop import SCHEMAS

# Matches cross joins, nested loop joins, row-at-a-time Python UDFs, and ordered windows with no partition key.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\(\S+ (ASC|DESC)"
)
_STDOUT_LOCK = threading.Lock()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has a scalable plan and matches DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    assert not _UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
    assert_same_rows(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each shop table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the tables match on the expected columns, ignoring row order. Only doubles use ``tolerance``."""
    actual = actual.select(expected.schema.names)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(expected.schema, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.schema.names:
        mismatches = np.flatnonzero(
            ~_values_match(actual[name], expected[name], tolerance)
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    if actual.type == pa.float64():
        matches = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            tolerance,
            tolerance / 1000,
            equal_nan=True,
        )
    else:
        matches = np.asarray(pc.equal(actual, expected).fill_null(True), dtype=bool)
    return matches & np.asarray(
        pc.equal(actual.is_null(), expected.is_null()), dtype=bool
    )
