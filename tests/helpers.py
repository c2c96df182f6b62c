"""Test helpers for building inputs, collecting results and simulating job failures."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.functions.expressions import create_small_dataframe
from shelfrank.operators import skew
from shelfrank.sources import files

at = datetime.fromisoformat


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, (dict(zip(names, row)) for row in rows), schema
    )


def write_lines(path: Path, *lines: str) -> str:
    """Write the lines to a text file and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(df.select(*columns or "*").collect())


def force_skew_handling():
    """Treat frequent keys as hot regardless of row count, so that small inputs exercise skew handling."""
    return patch.multiple(skew, MIN_HOT_ROWS=1, SAMPLED_SHARE=1.0)


@contextmanager
def stopped_before(commit: str, raises: type[Exception] = SimulatedCrash):
    """Inject a crash just before the block commits a table version whose path contains ``commit``.

    Asserts that the block fails with ``raises``.
    """
    create_text = files.create_text

    def crash_or_create(spark, path, text):
        if commit in path:
            raise SimulatedCrash(path)
        create_text(spark, path, text)

    with patch.object(files, "create_text", crash_or_create), pytest.raises(raises):
        yield
