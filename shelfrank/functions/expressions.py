"""Helpers for building column expressions and small DataFrames."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, so that ``agg`` can be used like ``selectExpr``."""
    return [expr(expression) for expression in expressions]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` or its lambdas reuse it."""
    return transform(array(value), body)[0]


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate that checks all columns are non-null. It is pushed down to Parquet scans."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def is_zero_vector(column: str) -> str:
    """Return a SQL predicate that checks every element of an array is zero."""
    return f"(array_min({column}) = 0 AND array_max({column}) = 0)"


def scale_to_min_magnitude(column: str, floor: float) -> Column:
    """Scale up a vector so that its largest absolute value is at least ``floor``. Zero vectors are left unchanged."""
    norm = f"greatest(array_max({column}), -array_min({column}))"
    return expr(
        f"IF({norm} > 0 AND {norm} < {floor}D, transform({column}, x -> x / {norm} * {floor}D), {column})"
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from a few dictionaries, such as report rows, without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
