"""Staging layer: typed, renamed views over the raw tables, read by every mart.

Raw columns may already be typed or may contain strings from a CSV load. Values that fail conversion become
null; rows are never dropped.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.functions import conversions
from shelfrank.operators.checks import DataError, require_columns

log = logging.getLogger(__name__)

_TEXT_PARSERS = {
    "bigint": conversions.parse_whole_number,
    "boolean": conversions.parse_boolean,
    "date": conversions.parse_date,
    "timestamp_ntz": conversions.parse_iso_timestamp,
}


@dataclass(frozen=True)
class StagedColumn:
    """A staging column. ``raw`` is its name in the raw table; ``read_as`` is an optional intermediate cast type."""

    name: str
    sql_type: str
    raw: str | None = None
    read_as: str | None = None

    @property
    def source(self) -> str:
        """The name of the source column in the raw table."""
        return self.raw or self.name

    def conversion(self, raw_type: str) -> str:
        """Return the SQL expression that converts the source column from ``raw_type`` to the target type."""
        if raw_type == self.sql_type:
            return self.source
        intermediate_type = self.read_as or self.sql_type
        parser = _TEXT_PARSERS.get(intermediate_type) if raw_type == "string" else None
        parsed_expr = (
            parser(self.source)
            if parser
            else f"try_cast({self.source} AS {intermediate_type})"
        )
        return f"try_cast({parsed_expr} AS {self.sql_type})"


@dataclass(frozen=True)
class StagingView:
    """The definition of a staging view over one raw table."""

    name: str
    raw_table: str
    columns: tuple[StagedColumn, ...]

    def select_list(self, raw_df: DataFrame) -> list[str]:
        """Return the view's SELECT expressions. Raises if ``raw_df`` is missing a source column."""
        return [
            f"{sql} AS {column.name}"
            for column, sql in self._conversions(raw_df).items()
        ]

    def select(self, raw_df: DataFrame) -> DataFrame:
        """Cast and rename the raw columns to the staging schema."""
        return raw_df.selectExpr(*self.select_list(raw_df))

    def conversion_failures(self, raw_df: DataFrame) -> DataFrame:
        """Count the non-null source values and the conversion failures for each column."""
        count_exprs = (
            f"""struct('{column.name}' AS column_name, count({column.source}) AS values_present,
                       count({column.source}) - count({sql}) AS values_failed)"""
            for column, sql in self._conversions(raw_df).items()
        )
        counts_df = raw_df.selectExpr(f"array({', '.join(count_exprs)}) AS counts")
        return counts_df.selectExpr(f"'{self.name}' AS view_name", "inline(counts)")

    def check(self, raw_df: DataFrame, strict: bool = False) -> None:
        """Log conversion failure counts per column, or raise ``DataError`` on any failure if ``strict``."""
        if all(
            sql == column.source for column, sql in self._conversions(raw_df).items()
        ):
            return
        failures = (
            self.conversion_failures(raw_df).filter("values_failed > 0").collect()
        )
        summary = ", ".join(
            f"{row.column_name}: {row.values_failed}" for row in failures
        )
        if failures and strict:
            raise DataError(f"{self.name} has values that don't convert ({summary})")
        if failures:
            log.warning(
                "%s turns values that don't convert into nulls (%s)", self.name, summary
            )

    def stage(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Validate the conversions, then register the staged DataFrame as a temporary view and return it."""
        self.check(raw_df, strict)
        staged_df = self.select(raw_df)
        staged_df.createOrReplaceTempView(self.name)
        return staged_df

    def _conversions(self, raw_df: DataFrame) -> dict[StagedColumn, str]:
        require_columns(
            raw_df,
            (column.source for column in self.columns),
            f"the raw table {self.raw_table}",
        )
        raw_types = dict(raw_df.dtypes)
        return {
            column: column.conversion(raw_types[column.source])
            for column in self.columns
        }


EVENTS = StagingView(
    "stg_events",
    "events",
    (
        StagedColumn("event_id", "bigint"),
        StagedColumn("user_id", "bigint"),
        StagedColumn("product_id", "bigint"),
        StagedColumn("event_type", "string"),
        StagedColumn("event_timestamp", "timestamp_ntz", raw="event_time"),
        StagedColumn("session_id", "string"),
        StagedColumn("device", "string"),
    ),
)

USERS = StagingView(
    "stg_users",
    "users",
    (
        StagedColumn("user_id", "bigint"),
        StagedColumn("age", "int", read_as="bigint"),
        StagedColumn("gender", "string"),
        StagedColumn("country", "string"),
        StagedColumn(
            "registration_timestamp",
            "timestamp_ntz",
            raw="registration_date",
            read_as="date",
        ),
        StagedColumn("is_premium", "boolean", raw="premium"),
    ),
)

PRODUCTS = StagingView(
    "stg_products",
    "products",
    (
        StagedColumn("product_id", "bigint"),
        StagedColumn("product_brand", "string", raw="brand"),
        StagedColumn("category", "string"),
        StagedColumn("price", "decimal(10,2)", read_as="double"),
        StagedColumn("rating", "decimal(2,1)", read_as="double"),
        StagedColumn("stock", "int", read_as="bigint"),
        StagedColumn("created_at", "date"),
    ),
)

VIEWS = (EVENTS, USERS, PRODUCTS)
