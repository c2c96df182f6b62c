"""Parse user and product change files, keeping the last valid record for each id."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.functions.conversions import (
    parse_boolean,
    parse_decimal,
    parse_id,
    parse_integer,
)
from shelfrank.ingest.raw_load import PRODUCTS_FILE, USERS_FILE, RawFile
from shelfrank.operators.ranking import first_per_group
from shelfrank.sources import csv_files


@dataclass(frozen=True)
class ChangeFile:
    """A change file keyed by its first column, with ``parsers`` for its non-string value columns."""

    file: RawFile
    parsers: Mapping[str, Callable[[str], str]]

    @property
    def columns(self) -> list[str]:
        """The key column followed by the value columns."""
        return self.file.header.split(",")

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``lines`` into typed columns and a ``reject_reason``: 'shape', 'id', or null if valid.

        Malformed numbers and booleans become null; a well-formed line is rejected only for an invalid id.
        """
        key, *value_columns = self.columns
        value_exprs = (
            f"{self.parsers.get(name, str)(f'fields.{name}')} AS {name}"
            for name in value_columns
        )
        reason_expr = f"CASE WHEN fields IS NULL THEN 'shape' WHEN {key} IS NULL THEN 'id' END AS reject_reason"
        return (
            csv_files.filter_data_lines(lines, self.file.header)
            .withColumn("fields", csv_files.try_split_fields("line_text", self.columns))
            .selectExpr("*", f"{parse_id(f'fields.{key}')} AS {key}", *value_exprs)
            .selectExpr("line_id", *self.columns, reason_expr, "line_text")
        )

    def latest(self, parsed_df: DataFrame) -> DataFrame:
        """Return the last valid record for each id."""
        valid_df = parsed_df.filter("reject_reason IS NULL").select(
            "line_id", *self.columns
        )
        return first_per_group(valid_df, self.columns[:1], "line_id DESC").drop(
            "line_id"
        )


USER_CHANGES = ChangeFile(USERS_FILE, {"age": parse_integer, "premium": parse_boolean})
PRODUCT_CHANGES = ChangeFile(
    PRODUCTS_FILE,
    {"price": parse_decimal, "rating": parse_decimal, "stock": parse_integer},
)
