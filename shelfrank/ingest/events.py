"""Parse and validate the lines of an events file into strictly typed events."""

from pyspark.sql import DataFrame

from shelfrank.functions.conversions import parse_id, parse_timestamp
from shelfrank.ingest.raw_load import EVENTS_FILE
from shelfrank.operators.ranking import first_per_group
from shelfrank.sources import csv_files
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import Table

EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "product_id",
    "event_type",
    "event_timestamp",
    "session_id",
    "device",
]

_REJECT_REASON = """
    CASE WHEN fields IS NULL THEN 'shape'
         WHEN event_id IS NULL
           OR (user_id IS NULL AND fields.user_id IS NOT NULL)
           OR (product_id IS NULL AND fields.product_id IS NOT NULL) THEN 'id'
         WHEN event_timestamp IS NULL AND fields.timestamp IS NOT NULL THEN 'time'
    END"""


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` (line_id, line_text) into typed event columns and a ``reject_reason``.

    The reason is the first failed check: 'shape', 'id' or 'time'. Rejected records have null event columns.
    """
    fields = csv_files.try_split_fields("line_text", EVENTS_FILE.header.split(","))
    typed_df = (
        csv_files.filter_data_lines(lines, EVENTS_FILE.header)
        .withColumn("fields", fields)
        .selectExpr(
            "*",
            *(
                f"{parse_id(f'fields.{name}')} AS {name}"
                for name in ("event_id", "user_id", "product_id")
            ),
            f"{parse_timestamp('fields.timestamp')} AS event_timestamp",
            *(f"fields.{name}" for name in ("event_type", "session_id", "device")),
        )
        .selectExpr("*", f"{_REJECT_REASON} AS reject_reason")
    )
    value_exprs = (
        f"IF(reject_reason IS NULL, {name}, NULL) AS {name}" for name in EVENT_COLUMNS
    )
    return typed_df.selectExpr("line_id", *value_exprs, "reject_reason", "line_text")


def filter_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return parsed_df.filter("reject_reason IS NULL").select("line_id", *EVENT_COLUMNS)


def deduplicate_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid events by ``event_id``, keeping the first occurrence."""
    return first_per_group(
        filter_valid_events(parsed_df), ["event_id"], "line_id"
    ).drop("line_id")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and reject reason."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        "line_id", "line_text", "reject_reason"
    )


def ingest_events(lines: DataFrame, events: Table, quarantine: Table) -> DataFrame:
    """Overwrite ``events`` with valid records and ``quarantine`` with rejected ones, and return both as stored."""
    parsed_df = materialize(parse_events(lines))
    rejected_df = quarantine.replace(rejected(parsed_df)).drop("line_text")
    return events.replace(filter_valid_events(parsed_df)).unionByName(
        rejected_df, allowMissingColumns=True
    )
