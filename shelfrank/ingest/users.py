"""Upsert user change files into the users table."""

from pyspark.sql import DataFrame

from shelfrank.ingest.changes import USER_CHANGES
from shelfrank.ingest.events import rejected
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import KeyedTable, Table


def upsert_users(lines: DataFrame, users: KeyedTable, quarantine: Table) -> DataFrame:
    """Upsert the last valid record for each user, overwriting all of that user's columns.

    Returns the updated table with each row's ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    parsed_df = materialize(USER_CHANGES.parse(lines))
    quarantine.replace(rejected(parsed_df))
    changes = USER_CHANGES.latest(parsed_df)

    existing_users = users.read() if users.exists() else changes.limit(0)
    outcomes = (
        parsed_df.filter("reject_reason IS NULL")
        .select("user_id")
        .distinct()
        .join(
            existing_users.selectExpr("user_id", "'updated' AS outcome"),
            "user_id",
            "left",
        )
        .fillna({"outcome": "inserted"})
    )
    users.upsert(changes)
    return users.read().join(outcomes, "user_id", "left").fillna({"outcome": "kept"})


def preview(users: DataFrame, limit: int = 5) -> DataFrame:
    """Return the users with the smallest ids as a deterministic preview of a loaded table."""
    return users.orderBy("user_id").limit(limit)
