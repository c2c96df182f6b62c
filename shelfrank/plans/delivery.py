"""Daily incremental load: merge a delivery of change files into the warehouse and update downstream tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfrank.features.online import OnlineTable
from shelfrank.ingest.changes import PRODUCT_CHANGES, USER_CHANGES, ChangeFile
from shelfrank.ingest.events import deduplicate_valid_events, parse_events, rejected
from shelfrank.ingest.raw_load import EVENTS_FILE
from shelfrank.plans.warehouse import get_build_id, build_models
from shelfrank.session import JobPool
from shelfrank.sources import files
from shelfrank.sources.csv_files import read_lines
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.scratch import Workspace
from shelfrank.warehouse import staging


def apply_delivery(
    input_dir: str,
    raw: Namespace,
    marts: Namespace,
    online: OnlineTable,
    as_of: datetime,
) -> DataFrame:
    """Merge the delivered accounts, products and events into ``raw``, then update the marts and online features.

    Accounts and products are upserted from their last valid line, and events are appended unless their id exists.
    Invalid lines go to the ``<name>_rejected`` tables, and missing files are skipped. The result equals a full build,
    and every step is idempotent, so an interrupted job can be rerun. Returns each account's features.
    """

    def read_if_exists(file_name: str) -> list[DataFrame]:
        path = f"{input_dir}/{file_name}"
        return (
            [read_lines(raw.spark, path)]
            if files.list_data_files(raw.spark, path)
            else []
        )

    with JobPool(raw.spark) as pool:
        futures = [
            pool.submit(_append_events, df, raw)
            for df in read_if_exists(EVENTS_FILE.file_name)
        ]
        for changes, view in (
            (USER_CHANGES, staging.USERS),
            (PRODUCT_CHANGES, staging.PRODUCTS),
        ):
            futures += [
                pool.submit(_upsert, df, changes, view, raw)
                for df in read_if_exists(changes.file.file_name)
            ]
        for future in futures:
            future.result()

    build_models(raw, marts, as_of, get_build_id(raw, as_of, online.table))
    features = marts.read("mart_user_features")
    online.push(features)
    activity_cols = [
        "user_id",
        "country",
        "total_lifetime_interactions",
        "last_active_timestamp",
    ]
    return (
        marts.read("dim_users")
        .select(activity_cols)
        .join(features.drop("country"), "user_id")
    )


def _upsert(
    lines: DataFrame, changes: ChangeFile, view: staging.StagingView, raw: Namespace
) -> None:
    table_name = view.raw_table
    existing = raw.read(view.raw_table)
    key = view.columns[0]
    with _quarantine_invalid_rows(changes.parse(lines), raw, table_name) as parsed:
        latest = changes.latest(parsed)
        join_condition = expr(
            f"{key.conversion(dict(existing.dtypes)[key.name])} = changed_id"
        )
        unchanged = existing.join(
            latest.select(col(key.name).alias("changed_id")), join_condition, "anti"
        )
        raw.store(table_name, unchanged.union(_align_to_schema(latest, existing)))


def _append_events(lines: DataFrame, raw: Namespace) -> None:
    existing = raw.table("events").read()
    with _quarantine_invalid_rows(parse_events(lines), raw, "events") as parsed:
        min_id, max_id = parsed.selectExpr("min(event_id)", "max(event_id)").first()
        existing_in_range = staging.EVENTS.select(existing).filter(
            col("event_id").between(min_id, max_id)
        )
        new_events = (
            deduplicate_valid_events(parsed)
            .join(existing_in_range, "event_id", "anti")
            .withColumnRenamed("event_timestamp", "event_time")
        )
        raw.table("events").append(_align_to_schema(new_events, existing))
    raw.publish("events")


@contextmanager
def _quarantine_invalid_rows(
    parsed: DataFrame, raw: Namespace, name: str
) -> Iterator[DataFrame]:
    """Materialize ``parsed`` for the ``with`` block and write invalid rows to ``<name>_rejected``, like the loader."""
    with Workspace(raw.spark) as workspace:
        parsed = workspace.store(parsed)
        raw.store(
            f"{name}_rejected",
            rejected(parsed).select("line_id.file_path", "line_text", "reject_reason"),
        )
        yield parsed


def _align_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Cast ``df`` to the schema of ``target``, filling missing columns with nulls.

    Raw tables hold strings if they were loaded from CSV, and may have columns that a delivery lacks.
    """
    columns = {name: col(name) for name in df.columns}
    return df.select(
        [
            columns.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in target.dtypes
        ]
    )
