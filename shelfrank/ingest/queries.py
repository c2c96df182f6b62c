"""Predefined ingestion queries over a folder of shop tables. Output is written to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.ingest.events import ingest_events
from shelfrank.ingest.export import column_digests, export_csv, export_delivery
from shelfrank.ingest.raw_load import EVENTS_FILE, USERS_FILE, load_raw_tables
from shelfrank.ingest.users import preview, upsert_users
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.scratch import new_scratch_folder
from shelfrank.sources.shop import Shop
from shelfrank.sources.tables import KeyedTable, Table


def events_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source events file with strict typing, and quarantine each invalid line with a reason."""
    lines = Shop(spark, data_dir).delivered_lines(EVENTS_FILE.file_name)
    folder = new_scratch_folder(spark, "events_ingest")
    return ingest_events(
        lines, Table(spark, f"{folder}/events"), Table(spark, f"{folder}/quarantine")
    )


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source file of new and changed users into a stored copy of the users table."""
    shop = Shop(spark, data_dir)
    folder = new_scratch_folder(spark, "users_upsert")
    users = KeyedTable(spark, f"{folder}/users", ["user_id"])
    users.upsert(shop.users)
    lines = shop.delivered_lines(USERS_FILE.file_name)
    return upsert_users(lines, users, Table(spark, f"{folder}/quarantine"))


def users_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the users table to CSV and read it back."""
    return export_csv(
        Shop(spark, data_dir).users, new_scratch_folder(spark, "users_export")
    ).read()


def raw_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five raw tables to CSV, reload them, and compute a digest of each loaded column."""
    shop = Shop(spark, data_dir)
    folder = new_scratch_folder(spark, "delivery")
    raw = Namespace.scratch(spark, "raw")
    tables = shop.raw_tables()
    export_delivery(spark, tables, folder)
    load_raw_tables(folder, raw, multiline=True)
    return column_digests(
        {name: raw.table(name).read() for name in tables}, typed_like=tables
    )


def preview_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five users to check that the table was loaded."""
    return preview(Shop(spark, data_dir).users)
