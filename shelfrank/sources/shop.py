"""Names, schemas and readers for the shop's input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_events": (
        "event_id bigint, user_id bigint, product_id bigint, event_type string, event_time timestamp_ntz, "
        "session_id string, device string, received_at timestamp_ntz"
    ),
    "shop_users": (
        "user_id bigint, user_name string, age bigint, gender string, country string, "
        "registration_date string, premium boolean"
    ),
    "shop_products": (
        "product_id bigint, category string, brand string, price double, rating double, stock bigint, "
        "created_at string"
    ),
    "shop_orders": (
        "order_id bigint, user_id bigint, product_id bigint, quantity bigint, price double, "
        "purchase_date timestamp_ntz"
    ),
    "marketing": "campaign string, channel string, discount double",
    "export_lines": "line_id bigint, file_name string, line_text string",
    "feature_history": (
        "user_id bigint, country string, count_interactions_last_7_days bigint, "
        "count_clicks_last_7_days bigint, count_purchases_last_7_days bigint, "
        "favorite_category_last_7_days string, avg_daily_session_duration_minutes decimal(10,2), "
        "event_timestamp timestamp_ntz"
    ),
    "training_runs": (
        "run_id string, experiment string, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "params struct<factors:int,regularization:double,iterations:int>, recall_at_10 double"
    ),
    "model_users": "user_id bigint, run_id string, factors array<float>, seen_codes array<bigint>",
    "model_products": "run_id string, product_code bigint, product_id bigint, factors array<float>",
    "reco_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
}


def _table(name: str) -> cached_property:
    return cached_property(lambda shop: shop.spark.read.parquet(shop.path(name)))


class Shop:
    """A folder with one ``<table>.parquet`` file or subfolder per table. Tables are loaded lazily.

    Events, orders and feature rows can be delivered twice; these duplicates are identical in every column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    events = _table("shop_events")
    users = _table("shop_users")
    products = _table("shop_products")
    orders = _table("shop_orders")
    marketing = _table("marketing")
    export_lines = _table("export_lines")
    feature_history = _table("feature_history")
    training_runs = _table("training_runs")
    model_users = _table("model_users")
    model_products = _table("model_products")
    requests = _table("reco_requests")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the five tables a delivery can contain, keyed by their names in the raw namespace."""
        return {
            name: getattr(self, name)
            for name in ("users", "products", "events", "orders", "marketing")
        }

    def delivered_lines(self, file_name: str) -> DataFrame:
        """Return the ``line_id`` and ``line_text`` of one delivered CSV file."""
        lines = self.export_lines
        return lines.filter(lines["file_name"] == file_name).select(
            "line_id", "line_text"
        )
