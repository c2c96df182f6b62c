"""The online table for a feature view, which stores the latest row per entity for lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.features.view import FeatureView
from shelfrank.functions.times import interval, timestamp
from shelfrank.operators.skew import lookup_join
from shelfrank.sources.tables import KeyedTable, CommitMarker, Table

_RANGE = "range "


class OnlineTable:
    """Latest features per entity. Duplicate and out-of-order writes are safe: older rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, path: str, view: FeatureView):
        self.view = view
        self.table = KeyedTable(spark, path, [view.key], newest_by=view.time)

    def push(self, source_df: DataFrame, marker: CommitMarker | None = None) -> None:
        """Upsert the latest source row for each entity."""
        self.table.upsert(self.view.newest(self.view.select(source_df)), marker)

    def materialize(
        self, source_df: DataFrame, end: datetime, after: datetime = datetime.min
    ) -> None:
        """Upsert the source rows in the time range ``(after, end]``, and record that range in the same commit."""
        in_range = f"{self.view.time} > {timestamp(after)} AND {self.view.time} <= {timestamp(end)}"
        marker = self.table.next_mark(f"{_RANGE}{after.isoformat()}/{end.isoformat()}")
        self.push(self.view.select(source_df).filter(in_range), marker)

    def materialized_until(self) -> datetime:
        """Return the watermark: the timestamp up to which the materialized ranges have no gaps."""
        ranges = (
            writer.removeprefix(_RANGE)
            for writer in self.table.marks()
            if writer.startswith(_RANGE)
        )
        watermark = datetime.min
        for after, end in sorted(
            tuple(map(datetime.fromisoformat, range_str.split("/")))
            for range_str in ranges
        ):
            if after <= watermark:
                watermark = max(watermark, end)
        return watermark

    def catch_up(self, source_df: DataFrame, end: datetime) -> None:
        """Materialize incrementally from the current watermark up to ``end``."""
        watermark = self.materialized_until()
        if watermark < end:
            self.materialize(source_df, end, after=watermark)

    def follow(self, source_table: Table, end: datetime) -> None:
        """Sync from a source table up to ``end``, including late-arriving rows at or before the watermark."""
        marker = CommitMarker(f"source {source_table.path}", source_table.version())
        watermark = self.materialized_until()
        changes_df = self.view.select(
            source_table.written_since(self.table.marks().get(marker.writer, 0))
        )
        self.push(
            changes_df.filter(f"{self.view.time} <= {timestamp(watermark)}"), marker
        )
        self.catch_up(source_table.read(), end)

    def read(self) -> DataFrame:
        """Return all stored rows, including expired ones, with an ``expires_at`` column."""
        view = self.view
        expiry_expr = f"{view.time} + {interval(view.lifetime)} AS expires_at"
        return self.table.read().selectExpr(
            view.key, view.time, expiry_expr, *view.features
        )

    def unexpired(self, as_of: datetime) -> DataFrame:
        """Return the stored rows that have not expired at ``as_of``."""
        return self.read().filter(f"expires_at >= {timestamp(as_of)}")

    def with_expiry_flag(self, as_of: datetime) -> DataFrame:
        """Return all stored rows with an ``is_expired`` flag evaluated at ``as_of``."""
        view = self.view
        is_expired_expr = f"expires_at < {timestamp(as_of)} AS is_expired"
        return self.read().selectExpr(
            view.key, view.time, "expires_at", is_expired_expr, *view.features
        )

    def lookup(self, requests_df: DataFrame, time_col: str) -> DataFrame:
        """Join features to each request, with their ``status`` at request time: present, expired or missing."""
        view = self.view
        status_expr = f"""CASE WHEN expires_at IS NULL THEN 'missing' WHEN expires_at < {time_col} THEN 'expired'
                          ELSE 'present' END"""
        features_df = self.read().withColumnRenamed(view.time, "feature_timestamp")
        return lookup_join(requests_df, features_df, [view.key]).selectExpr(
            *requests_df.columns,
            f"{status_expr} AS status",
            "feature_timestamp",
            *(
                f"IF(expires_at < {time_col}, NULL, {name}) AS {name}"
                for name in view.features
            ),
        )
