"""Hourly trending products, used as real-time fallback recommendations."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.expressions import all_not_null, exprs
from shelfrank.functions.times import time_bucket_start, timestamp
from shelfrank.operators.ranking import top_n_per_group
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.scratch import cached
from shelfrank.sources.tables import KeyedTable, CommitMarker, Table
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.lateness import LatenessPolicy
from shelfrank.training.interactions import PAIR_KEYS

_HOUR = timedelta(hours=1)


class TrendingProducts(StreamJob):
    """Ranks the top products by distinct users in hourly tumbling windows, including the current open window."""

    punctuality = LatenessPolicy(early=_HOUR, late=_HOUR)

    @cached_property
    def table(self) -> KeyedTable:
        """Hourly rankings with columns window_start, rec_rank, product_id and user_count."""
        return KeyedTable(
            self.spark, f"{self.folder}/lists", ["window_start", "rec_rank"]
        )

    @cached_property
    def _touches(self) -> Table:
        return Table(self.spark, f"{self.folder}/touches")

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw events."""
        valid = events.filter(all_not_null(*PAIR_KEYS)).filter(
            self.punctuality.condition
        )
        hourly_events = valid.selectExpr(
            f"{time_bucket_start('event_time', _HOUR)} AS window_start", *PAIR_KEYS
        )
        return [self._to_table(hourly_events, self.table, self._update_lists)]

    def _update_lists(self, hourly_events: DataFrame, marker: CommitMarker) -> None:
        """Recompute rankings for the hours the batch spans. Rankings never shrink, so an upsert fully replaces them."""
        with cached(hourly_events.distinct()) as interactions:
            bounds = interactions.selectExpr(
                "min(window_start)", "max(window_start)"
            ).first()
            first, last = (hour or datetime.min for hour in bounds)
            self._touches.append(
                interactions,
                marker,
                note={"first": first.isoformat(), "last": last.isoformat()},
            )
        counts = (
            self._touches.read(
                lambda meta: meta["first"] <= last.isoformat()
                and first.isoformat() <= meta["last"]
            )
            .filter(f"window_start BETWEEN {timestamp(first)} AND {timestamp(last)}")
            .groupBy("window_start", "product_id")
            .agg(*exprs("count(DISTINCT user_id) AS user_count"))
        )
        top_products = top_n_per_group(
            counts,
            ["window_start"],
            "user_count DESC, product_id",
            LIST_LENGTH,
            "rec_rank",
        )
        self.table.upsert(
            top_products.select("window_start", "rec_rank", "product_id", "user_count"),
            marker,
        )
