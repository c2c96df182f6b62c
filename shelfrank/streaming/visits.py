"""Sessionize the event stream into visits separated by an inactivity gap.

Spark's ``session_window`` would sort all events for a hot user key in one task, and only emits closed sessions.
This module pre-aggregates events into one partial visit per user and time bucket, and also stores open visits.
"""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.expressions import exprs
from shelfrank.functions.times import interval, time_bucket
from shelfrank.operators.append_new import append_new_rows
from shelfrank.sources.tables import CommitMarker, Table
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.lateness import LatenessPolicy

_VISIT_AGGREGATES = (
    "min(started_at) AS started_at",
    "max(ended_at) AS ended_at",
    "sum(event_count) AS event_count",
    "sum(purchase_count) AS purchase_count",
)


def build_partial_visits(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate raw events by user and time bucket of length ``gap``. Each group always belongs to a single visit."""
    bucketed_events = events.selectExpr(
        "user_id",
        f"{time_bucket('event_time', gap)} AS slot",
        "event_time AS started_at",
        "event_time AS ended_at",
        "1 AS event_count",
        "IF(event_type = 'purchase', 1, 0) AS purchase_count",
    )
    return (
        bucketed_events.groupBy("user_id", "slot")
        .agg(*exprs(*_VISIT_AGGREGATES))
        .drop("slot")
    )


def merge_partial_visits(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's partial or complete visits that overlap or are at most ``gap`` apart."""
    window_spec = "PARTITION BY user_id ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        visits.selectExpr(
            "*",
            f"IF(started_at <= {prev_max_end} + {interval(gap)}, NULL, started_at) AS opens",
        )
        .selectExpr("*", f"max(opens) OVER ({window_spec}) AS visit")
        .groupBy("user_id", "visit")
        .agg(*exprs(*_VISIT_AGGREGATES))
        .drop("visit")
    )


class Visits(StreamJob):
    """Maintains the visits table.

    A late event may extend a visit or merge two visits. Events outside the lateness bounds are dropped.
    """

    gap = timedelta(minutes=30)
    punctuality = LatenessPolicy()

    @cached_property
    def table(self) -> Table:
        """Visits (user_id, started_at, ended_at, event_count, purchase_count), partitioned by end date."""
        return Table(self.spark, f"{self.folder}/visits")

    @cached_property
    def _counted(self) -> Table:
        return Table(self.spark, f"{self.folder}/counted_events")

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw events."""
        valid = events.filter(f"user_id IS NOT NULL AND {self.punctuality.condition}")
        projected = valid.select("event_id", "user_id", "event_type", "event_time")
        return [self._to_table(projected, self.table, self._extend)]

    def _extend(self, events: DataFrame, marker: CommitMarker) -> None:
        """Merge new events with the stored visits they could affect and overwrite those date partitions."""
        new_events = append_new_rows(
            self._counted, events.distinct(), "event_id", marker
        )
        (first_day,) = new_events.selectExpr(
            f"CAST(min(event_time) - {interval(self.gap)} AS DATE)"
        ).first()
        partitions = [
            meta["value"]
            for meta in self.table.notes()
            if meta["value"] >= str(first_day or date.max)
        ]
        visits = build_partial_visits(new_events, self.gap)
        if partitions:
            visits = visits.unionByName(
                self.table.read(lambda meta: meta["value"] in partitions)
            )
        self.table.replace_partitions(
            merge_partial_visits(visits, self.gap),
            to_date("ended_at"),
            partitions,
            marker,
        )
