"""Streaming jobs that maintain counts and features. Each micro-batch upserts only the changed rows.

Spark runs a partial aggregation before the shuffle, so a hot user key sends only one row per task to the state store.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfrank.features.online import OnlineTable
from shelfrank.functions.expressions import all_not_null, exprs
from shelfrank.functions.times import from_epoch_micros, timestamp
from shelfrank.operators.append_new import add_counts
from shelfrank.settings import RECENT_PERIOD
from shelfrank.sources.scratch import cached
from shelfrank.sources.tables import KeyedTable, CommitMarker, Table
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.lateness import LatenessPolicy
from shelfrank.training.interactions import PAIR_KEYS
from shelfrank.warehouse import marts
from shelfrank.warehouse.staging import EVENTS
from shelfrank.warehouse.user_features import ACTIVITY_COUNTS, activity_count_exprs


class UserActivity(StreamJob):
    """Maintains lifetime activity for the user dimension. Late events are always included."""

    @cached_property
    def table(self) -> KeyedTable:
        """One row per user with at least one event."""
        return KeyedTable(self.spark, f"{self.folder}/activity", ["user_id"])

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw events."""
        activity = marts.compute_lifetime_activity(EVENTS.select(events))
        return [self._to_table(activity, self.table, self.table.upsert, "update")]

    def read(self, users: DataFrame) -> DataFrame:
        """Return every user with their country and activity to date."""
        return marts.with_activity(
            users.select("user_id", "country"), self.table.read()
        )


class PairStrengths(StreamJob):
    """Counts events per user-product pair. Late events are always included."""

    @cached_property
    def table(self) -> KeyedTable:
        """One row per pair, with its ``interaction_strength`` and ``last_event``."""
        return KeyedTable(self.spark, f"{self.folder}/pairs", PAIR_KEYS)

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw events."""
        pairs = events.filter(all_not_null(*PAIR_KEYS)).groupBy(*PAIR_KEYS)
        strengths = pairs.agg(
            *exprs("count(*) AS interaction_strength", "max(event_time) AS last_event")
        )
        return [self._to_table(strengths, self.table, self.table.upsert, "update")]


class RecentCounts(StreamJob):
    """Maintains per-user activity counts over sliding seven-day windows that end at midnight.

    Events with a null user or event time, or outside the lateness bounds, are quarantined in ``set_aside``.
    """

    punctuality = LatenessPolicy()

    @cached_property
    def table(self) -> KeyedTable:
        """One row per user and ``window_end``, including open windows."""
        return KeyedTable(
            self.spark, f"{self.folder}/counts", ["user_id", "window_end"]
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of raw events."""
        is_valid = expr(f"user_id IS NOT NULL AND {self.punctuality.condition}")
        valid = events.filter(is_valid).selectExpr(
            "user_id", "event_type", "CAST(event_time AS DATE) AS day"
        )
        return [
            self._to_table(valid, self.table, self._count),
            self._to_files(events.filter(~is_valid), "set_aside"),
        ]

    def _count(self, events: DataFrame, marker: CommitMarker) -> None:
        day_offsets = f"explode(sequence(1, {RECENT_PERIOD.days})) AS days_ahead"
        increments = (
            events.groupBy("user_id", "day")
            .agg(*exprs(*activity_count_exprs()))
            .selectExpr("*", day_offsets)
            .groupBy(
                "user_id", expr("CAST(day + days_ahead AS TIMESTAMP_NTZ) AS window_end")
            )
            .agg(*exprs(*(f"sum({name}) AS {name}" for name in ACTIVITY_COUNTS)))
        )
        with cached(increments):
            (min_window_end,) = increments.selectExpr("min(window_end)").first()
            add_counts(
                self.table,
                increments,
                marker,
                f"window_end >= {timestamp(min_window_end or datetime.max)}",
            )


class FeaturePush(StreamJob):
    """Pushes feature rows to an online table. Rows may arrive out of order."""

    @cached_property
    def set_aside(self) -> Table:
        """Quarantined rows with a future or null timestamp."""
        return Table(self.spark, f"{self.folder}/set_aside")

    def start(
        self, features: DataFrame, online: OnlineTable, now: datetime | None = None
    ) -> list[StreamingQuery]:
        """Start the job, quarantining rows timestamped after ``now`` (default: each batch's processing time).

        Future timestamps indicate clock skew. Such rows would otherwise mask all valid updates until that time.
        """
        now_expr = (
            timestamp(now)
            if now
            else from_epoch_micros("unix_micros(current_timestamp())")
        )
        is_plausible = expr(f"coalesce({online.view.time} <= {now_expr}, false)")

        def push_batch(batch: DataFrame, marker: CommitMarker) -> None:
            self.set_aside.append(
                batch.filter("NOT is_plausible").drop("is_plausible"), marker
            )
            online.push(batch.filter("is_plausible"), marker)

        return [
            self._to_table(
                features.withColumn("is_plausible", is_plausible),
                online.table,
                push_batch,
            )
        ]
