"""Serve a stream of recommendation requests through a TTL cache."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.expressions import exprs
from shelfrank.operators.checks import key_filter
from shelfrank.operators.skew import find_hot_keys
from shelfrank.serving.cache import PRODUCT_IDS, RecommendationCache, replay_requests
from shelfrank.serving.service import (
    PLACEHOLDER_FALLBACK,
    Fallback,
    with_recommendations,
)
from shelfrank.sources.scratch import cached
from shelfrank.sources.tables import CommitMarker, Table
from shelfrank.streaming.job import StreamJob
from shelfrank.training.model import Model


class RequestServing(StreamJob):
    """Serves time-ordered requests, scoring a user only if their cache entry is missing or expired."""

    @cached_property
    def cache(self) -> RecommendationCache:
        """The latest recommendations for each requesting user."""
        return RecommendationCache(self.spark, f"{self.folder}/cache")

    @cached_property
    def answers(self) -> Table:
        """One row per request, with its ``outcome``, its ``items`` and, for fallbacks, a ``note``."""
        return Table(self.spark, f"{self.folder}/answers")

    def start(
        self,
        requests: DataFrame,
        model: Model,
        fallback: Fallback = PLACEHOLDER_FALLBACK,
    ) -> list[StreamingQuery]:
        """Start the job on a stream of requests. Cache entries from a different model are treated as expired."""
        return [
            self._to_table(
                requests, self.cache.table, partial(self._answer, model, fallback)
            )
        ]

    def usage(self) -> DataFrame:
        """Return cumulative hit and miss counts and the current entry for each cached user."""
        counts = (
            self.answers.read()
            .groupBy("user_id")
            .agg(
                *exprs(
                    "count_if(outcome = 'hit') AS hit_count",
                    "count_if(outcome = 'miss') AS miss_count",
                )
            )
        )
        return counts.join(self.cache.table.read(), "user_id").selectExpr(
            *counts.columns, "expires_at", PRODUCT_IDS
        )

    def _answer(
        self,
        model: Model,
        fallback: Fallback,
        requests: DataFrame,
        marker: CommitMarker,
    ) -> None:
        hot_keys = find_hot_keys(["user_id"], requests)
        user_filter = key_filter(requests, "user_id")
        model, stored = model.for_users(requests, user_filter), self.cache.for_users(
            requests, user_filter
        ).entries(model)
        # Replay the miss that created each stored entry first, to restore the cache state from before this batch.
        last_misses = stored.selectExpr("user_id", "computed_at AS requested_at")
        lookups = requests.unionByName(last_misses, allowMissingColumns=True)
        outcomes = replay_requests(
            lookups, model, self.cache.lifetime, hot_keys
        ).filter("request_id IS NOT NULL")

        misses = (
            outcomes.filter("outcome = 'miss'")
            .groupBy("user_id")
            .agg(*exprs("max(computed_at) AS computed_at"))
        )
        scored = self.cache.compute(model, misses)
        current_entries = scored.unionByName(stored.join(scored, "user_id", "anti"))
        with cached(model.users), cached(stored), cached(outcomes), cached(scored):
            self.answers.append(
                with_recommendations(outcomes, current_entries, fallback, hot_keys),
                marker,
            )
            self.cache.table.upsert(scored, marker)
