"""A second-stage ranker that reorders the factor model's candidates by purchase probability.

The reranker adds catalog attributes and post-training activity, which the factor model lacks. It is trained at
a historical cutoff, with features computed only from earlier data and labels taken from later purchases.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from shelfrank.features.view import USER_FEATURES
from shelfrank.functions.expressions import exprs
from shelfrank.functions.times import timestamp
from shelfrank.operators.ranking import top_n_per_group
from shelfrank.prediction.classifier import fit_classifier, log_scaled
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.scratch import materialize
from shelfrank.training.evaluation import with_targets
from shelfrank.training.interactions import get_distinct_pairs
from shelfrank.training.model import Model

# User features are constant within a list, so they affect its order only through interaction terms with model rank.
SIGNALS = (
    "model_score",
    "ln(model_rank)",
    "coalesce(stock > 0, false)",
    "IF(rating BETWEEN 1 AND 5, rating, 3)",
    *map(log_scaled, ("price", "product_events", "events_per_brand[brand]")),
    *map(log_scaled, USER_FEATURES.features),
    *(f"{log_scaled(name)} * ln(model_rank)" for name in USER_FEATURES.features),
)


@dataclass(frozen=True)
class Reranker:
    """Rerank candidates using features from staged ``events``, the ``catalog`` and the ``feature_history``.

    ``period`` is both the lookback window for activity features and the label horizon.
    """

    events: DataFrame
    catalog: DataFrame
    feature_history: DataFrame
    period: timedelta = timedelta(days=14)
    candidates: int = 3 * LIST_LENGTH

    def rerank(
        self,
        model: Model,
        requests: DataFrame,
        as_of: datetime,
        count: int = LIST_LENGTH,
    ) -> DataFrame:
        """Return the top ``count`` reranked candidates for each user in the model with a request by ``as_of``."""
        filtered_model = model.for_users(
            requests.filter(f"requested_at <= {timestamp(as_of)}")
        )
        candidate_lists = materialize(filtered_model.matches(self.candidates))
        scored = self._with_signals(candidate_lists, as_of).withColumn(
            "score", self._learn(candidate_lists, as_of)
        )
        top_candidates = top_n_per_group(
            scored, ["user_id"], "score DESC, model_rank", count, "rec_rank"
        )
        return top_candidates.select(
            "user_id", "rec_rank", "product_id", "score", "model_rank", "model_score"
        )

    def _learn(self, candidate_lists: DataFrame, as_of: datetime) -> Column:
        """Fit the purchase probability on buyers only, since users without purchases provide no ranking signal."""
        buyers = with_targets(
            candidate_lists,
            get_distinct_pairs(
                self._period_before(as_of).filter("event_type = 'purchase'")
            ),
        )
        examples = self._with_signals(buyers, as_of - self.period)
        return fit_classifier(
            examples, SIGNALS, "array_contains(targets, product_id)", ridge=1e-4
        )

    def _with_signals(self, candidate_lists: DataFrame, cutoff: datetime) -> DataFrame:
        """Return one row per candidate with the input columns for ``SIGNALS``, as of ``cutoff``.

        User features are joined before the candidate lists are exploded.
        """
        recent_events = self._period_before(cutoff)
        products = self.catalog.select(
            "product_id", "brand", "price", "rating", "stock"
        )
        product_event_counts = recent_events.groupBy("product_id").agg(
            *exprs("count(*) AS product_events")
        )
        brand_affinity = (
            recent_events.join(products.filter("brand IS NOT NULL"), "product_id")
            .groupBy("user_id", "brand")
            .count()
            .groupBy("user_id")
            .agg(
                *exprs(
                    "map_from_entries(collect_list((brand, count))) AS events_per_brand"
                )
            )
        )
        return (
            candidate_lists.join(brand_affinity, "user_id", "left")
            .join(
                USER_FEATURES.valid_at(self.feature_history, cutoff), "user_id", "left"
            )
            .selectExpr("*", "inline(matches)")
            .withColumnsRenamed({"rec_rank": "model_rank", "score": "model_score"})
            .filter("product_id IS NOT NULL")
            .join(
                materialize(products.join(product_event_counts, "product_id", "left")),
                "product_id",
                "left",
            )
        )

    def _period_before(self, cutoff: datetime) -> DataFrame:
        start = timestamp(cutoff - self.period)
        end = timestamp(cutoff)
        return self.events.filter(
            f"event_timestamp >= {start} AND event_timestamp < {end}"
        )
