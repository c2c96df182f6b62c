"""Feature views, which define a source's feature columns, entity key and TTL."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shelfrank.functions.times import timestamp
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.checks import require_columns
from shelfrank.operators.ranking import first_per_group
from shelfrank.operators.skew import HotKeys
from shelfrank.settings import FEATURE_TTL
from shelfrank.warehouse.user_features import ACTIVITY_COUNTS, SESSION_MINUTES


@dataclass(frozen=True)
class FeatureView:
    """Typed ``features`` for an entity ``key``. A row is valid from ``time`` to ``time + lifetime``, inclusive.

    Source rows with the same key and timestamp are assumed to be duplicates.
    """

    name: str
    key: str
    time: str
    features: Mapping[str, str]
    lifetime: timedelta

    def select(self, source_df: DataFrame) -> DataFrame:
        """Select the view's columns and cast the features, keeping duplicates. Raise if a column is missing."""
        require_columns(
            source_df,
            [self.key, self.time, *self.features],
            f"the source of {self.name}",
        )
        cast_exprs = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.features.items()
        )
        return source_df.selectExpr(self.key, self.time, *cast_exprs)

    def rows(self, source_df: DataFrame) -> DataFrame:
        """Return the deduplicated feature rows, one per entity and timestamp."""
        return self.select(source_df).distinct()

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each entity."""
        return first_per_group(df, [self.key], f"{self.time} DESC")

    def valid_at(self, source_df: DataFrame, as_of: datetime) -> DataFrame:
        """Return each entity's latest unexpired features at ``as_of``, with their ``feature_timestamp``."""
        within_ttl = f"{self.time} BETWEEN {timestamp(as_of - self.lifetime)} AND {timestamp(as_of)}"
        return self.newest(self.select(source_df).filter(within_ttl)).withColumnRenamed(
            self.time, "feature_timestamp"
        )

    def attach(
        self,
        df: DataFrame,
        time_col: str,
        source_df: DataFrame,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Point-in-time join features to ``df`` as of ``time_col``. Rows without valid features get nulls."""
        history_df = self.select(source_df).withColumnRenamed(
            self.time, "feature_timestamp"
        )
        return as_of_join(
            df,
            history_df,
            [self.key],
            time_col,
            "feature_timestamp",
            self.lifetime,
            hot=hot_keys,
        )


USER_FEATURES = FeatureView(
    name="user_features",
    key="user_id",
    time="event_timestamp",
    features={**dict.fromkeys(ACTIVITY_COUNTS, "bigint"), SESSION_MINUTES: "float"},
    lifetime=FEATURE_TTL,
)
