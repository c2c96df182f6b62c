"""Storage locations for a deployment of the recommender."""

from functools import cached_property

from pyspark.sql import SparkSession

from shelfrank.features.online import OnlineTable
from shelfrank.features.view import USER_FEATURES
from shelfrank.serving.cache import RecommendationCache
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.tables import Table
from shelfrank.training.registry import Registry


class Deployment:
    """The standard storage layout under ``root``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.online_features = OnlineTable(
            spark, f"{self.root}/features/online", USER_FEATURES
        )
        self.feature_snapshots = Table(spark, f"{self.root}/features/snapshots")
        self.registry = Registry(spark, f"{self.root}/registry")
        self.cache = RecommendationCache(spark, f"{self.root}/cache")

    @cached_property
    def raw(self) -> Namespace:
        """The namespace for raw tables loaded from CSV."""
        return Namespace(self.spark, "raw", f"{self.root}/raw").open()

    @cached_property
    def analytics(self) -> Namespace:
        """The namespace for marts and published recommendations."""
        return Namespace(self.spark, "analytics", f"{self.root}/analytics").open()

    def stream_folder(self, job_name: str) -> str:
        """Return the directory for a streaming job."""
        return f"{self.root}/streams/{job_name}"
