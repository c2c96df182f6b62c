"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Return the running session, or start one. ``config`` overrides the library's defaults."""
    spark_conf = SparkConf().setAll(list({**DEFAULT_CONFIG, **(config or {})}.items()))
    if master:
        spark_conf.setMaster(master)
    spark = (
        SparkSession.builder.appName("shelfrank").config(conf=spark_conf).getOrCreate()
    )
    for key, value in get_local_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core instead of Spark's 200, unless already set."""
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    return {}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def by_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a SQL setting, unless it is already set on the session.

    Unlike ``configured``, this never leaks the setting when blocks overlap across threads.
    """
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


class JobPool(ThreadPoolExecutor):
    """Runs independent Spark jobs concurrently, inheriting the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, max_workers: int = 4):
        super().__init__(max_workers=max_workers)
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )
