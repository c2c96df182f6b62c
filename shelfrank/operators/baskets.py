"""Aggregate each user's products into arrays."""

from pyspark.sql import DataFrame

from shelfrank.functions.expressions import exprs


def per_user(pairs: DataFrame, *aggregates: str) -> DataFrame:
    """Group distinct user-product ``pairs`` by ``user_id`` and apply SQL ``aggregates`` that collect arrays.

    Each user has at most one pair per product, so array length is bounded by the catalog size regardless of event
    count. Partial aggregation would not reduce the data, so the rows are repartitioned first and sorted only once.
    """
    return pairs.repartition("user_id").groupBy("user_id").agg(*exprs(*aggregates))
