"""Hot key detection and salted joins for skewed data."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from shelfrank.session import shuffle_partitions

# Below this many rows, splitting a key costs more than it saves.
MIN_HOT_ROWS = 10_000
SAMPLED_SHARE = 0.01
_DRAWS_PER_SLICE = 20


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that are too frequent for one task, with their estimated row count. Falsy if empty."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> str:
        """A SQL predicate that matches rows with a hot key."""
        if not self:
            return "false"
        return f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{value}L' for value in self.hashes)})"


def find_hot_keys(keys: Sequence[str], df: DataFrame, *other_dfs: DataFrame) -> HotKeys:
    """Find the keys, including null, that would each fill at least half an average shuffle partition.

    By that definition there are at most two per partition. They are estimated from a sample of the key
    columns. The estimate only affects how work is distributed, so sampling error cannot change a result.
    """
    all_keys = reduce(
        DataFrame.union, (side.select(*keys) for side in (df, *other_dfs))
    )
    return find_hot_keys_in_sample(keys, all_keys.sample(SAMPLED_SHARE, seed=0))


def find_hot_keys_in_sample(keys: Sequence[str], sample: DataFrame) -> HotKeys:
    """Find hot keys in rows already sampled at ``SAMPLED_SHARE``. Use when the keys are expensive to compute."""
    counts = sample.groupBy(xxhash64(*keys).alias("hash")).count()
    threshold = counts.selectExpr(
        f"sum(count) / {2 * shuffle_partitions(sample.sparkSession)}"
    ).scalar()
    hot_df = counts.filter(
        col("count") >= greatest(threshold, lit(MIN_HOT_ROWS * SAMPLED_SHARE))
    )
    hot_counts = dict(hot_df.collect())
    return HotKeys(
        tuple(keys),
        tuple(sorted(hot_counts)),
        round(sum(hot_counts.values()) / SAMPLED_SHARE),
    )


def range_bucket_hot_keys(
    df: DataFrame, hot: HotKeys, order_by: Sequence[str], count: int | None = None
) -> Column:
    """Return a bucket id that splits hot-key rows into ``count`` roughly equal ranges. Other rows get 0.

    ``order_by`` names the non-null bigint sort columns. Bounds are sampled, so even a burst at one timestamp is split.
    """
    if not hot:
        return lit(0)
    count = count or 4 * shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _DRAWS_PER_SLICE * count / hot.rows)
    samples = sorted(
        df.filter(hot.condition).select(*order_by).sample(fraction, seed=0).collect()
    )
    split_points = samples[:: len(samples) // count + 1] or [[0] * len(order_by)]
    bounds = f"from_json('{json.dumps(split_points)}', 'array<array<bigint>>')"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(split_points).bit_length()))
    )
    bisect = f"(below, step) -> IF(get({bounds}, below + step - 1) <= array({', '.join(order_by)}), below + step, below)"
    return expr(f"IF({hot.condition}, aggregate(array({steps}), 0, {bisect}), 0)")


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot-key rows of ``df`` and replicate the matching ``lookup`` rows for each salt value.

    Returns both sides and the join keys. Without hot keys, both sides are unchanged.
    """
    if not hot:
        return df, lookup, list(hot.keys)
    num_salts = 4 * shuffle_partitions(df.sparkSession)
    # The partition id spreads duplicate rows across salts and, unlike a random number, is stable across task retries.
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = pmod(F.hash(*atomic_cols, spark_partition_id()), lit(num_salts))
    salted = df.withColumn("_salt", when(expr(hot.condition), salt).otherwise(0))
    aligned = lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in hot.keys}
    )
    replicated = aligned.withColumn(
        "_salt", expr(f"explode(sequence(0, IF({hot.condition}, {num_salts - 1}, 0)))")
    )
    return salted, replicated, [*hot.keys, "_salt"]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys. ``how`` is inner, left, semi or anti.

    Adaptive query execution can't split a hot key when the lookup side comes directly from an aggregation or a window.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    df, lookup, join_keys = salt_join_inputs(
        df, lookup, find_hot_keys(keys, df) if hot is None else hot
    )
    return df.join(lookup, join_keys, how).drop("_salt")
