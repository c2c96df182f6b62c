"""Resample sources to match target weights, using only DataFrame operations.

Document sizes are summed per source, and the budget is allocated across sources by weight. A source's sampling rate
is its target size divided by its input size. Each document is emitted ``floor(rate)`` times, plus once more if its
hash, scaled to [0, 1), is below the fractional part of the rate.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.llm.columns import attach, digest, word_count
from shelfrank.operators.ranking import add_row_numbers
from shelfrank.sources.scratch import Workspace, materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size`` with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixParams:
    """Mixing settings. ``budget`` is the output-to-input size ratio, and ``max_repeats`` caps each sampling rate.

    Sampling a source with few documents can miss its target by a wide margin. If the relative error exceeds
    ``tolerance``, the next seed is tried. If all ``attempts`` seeds exceed it, the one with the lowest error is used.
    """

    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0
    tolerance: float = 0.02
    attempts: int = 16


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default_weight``."""
    weight_map = create_map(
        *(lit(x) for name, weight in weights.items() for x in (name, float(weight)))
    )
    weight = coalesce(
        weight_map.cast("map<string, double>")[col("source")],
        lit(float(default_weight)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = add_row_numbers(sources, [asc_nulls_last("source")], "turn")
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return numbered.withColumn(
            "weight", weight_array[col("turn") % len(weights)]
        ).drop("turn")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    params: MixParams = MixParams(),
    size: Column | None = None,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size``, ``target``, ``rate`` and ``seed``.

    ``size`` defaults to the word count, with null treated as 0. A null ``source`` is treated as a separate source,
    and a source of size 0 has rate 0. Sampling uses a seeded hash of only ``doc_id`` and size, so it is deterministic
    and duplicate rows get the same number of copies. Other columns are preserved and existing output columns are
    overwritten. Empty input produces empty output.
    """
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    sized_docs = documents.withColumn("size", size)
    source = col("source").cast("string")
    with Workspace(documents.sparkSession) as workspace:
        doc_sizes = workspace.store(
            sized_docs.select(source.alias("source"), "doc_id", "size")
        )
        sources = workspace.store(
            weighting(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        rates = workspace.store(_compute_sampling_rates(sources, params))
        seeds = _select_seeds(attach(doc_sizes, digest(source), rates), params)
        plan = materialize(rates.join(seeds, "source_key"))
    return attach(sized_docs, digest(source), plan).withColumn(
        "copies", _copies(col("seed"))
    )


def mix(
    documents: DataFrame,
    weighting: Weighting,
    params: MixParams = MixParams(),
    size: Column | None = None,
) -> DataFrame:
    """Return the resampled corpus, emitting each row unchanged the number of times set by ``plan_mix``."""
    size = word_count(col("text")) if size is None else size
    nested = documents.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("document")
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        plan_mix(nested, weighting, params, col("size"))
        .select("document", repeats)
        .select("document.*")
    )


def _compute_sampling_rates(sources: DataFrame, params: MixParams) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its limit."""
    weight = col("weight")
    limit = col("source_size") * float(params.max_repeats)
    scale, prev_capped = 0.0, -1
    while True:
        capped = limit <= weight * scale
        remaining = F.sum("source_size") * float(params.budget) - F.sum(
            when(capped, limit).otherwise(0)
        )
        n_capped, new_scale = sources.agg(
            count_if(capped), try_divide(remaining, F.sum(when(~capped, weight)))
        ).first()
        if n_capped == prev_capped or new_scale is None:
            break
        scale = max(new_scale, scale)
        prev_capped = n_capped
    target = least(weight * scale, limit)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    join_key = digest(col("source")).alias("source_key")
    return sources.select(
        join_key, "source_size", target.alias("target"), rate.alias("rate")
    )


def _copies(seed: Column) -> Column:
    uniform_hash = shiftrightunsigned(
        xxhash64(seed.cast("long"), "doc_id", "size"), 11
    ) / float(1 << 53)
    return floor("rate") + (uniform_hash < col("rate") - floor("rate")).cast("long")


def _select_seeds(docs_with_rates: DataFrame, params: MixParams) -> DataFrame:
    """Select the first seed within tolerance of each source's target, falling back to the one with the lowest error."""
    seeds = range(params.seed, params.seed + params.attempts)
    sampled_sizes = array(
        *(F.sum(col("size") * _copies(lit(seed))) for seed in seeds)
    ).alias("taken")
    source_totals = docs_with_rates.groupBy("source", "target").agg(sampled_sizes)
    target = col("target")
    errors = transform(
        "taken",
        lambda total: greatest(F.abs(total - target), target * params.tolerance),
    )
    best_seed = params.seed + array_position(errors, array_min(errors)) - 1
    return source_totals.select(
        digest(col("source")).alias("source_key"), best_seed.alias("seed")
    )
