"""Approximate traffic metrics using sketches. Each report scans the events once and shuffles only the sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.expressions import all_not_null, exprs
from shelfrank.training.interactions import PAIR_KEYS

_DISTINCT_COUNT_EXPRS = {
    "users": "user_id",
    "products": "product_id",
    "pairs": "xxhash64(user_id, product_id)",
}
_MERGE_GROUPS = 128


def daily_reach(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily active users and trailing 7-day distinct users, products and pairs for each day with events.

    Expects staged events. The HyperLogLog standard error is 1.04 / sqrt(2 ** ``precision_bits``), 0.8% by default.
    """
    sketches = (
        f"hll_sketch_agg({expr}, {precision_bits:d}) AS {name}"
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    )
    return (
        events.filter(all_not_null(*PAIR_KEYS, "event_timestamp"))
        .groupBy(F.expr("CAST(event_timestamp AS DATE) AS day"))
        .agg(*exprs("count(*) AS events", *sketches))
        .selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(F.expr("date_add(day, days_later) AS event_date"))
        .agg(
            *exprs(
                "sum(IF(days_later = 0, events, 0)) AS event_count",
                "sum(IF(days_later = 0, hll_sketch_estimate(users), 0)) AS daily_users",
                *(
                    f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_7d"
                    for name in _DISTINCT_COUNT_EXPRS
                ),
            )
        )
        .filter("event_count > 0")
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every user and product with at least ``min_share`` of the events, and none with under half of that.

    The frequent-items sketch is sized to keep its error below a tenth of ``min_share``. Partial sketches are
    merged in two stages so that no single task has to read them all.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    sketches = ", ".join(
        f"""struct('{entity}' AS entity, count({key}) AS size,
                   approx_top_k_accumulate({key}, {max_tracked}) FILTER (WHERE {key} IS NOT NULL) AS sketch)"""
        for entity, key in zip(("user", "product"), PAIR_KEYS)
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        events.selectExpr(
            *PAIR_KEYS, f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(*exprs(f"array({sketches}) AS entities"))
        .selectExpr("inline(entities)")
        .groupBy("entity")
        .agg(*exprs("sum(size) AS total_rows", f"{top_k_expr} AS heaviest"))
        .selectExpr(
            "entity", "inline(heaviest) AS (entity_id, estimated_rows)", "total_rows"
        )
        .filter(f"estimated_rows >= {0.75 * min_share}D * total_rows")
    )
