"""Point-in-time (as-of) join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from shelfrank.functions.expressions import all_not_null
from shelfrank.functions.times import epoch_micros, interval
from shelfrank.operators.skew import HotKeys, range_bucket_hot_keys, find_hot_keys


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    max_age: timedelta,
    *,
    hot: HotKeys | None = None,
    hot_slices: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key in ``[left_time - max_age, left_time]``.

    Both bounds are inclusive. Timestamp ties are broken by the greatest values in the remaining right columns.
    Unmatched left rows are kept, with nulls in the right columns.

    Both sides are unioned into one timeline per key and the latest right row is forward-filled, so the
    cost is linear where a range join would be quadratic. A hot key's timeline is split into ``hot_slices``
    slices of equal row count (by default a few per shuffle partition), which run in separate tasks.
    """
    value_columns = [column for column in right.columns if column not in keys]
    conflicting_columns = set(value_columns) & set(left.columns)
    if conflicting_columns:
        raise ValueError(
            f"both sides have the columns: {', '.join(sorted(conflicting_columns))}"
        )
    match_fields = ", ".join(
        [right_time, *(column for column in value_columns if column != right_time)]
    )
    right_rows = right.filter(all_not_null(*keys, right_time)).selectExpr(
        *keys, f"{right_time} AS _time", f"struct({match_fields}) AS _match"
    )
    left_rows = left.selectExpr("*", f"{left_time} AS _time")

    hot = find_hot_keys(keys, left_rows, right_rows) if hot is None else hot
    can_match = all_not_null(*keys, "_time")
    micros_expr = f"{epoch_micros('_time')} AS _micros"
    # At equal timestamps, right rows sort first and left rows can be split freely across slices.
    left_rows = left_rows.selectExpr(
        "*", micros_expr, "shiftrightunsigned(xxhash64(*), 1) AS _turn"
    )
    right_rows = right_rows.selectExpr("*", micros_expr, "-1L AS _turn")
    combined = left_rows.filter(can_match).unionByName(
        right_rows, allowMissingColumns=True
    )
    time_slice = range_bucket_hot_keys(combined, hot, ["_micros", "_turn"], hot_slices)
    # Rows with a null join key or timestamp never match, so distribute them by hash to avoid skew.
    left_rows = left_rows.withColumn(
        "_slice", when(expr(can_match), time_slice).otherwise(col("_turn"))
    )
    left_rows, right_rows = (
        df.drop("_micros", "_turn")
        for df in (left_rows, right_rows.withColumn("_slice", time_slice))
    )
    timeline = left_rows.unionByName(
        _slice_right_rows(left_rows, right_rows, hot) if hot else right_rows,
        allowMissingColumns=True,
    )

    latest_match = f"""last(_match, true) OVER (PARTITION BY {", ".join(keys)}, _slice
                 ORDER BY _time, _match NULLS LAST ROWS UNBOUNDED PRECEDING)"""
    within_max_age = f"_latest.{right_time} >= _time - {interval(max_age)}"
    return (
        timeline.withColumn("_latest", expr(latest_match))
        .filter("_match IS NULL")
        .selectExpr(
            *left.columns,
            *(
                f"IF({within_max_age}, _latest.{name}, NULL) AS {name}"
                for name in value_columns
            ),
        )
    )


def _slice_right_rows(
    left_rows: DataFrame, right_rows: DataFrame, hot: HotKeys
) -> DataFrame:
    """Deduplicate hot-key right rows by timestamp and seed each slice with the latest row from earlier slices.

    Other keys pass through unchanged. The window that finds the seed rows sorts only one row per key and slice.
    """
    latest_match = expr("max(_match) AS _match")
    hot_rows = (
        right_rows.filter(hot.condition)
        .groupBy(*hot.keys, "_slice", "_time")
        .agg(latest_match)
    )
    previous_match = f"""last(_match, true) OVER (PARTITION BY {", ".join(hot.keys)} ORDER BY _slice
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    seed_rows = (
        left_rows.filter(f"{hot.condition} AND {all_not_null(*hot.keys, '_time')}")
        .unionByName(hot_rows, allowMissingColumns=True)
        .groupBy(*hot.keys, "_slice")
        .agg(latest_match)
        .withColumn("_match", expr(previous_match))
        .filter("_match IS NOT NULL")
    )
    return (
        right_rows.filter(f"NOT {hot.condition}")
        .unionByName(hot_rows)
        .unionByName(seed_rows, allowMissingColumns=True)
    )
