"""Ranking and row numbering without shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from shelfrank.sources.scratch import materialize

# monotonically_increasing_id stores the row position in these lower bits and the partition id in the upper bits.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by the SQL ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn(rank_col, expr(rank_expr)).filter(f"{rank_col} <= {n}")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group by the SQL ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_n_global(
    df: DataFrame, score_col: str, tiebreaker: str, n: int, rank_col: str
) -> DataFrame:
    """Return the ``n`` highest-scoring rows, ranked from 1. Ties go to the smaller ``tiebreaker``."""
    top_n = df.orderBy(desc(score_col), tiebreaker).limit(n)
    entry_expr = (
        f"struct(-{score_col} AS lead, {tiebreaker} AS tie, struct(*) AS fields)"
    )
    ordered = top_n.selectExpr(f"sort_array(collect_list({entry_expr})) AS entries")
    return ordered.selectExpr("posexplode(entries)").selectExpr(
        f"pos + 1 AS {rank_col}", "col.fields.*"
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, first: int = 0
) -> tuple[DataFrame, int]:
    """Number all rows consecutively by the unique sort key ``order_by``. Returns the DataFrame and its row count.

    The sort is distributed; only the size of each sorted partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_expr = f"CAST(shiftright(_place, {_POSITION_BITS}) AS INT)"
    sizes = dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=first
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    numbered = sorted_df.withColumn(
        output_col, expr(f"{offset_expr} + _place % {1 << _POSITION_BITS}")
    ).drop("_place")
    return numbered, sum(sizes.values())
