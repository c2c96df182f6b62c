"""Pairwise processing of two DataFrames of any size in bounded tiles, as in block matrix multiplication."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfrank.functions.expressions import exprs
from shelfrank.sources.scratch import materialize

_TILE_KEYS = ["_group", "_row", "_column"]


def apply_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    tile_rows: int,
    group_col: str | None = None,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``tile_rows`` rows per side, covering each left-right row pair exactly once.

    If ``group_col`` names a column of both sides, only rows with the same value are paired, and larger groups
    get more tiles. Each side is hash-partitioned into blocks by its key. Both sides are read twice.
    """
    left, right = (
        side.withColumn("_group", expr(group_col or "'all'")) for side in (left, right)
    )
    sides = left.selectExpr("_group", "true AS is_left").union(
        right.selectExpr("_group", "false")
    )
    grid_sizes = sides.groupBy("_group").agg(
        *exprs(
            f"CAST(ceil(count_if(is_left) / {tile_rows}) AS INT) AS _rows",
            f"CAST(ceil(count_if(NOT is_left) / {tile_rows}) AS INT) AS _columns",
        )
    )
    grid_sizes = materialize(grid_sizes.filter("_rows > 0 AND _columns > 0"))

    def group_by_tile(
        side: DataFrame, key: str, axis: str, other_axis: str
    ) -> GroupedData:
        coords = (
            f"pmod(hash({key}), {axis}s) AS {axis}",
            f"explode(sequence(0, {other_axis}s - 1)) AS {other_axis}",
        )
        return (
            side.join(grid_sizes, "_group")
            .selectExpr(*side.columns, *coords)
            .groupBy(*_TILE_KEYS)
        )

    def process_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return func(
            left_block.drop_columns(_TILE_KEYS), right_block.drop_columns(_TILE_KEYS)
        )

    tiles = group_by_tile(left, keys[0], "_row", "_column").cogroup(
        group_by_tile(right, keys[1], "_column", "_row")
    )
    return tiles.applyInArrow(process_tile, schema)
