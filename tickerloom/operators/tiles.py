"""Exact pairwise comparison of the series within a group of any size.

Each group is split into blocks. Each pair of blocks (a tile) is hash-partitioned to a task and
compared using matrix operations. No task holds more than two blocks at once, and only the
comparison results are materialized as rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.operators.arrays import Columns, map_groups, n_rows, take
from tickerloom.operators.skew import split_into_blocks
from tickerloom.schemas import Schema


class Tile(NamedTuple):
    """Two blocks of one group, each sorted by symbol. On the diagonal they are the same block."""

    left: Columns
    right: Columns
    is_diagonal: bool


def compare_tiles(
    series: DataFrame,
    group_columns: Sequence[str],
    compare: Callable[[Tile], Columns],
    schema: Schema,
    block_size: int,
) -> DataFrame:
    """Apply `compare` to tiles that cover each pair of distinct symbols in a group exactly once."""

    def compare_blocks(rows: Columns) -> Columns:
        first = rows["first_block"][0]
        second = rows["second_block"][0]
        tile = Tile(
            take(rows, rows["block"] == first),
            take(rows, rows["block"] == second),
            first == second,
        )
        return (
            compare(tile)
            if n_rows(tile.left) and n_rows(tile.right)
            else dict.fromkeys(schema, np.empty(0))
        )

    blocks = split_into_blocks(series, group_columns, "symbol", block_size)
    tiled = blocks.selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS other"
    ).selectExpr(
        *series.columns,
        "block",
        "least(block, other) AS first_block",
        "greatest(block, other) AS second_block"
    )
    return map_groups(
        tiled, [*group_columns, "first_block", "second_block"], compare_blocks, schema
    )
