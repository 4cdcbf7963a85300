"""Chain-order positions inside large partitions without one giant sort per partition.

A block partition can hold an hour of traffic.  Ranking all of it with one window would
sort the whole partition in a single task.  Instead rows are ranked inside a finer group
(a block or ledger) whose order agrees with the sort key, and each group's offset is the
running total of the group sizes before it, computed on the tiny per-group table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_within(df: DataFrame, partition_col: str, group_col: str, order_cols: Sequence[str],
                    name: str = "position", group_sizes: DataFrame | None = None) -> DataFrame:
    """Add the 0-based rank of each row by ``order_cols`` within ``partition_col``.

    ``group_col`` must sort the same way as the leading order column (every row of an
    earlier group precedes every row of a later one), as block numbers and ledger
    sequences do for times and tokens.  ``group_sizes`` (columns ``partition_col``,
    ``group_col``, ``_group_rows``) lets a caller count rows per group from a narrower
    input than ``df``, so the wide input is not computed twice.
    """
    within = Window.partitionBy(partition_col, group_col).orderBy(*order_cols)
    ranked = df.withColumn("_rank_in_group", F.row_number().over(within) - 1)
    sizes = group_sizes if group_sizes is not None else (
        df.groupBy(partition_col, group_col).agg(F.count(F.lit(1)).alias("_group_rows")))
    before = Window.partitionBy(partition_col).orderBy(group_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(partition_col, group_col,
                           F.coalesce(F.sum("_group_rows").over(before), F.lit(0)).alias("_offset"))
    return (ranked.join(offsets, [partition_col, group_col], "inner")
            .withColumn(name, (F.col("_offset") + F.col("_rank_in_group")).cast("bigint"))
            .drop("_offset", "_rank_in_group"))


def position_by(df: DataFrame, partition_col: str, order_cols: Sequence[str],
                name: str = "position") -> DataFrame:
    """0-based rank within a partition whose size is bounded by construction (e.g. 3,600 blocks)."""
    w = Window.partitionBy(partition_col).orderBy(*order_cols)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
