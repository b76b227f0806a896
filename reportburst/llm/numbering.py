"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, keys: list[str], order: list[str], cells: int) -> DataFrame:
    """Add ``rank``, gapless from 0 within each combination of ``keys``.

    Each group is dealt into ``cells`` cells by a hash of ``order``; rows are numbered within a cell, after those
    of the cells before it. So a group that holds most rows is still numbered by many tasks. ``order`` must
    tell rows apart, and ``rows`` must be a stored table, since it is read twice.
    """
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(max(cells, 1))))
    counts = dealt.groupBy(*keys, "_cell").count()
    before = counts.withColumn("_before", F.sum("count").over(Window.partitionBy(*keys).orderBy("_cell")) - F.col("count"))
    own = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(before.drop("count"), [*keys, "_cell"]).withColumn(
        "rank", F.col("_before") + F.col("_own")).drop("_cell", "_own", "_before")
