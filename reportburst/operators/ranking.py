"""Exact row positions and per-group top-k without gathering a group into one task.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task, so one hot group
(one region holding a third of the rows) would be sorted by a single task, and a global position
(no partition key) would put the whole table in one task. :func:`positions` instead
range-partitions on ``(group, order)``: a hot group is spread over many partitions, each sorted
locally. It then counts rows per (partition, group), turns those counts into offsets with a
prefix sum over the small count table, and adds each row's offset inside its partition.

The sorted rows are written once to the cluster's shared folder with their partition and row numbers, and both the
counts and the result are read from there. Computed twice, Spark could draw other partition boundaries.

Cost: one sampling pass, one range shuffle and one write of the input, plus an aggregate and a join whose
small side holds at most (partitions + groups) rows. That side is broadcast when the number of
groups is proven small (no groups, a bound the caller proved, or a distinct count of the group
columns alone, which reads only those columns); otherwise the join shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportburst.session import fresh_dir, shuffle_partitions

_PART, _ROW, _FIRST, _BEFORE, _N = "_rb_part", "_rb_row", "_rb_first", "_rb_before", "_rb_n"

# Groups whose offsets may be broadcast: one small row per (partition, group).
MAX_BROADCAST_GROUPS = 200_000


def _few_groups(df: DataFrame, group: list[str], known_bound: int | None) -> bool:
    if not group:
        return True
    if known_bound is not None:
        return known_bound <= MAX_BROADCAST_GROUPS
    return df.select(*group).distinct().limit(MAX_BROADCAST_GROUPS + 1).count() <= MAX_BROADCAST_GROUPS


def positions(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
              name: str = "position", num_partitions: int | None = None,
              max_groups: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its ``partition_by`` group.

    Rows that tie on every sort key take consecutive positions in an unspecified order, so make
    ``order`` total (end it with the remaining columns) when positions must be reproducible.
    ``max_groups`` is an upper bound on the number of groups the caller has already proved.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    group = list(partition_by)
    keys = [F.col(c).asc_nulls_first() for c in group] + list(order)
    path = fresh_dir(spark, "positions")
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
       .withColumn(_PART, F.spark_partition_id())
       .withColumn(_ROW, F.monotonically_increasing_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    renamed = [F.col(c).alias(f"_rb_g{i}") for i, c in enumerate(group)]
    gkeys = [f"_rb_g{i}" for i in range(len(group))]
    counts = ranged.groupBy(F.col(_PART).alias("_rb_p"), *renamed) \
        .agg(F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    earlier = Window.partitionBy(*gkeys).orderBy("_rb_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rb_p", *gkeys, _FIRST, F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE))
    cond = [F.col(_PART) == F.col("_rb_p")] + [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group, gkeys)]
    side = F.broadcast(offsets) if _few_groups(df, group, max_groups) else offsets
    joined = ranged.join(side, cond, "inner")
    pos = (F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST) + 1).alias(name)
    return joined.select(*df.columns, pos)


def running(df: DataFrame, values: dict[str, str], order: Sequence[Column], partition_by: Sequence[str] = (),
            how: str = "sum", within: Sequence[str] = (), values_within: dict[str, str] | None = None) -> DataFrame:
    """Add running sums or maxima (``how``) of the columns that ``values`` maps new names to, per ``partition_by`` group.

    Those of ``values_within`` start anew for each value of the columns ``within`` a group, which should rise with ``order``.

    Rows that tie in ``order`` count for each other. As in :func:`positions`, a hot group is spread over many tasks. Only
    the first group of each task can have begun in an earlier one, so what tasks take over is at most a row for each.
    """
    spark = df.sparkSession
    group, keys = list(partition_by), [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    path = fresh_dir(spark, "running")
    df.repartitionByRange(shuffle_partitions(spark), *keys).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    total = F.sum if how == "sum" else F.max

    def joined(name: str) -> Column:
        if how == "sum":
            return (F.coalesce(name, F.lit(0)) + F.coalesce(f"_rb_{name}", F.lit(0))).alias(name)
        return F.greatest(name, f"_rb_{name}").alias(name)

    out, done = ranged, [*df.columns, _PART]
    for by, sums in ((group, values), (group + list(within), values_within or {})):
        if not sums:
            continue
        gkeys = [f"_rb_g{i}" for i in range(len(by))]
        parts = ranged.groupBy(F.col(_PART).alias("_rb_p"), *[F.col(c).alias(g) for c, g in zip(by, gkeys)]).agg(
            *(total(c).alias(f"_rb_{name}") for name, c in sums.items()))
        earlier = Window.partitionBy(*gkeys).orderBy("_rb_p").rowsBetween(Window.unboundedPreceding, -1)
        taken = parts.select("_rb_p", *gkeys, F.count(F.lit(1)).over(earlier).alias(_N),
                             *(total(f"_rb_{name}").over(earlier).alias(f"_rb_{name}") for name in sums)).where(F.col(_N) > 0)
        inside = Window.partitionBy(_PART, *by).orderBy(*order)
        own = out.select("*", *(total(c).over(inside).alias(name) for name, c in sums.items()))
        cond = [F.col(_PART) == F.col("_rb_p")] + [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(by, gkeys)]
        out = own.join(F.broadcast(taken), cond, "left").select(*done, *(joined(name) for name in sums))
        done += sums
    return out.drop(_PART)


def top_k(df: DataFrame, k: int, order: Sequence[Column], partition_by: Sequence[str],
          name: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    The filter on ``row_number`` lets Spark insert a partial group limit before the shuffle, so
    each map task forwards at most ``k`` rows per group and a hot group costs no more than others.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
