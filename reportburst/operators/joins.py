"""Joins whose broadcast side is size-checked first.

A broadcast copies the small side to every executor, so it is only safe for a side whose size is
known. :func:`semi_join_checked` counts the candidate small side (already reduced to distinct keys)
and broadcasts it only under a row bound; above the bound it falls back to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct join keys that may be broadcast: a few MB even for long text keys.
MAX_BROADCAST_KEYS = 200_000


def semi_join_checked(big: DataFrame, big_key: str, keys: DataFrame, key: str,
                      max_rows: int = MAX_BROADCAST_KEYS) -> tuple[DataFrame, int | None]:
    """Rows of ``big`` whose ``big_key`` equals some ``keys[key]`` (NULL matches nothing), and the
    number of distinct keys when it is within the broadcast bound (else None)."""
    distinct = keys.select(F.col(key).alias("_rb_key")).where(F.col("_rb_key").isNotNull()).distinct()
    n = distinct.limit(max_rows + 1).count()
    side = F.broadcast(distinct) if n <= max_rows else distinct
    return big.join(side, big[big_key] == side["_rb_key"], "left_semi"), (n if n <= max_rows else None)


# Rows a broadcast side may hold, and how finely a hot key's rows are split.
MAX_BROADCAST_ROWS = 1_000_000
SALTS = 32


def hot_keys(big: DataFrame, key: str, share: float) -> list:
    """Key values holding more than ``share`` of ``big``'s rows; at most ``1 / share`` of them exist,
    so the list is bounded. Counting reads only the key column and combines map-side."""
    counts = big.groupBy(F.col(key).alias("_rb_k")).agg(F.count(F.lit(1)).alias("_rb_n"))
    total = counts.agg(F.sum("_rb_n")).collect()[0][0] or 0
    limit = int(total * share)
    return [r["_rb_k"] for r in counts.where(F.col("_rb_n") > limit).collect()]


def expanding_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS, salts: int = SALTS,
                   hot_share: float = 0.01) -> DataFrame:
    """Inner equi-join where one big-side key may hold a large share of the rows and every match
    is emitted (a one-to-many expansion).

    A small side within ``max_broadcast_rows`` rows (counted) is broadcast, so the big side never
    moves. Otherwise keys holding more than ``hot_share`` of the big side are salted: their big
    rows are spread over ``salts`` sub-keys by a hash of the row, and only their small-side rows
    are replicated once per sub-key; all other keys join as usual.
    """
    if small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], "inner")
    hot = hot_keys(big, big_key, hot_share)
    is_hot_big = F.col(big_key).isin(hot) if hot else F.lit(False)
    is_hot_small = F.col(small_key).isin(hot) if hot else F.lit(False)
    b = big.withColumn("_rb_salt", F.when(is_hot_big, F.pmod(F.xxhash64(*big.columns), F.lit(salts))).otherwise(0))
    s = small.withColumn("_rb_salt", F.explode(F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salts - 1)))
                                               .otherwise(F.array(F.lit(0)))))
    joined = b.join(s, (b[big_key] == s[small_key]) & (b["_rb_salt"] == s["_rb_salt"]), "inner")
    return joined.drop(b["_rb_salt"]).drop(s["_rb_salt"])
