"""Exact positions under a hot group equal a plain row_number, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reportburst.operators.ranking import positions, top_k


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    # a third of the rows share one key; values repeat so ties are common
    return [("hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}", rnd.randint(0, 50), rnd.choice([None, "a", "b"]))
            for i in range(n)]


def test_positions_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, s string")
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_first()]
    ours = positions(df, order, ["g"], name="p", num_partitions=13)
    ref = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, ours.collect()), key=repr) == sorted(map(tuple, ref.collect()), key=repr)


def test_global_positions_are_a_permutation(spark):
    df = spark.createDataFrame(_rows(1000), "g string, v int, s string")
    got = positions(df, [F.col("v").asc()], name="p", num_partitions=7).select("v", "p").collect()
    assert sorted(r.p for r in got) == list(range(1, 1001))
    by_pos = [r.v for r in sorted(got, key=lambda r: r.p)]
    assert by_pos == sorted(by_pos)


def test_top_k_per_group(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, s string")
    got = top_k(df, 5, [F.col("v").desc()], ["g"], name="p")
    counts = {r.g: r.c for r in got.groupBy("g").agg(F.count("*").alias("c")).collect()}
    assert counts["hot"] == 5 and max(counts.values()) == 5


def test_salted_expanding_join_equals_plain_join(spark):
    from reportburst.operators.joins import expanding_join
    big = spark.createDataFrame(_rows(4000), "g string, v int, s string")
    small = spark.createDataFrame([(f"k{i % 45}", i) for i in range(300)] + [("hot", 1000 + i) for i in range(20)],
                                  "key string, rid int")
    plain = big.join(small, big["g"] == small["key"])
    salted = expanding_join(big, small, "g", "key", max_broadcast_rows=0, salts=7, hot_share=0.05)
    assert "_rb_salt" not in salted.columns
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_wide_rows_get_each_position_once(spark):
    """All columns are used, but only one orders the rows."""
    df = spark.range(600_000).select(F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 20).alias("text"), "id")
    got = positions(df, [F.col("v").asc()], name="p")
    in_order = Window.orderBy("v")
    checked = got.withColumn("right", F.row_number().over(in_order)).agg(
        F.count_if(F.expr("p = right")).alias("n"), F.countDistinct("p").alias("distinct"), F.max(F.length("text")))
    assert tuple(checked.first()) == (600_000, 600_000, 20)
