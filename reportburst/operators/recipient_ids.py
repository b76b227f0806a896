"""The ids that create requests get: always the table's largest id at that moment plus 1.

Deleting the largest id lets the next create take it again, so an id depends on all creates and deletes before it. Most
deletes can't matter, though: a recipient that no request deletes keeps its id in use, and the largest such id is a
floor below which the largest id never falls. Only deletes above the floor are walked through in order, each with the
number of creates before it. That is one task, but it gets neither the creates nor the other deletes, and it returns
runs of consecutive ids, which are spread over all tasks again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportburst.operators.ranking import positions

RUN_PART = 100_000  # a longer run of ids is written out by several tasks


def with_count_before(rows: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``name``: how many ``marks`` have a smaller ``request_seq``. No ``request_seq`` may repeat."""
    both = rows.withColumn("_mark", F.lit(False)).unionByName(
        marks.select("request_seq", F.lit(True).alias("_mark")), allowMissingColumns=True)
    order = [F.col("request_seq").asc()]
    placed = positions(positions(both, order, name="_of_all"), order, ["_mark"], name="_of_own", max_groups=2)
    return placed.where(~F.col("_mark")).select(*rows.columns, (F.col("_of_all") - F.col("_of_own")).alias(name))


def _id_runs(floor: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Walk through start ids, deletes and the end, in order; return runs of creates that get consecutive ids."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        live: list[list[int]] = []  # ranges of ids in use above the floor, ascending
        done = 0
        for batch in batches:
            runs = []
            for step, rid, creates in zip(batch["step"], batch["recipient_id"], batch["creates"]):
                if creates > done:
                    if not live:
                        first = (floor or 0) + 1
                        live.append([first, first - 1])
                    runs.append((done + 1, creates, live[-1][1] + 1))
                    live[-1][1] += creates - done
                    done = creates
                if step == 0:
                    live.append([rid, rid])
                elif step == 1:
                    at = bisect_right(live, rid, key=lambda r: r[0]) - 1
                    if at >= 0 and rid <= live[at][1]:
                        low, high = live[at]
                        live[at:at + 1] = [r for r in ([low, rid - 1], [rid + 1, high]) if r[0] <= r[1]]
            yield pd.DataFrame(runs, columns=["first", "last", "recipient_id"], dtype="int64")
    return walk


def assigned_ids(config: DataFrame, creates: DataFrame, deletes: DataFrame) -> DataFrame:
    """``(request_seq, recipient_id)`` for each of the accepted ``creates``."""
    deletes = deletes.where(F.col("recipient_id").isNotNull()).select("request_seq", "recipient_id")
    used = config.select("recipient_id").distinct()
    floor = used.join(deletes, "recipient_id", "left_anti").agg(F.max("recipient_id")).first()[0]
    above = F.lit(True) if floor is None else F.col("recipient_id") > floor
    zero = F.lit(0).cast("bigint")
    steps = (with_count_before(deletes.where(above), creates, "creates").withColumn("step", F.lit(1))
             .unionByName(used.where(above).select("recipient_id", F.lit(0).alias("step"), zero.alias("request_seq"),
                                                   zero.alias("creates")))
             .unionByName(creates.agg(F.count(F.lit(1)).alias("creates")).select(
                 "creates", F.lit(2).alias("step"), zero.alias("request_seq"), zero.alias("recipient_id"))))
    runs = steps.repartition(1).sortWithinPartitions("step", "request_seq", "recipient_id") \
        .mapInPandas(_id_runs(floor), "first long, last long, recipient_id long")
    parts = runs.select("*", F.explode(F.sequence("first", "last", F.lit(RUN_PART))).alias("_from")).repartition("_from")
    ids = parts.select("first", "recipient_id", F.explode(
        F.sequence("_from", F.least("last", F.col("_from") + RUN_PART - 1))).alias("_k"))
    numbered = positions(creates.select("request_seq"), [F.col("request_seq").asc()], name="_k")
    return numbered.join(ids, "_k").select(
        "request_seq", (F.col("recipient_id") + F.col("_k") - F.col("first")).alias("recipient_id"))
