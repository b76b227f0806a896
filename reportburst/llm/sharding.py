"""Dealing documents into shards of nearly equal size, with equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go to the shard with the least so far,
which a heap holds. Only groups large enough to matter are scheduled one by one; the others are first put
into a fixed number of bundles by their hash. So the driver handles a bounded number of sizes, and shards differ
by about one bundle, a thousandth of a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.llm.numbering import number_within
from reportburst.llm.storage import read_table, stored

SHARDS = 8
BUNDLES = 1000  # per shard
CELL_ROWS = 200_000


def schedule(sizes: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """The shard of each named load: largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot``.

    Shards and slots count from 0; slots have no gaps. Equal texts share a shard, also when they are so many
    that it becomes larger than the others. Null texts count as empty. Rows that repeat an id each get a
    slot. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    units = BUNDLES * shards
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")), "sizes")
    # Texts whose hashes agree without being equal would share a shard too, which does no harm.
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    total, n = rows.agg(F.sum("size"), F.count("*")).first()
    large = groups.where(F.col("size") * units >= F.lit(total or 0)).select("group", "size")  # at most `units` rows
    bundle = F.pmod(F.col("group"), F.lit(units))
    small = groups.where(F.col("size") * units < F.lit(total or 0)).groupBy(bundle.alias("bundle")).agg(F.sum("size"))
    loads = [(("group", k), s) for k, s in large.collect()] + [(("bundle", k), s) for k, s in small.collect()]
    placed = schedule(loads, shards)

    def table(kind: str, name: str) -> DataFrame:
        found = [(key, shard) for (k, key), shard in placed.items() if k == kind]
        return F.broadcast(docs.sparkSession.createDataFrame(found, f"`{kind}` long, {name} int"))

    dealt = rows.withColumn("bundle", bundle).join(table("group", "own"), "group", "left").join(
        table("bundle", "shared"), "bundle", "left").select(
        "id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    numbered = number_within(stored(dealt, "shards"), ["shard"], ["id"], n // (shards * CELL_ROWS) + 1)
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("rank").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    dealt = assign_shards(read_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
