"""Delivery outages per recipient, kept up to date from the delivery log as a stream.

Each micro-batch stores the outcomes of its rows; of several outcomes of one attempt the strongest counts. That
holds in any order and however often a row comes, so a restarted stream may write a batch again, late rows may split or
join outages, and no state is held between batches.

The view finds outages within days first. Only the first and last stretch of a day can go on in other days, so a
recipient with very many attempts is worked on by many tasks, and by one task only for two rows a day. Both steps have a
given number of partitions, which aren't merged: a few bytes of shuffled attempts take many times as much memory to sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportburst.session import shuffle_partitions
from reportburst.sources import tables

FAILED, DELIVERED = 1, 2
ATTEMPTS = "recipient_id bigint, delivered_at timestamp_ntz, outcome int"


def outcomes(log: DataFrame) -> DataFrame:
    """Recipient, time and outcome of the log rows that were delivered or failed; others are left out."""
    outcome = F.when(F.col("status").isin("SUCCESS", "DRY_RUN"), DELIVERED).when(F.col("status") == "FAILED", FAILED)
    return log.select("recipient_id", "delivered_at", outcome.alias("outcome")).where("outcome is not null")


def _numbered(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``stretch``: how many rows with a delivery come before, so that each stretch ends with one."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("stretch", F.count("resumed_at").over(before))


def _stretches(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "stretch").agg(
        F.min("first_failed_at").alias("first_failed_at"), F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failures").cast("bigint").alias("failures"), F.max("resumed_at").alias("resumed_at"))


def outages(stored: DataFrame) -> DataFrame:
    """Longest runs of failed attempts without a delivery between them, and when deliveries resumed.

    An attempt is all rows of a recipient with the same time: delivered if any of them is, else failed.
    """
    n, by_day = shuffle_partitions(stored.sparkSession), ["recipient_id", "day"]
    tried = stored.withColumn("day", F.to_date("delivered_at")).repartition(n, *by_day) \
        .groupBy(*by_day, "delivered_at").agg(F.max("outcome").alias("outcome"))
    failed = F.when(F.col("outcome") == FAILED, F.col("delivered_at"))
    rows = tried.select(*by_day, "delivered_at", failed.alias("first_failed_at"), failed.alias("last_failed_at"),
                        (F.col("outcome") == FAILED).cast("bigint").alias("failures"),
                        F.when(F.col("outcome") == DELIVERED, F.col("delivered_at")).alias("resumed_at"))
    in_days = _stretches(_numbered(rows, by_day, ["delivered_at"]), by_day)
    at_edge = (F.col("stretch") == 0) | F.col("resumed_at").isNull()
    edges = in_days.where(at_edge).withColumnRenamed("stretch", "place").repartition(n, "recipient_id")
    across = _stretches(_numbered(edges, ["recipient_id"], ["day", "place"]), ["recipient_id"])
    columns = ["recipient_id", "first_failed_at", "last_failed_at", "failures", "resumed_at"]
    return in_days.where(~at_edge).select(*columns).unionByName(across.select(*columns)).where("failures > 0")


def _writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        outcomes(batch).write.parquet(f"{sink}/b{batch_id:09d}-{uuid.uuid4().hex[:8]}")
    return write


def current_outages(spark: SparkSession, sink: str) -> DataFrame:
    """Outages by all attempts stored so far."""
    return outages(spark.read.schema(ATTEMPTS).option("recursiveFileLookup", "true").parquet(sink))


def run_until_caught_up(spark: SparkSession, log: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Read what the stream ``log`` has to offer since the last run with this ``checkpoint``; return all outages."""
    fs, folder = tables._fs(spark, sink)
    fs.mkdirs(folder)
    log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_writer(sink)) \
        .trigger(availableNow=True).start().awaitTermination()
    return current_outages(spark, sink)
