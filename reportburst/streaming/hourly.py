"""Hourly delivery counts by status, kept up to date from the delivery log as a stream.

Each micro-batch adds its own totals per (hour, status, recipient) to a sink folder, so its work follows its own rows and
not the log read so far. The hourly view adds the batches up, and distinct recipients stay exact without holding any
per-hour set.

Late and back-dated rows count in the hour they carry. A restart goes on from the checkpoint, which says what rows each
batch has. A batch that is written again has the same totals under the same number, and the view takes them once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.sources import schemas, tables


def log_stream(spark: SparkSession, namespace: str, files_per_batch: int = 64) -> DataFrame:
    """The delivery log of a namespace, a database or a folder, as a stream of its files, oldest first.

    A single-file table (``<ns>/delivery_audit_log.parquet``) is streamed from the namespace folder
    through a file-name filter; a folder table is streamed with all its files.
    """
    if tables._is_catalog(namespace):
        log = spark.readStream.option("maxFilesPerTrigger", files_per_batch).table(f"{namespace}.delivery_audit_log")
        return tables.conform(log, "delivery_audit_log")
    fs, path = tables._fs(spark, tables.table_path(namespace, "delivery_audit_log"))
    reader = (spark.readStream.schema(schemas.DELIVERY_AUDIT_LOG).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false"))
    if fs.getFileStatus(path).isDirectory():
        return reader.option("recursiveFileLookup", "true").parquet(tables.table_path(namespace, "delivery_audit_log"))
    return reader.option("pathGlobFilter", "delivery_audit_log.parquet").parquet(namespace)


def per_key_totals(log: DataFrame) -> DataFrame:
    """Totals per (hour window, status, recipient): rows and rows with an error."""
    return log.groupBy(F.window("delivered_at", "1 hour").alias("w"), "status", "recipient_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("error_message").alias("errors"))


def _sink_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        per_key_totals(batch).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "recipient_id", "rows",
            "errors", F.lit(batch_id).cast("bigint").alias("batch_id")) \
            .write.mode("errorifexists").parquet(f"{sink}/b={batch_id:09d}-{uuid.uuid4().hex[:8]}")
    return write


def start(stream: DataFrame, checkpoint: str, sink: str, available_now: bool = True):
    """Start the incremental count; with ``available_now`` it stops once all files are read."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_sink_writer(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_view(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly counts from the sink: each batch once, added up per (hour, status)."""
    keys = ["window_start", "window_end", "status", "recipient_id"]
    written = spark.read.option("recursiveFileLookup", "true").parquet(sink)
    batches = written.groupBy(*keys, "batch_id").agg(F.max(F.struct("rows", "errors")).alias("t"))
    totals = batches.groupBy(*keys).agg(F.sum("t.rows").alias("rows"), F.sum("t.errors").alias("errors"))
    return totals.groupBy("window_start", "window_end", "status").agg(
        F.sum("rows").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("recipients"),
        (F.sum("errors") / F.sum("rows")).alias("error_share"))


def run_until_caught_up(spark: SparkSession, stream: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    query = start(stream, checkpoint, sink, available_now=True)
    query.awaitTermination()
    return hourly_view(spark, sink)
