"""The streaming hourly counts equal a batch computation, also across a restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from reportburst.session import fresh_dir
from reportburst.sources import schemas
from reportburst.streaming import hourly
from tests.conftest import data_dir


def _batch_truth(log):
    return {(r.ws, r.status): (r.n, r.rc, r.es) for r in log.groupBy(
        F.date_trunc("hour", "delivered_at").cast("timestamp_ntz").alias("ws"), "status").agg(
        F.count("*").alias("n"), F.countDistinct("recipient_id").alias("rc"),
        (F.count("error_message") / F.count("*")).alias("es")).collect()}


def test_hourly_counts_survive_a_restart(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/delivery_audit_log.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/delivery_audit_log.parquet"
    first, second = log.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{src}/part=1")
    stream = hourly.log_stream(spark, work)
    hourly.run_until_caught_up(spark, stream, f"{work}/ckpt", f"{work}/sink")
    second.write.parquet(f"{src}/part=2")      # new files arrive after the first run stopped
    view = hourly.run_until_caught_up(spark, hourly.log_stream(spark, work), f"{work}/ckpt", f"{work}/sink")
    got = {(r.window_start, r.status): (r.deliveries, r.recipients, r.error_share) for r in view.collect()}
    truth = _batch_truth(spark.read.schema(schemas.DELIVERY_AUDIT_LOG).option("recursiveFileLookup", "true").parquet(src))
    assert got.keys() == truth.keys()
    for k, (n, rc, es) in truth.items():
        assert got[k][0] == n and got[k][1] == rc and abs(got[k][2] - es) < 1e-12


def test_batches_hold_no_state_and_count_once_when_written_again(spark):
    # made-up log rows
    rows = [(7, datetime(2026, 3, 1, 9, m), status, error) for m, status, error in
            ((0, "FAILED", "no route"), (5, "FAILED", None), (9, "SUCCESS", None))]
    log = spark.createDataFrame(rows, "recipient_id bigint, delivered_at timestamp_ntz, status string, error_message string")
    root = fresh_dir(spark, "hourly-test")
    for _ in range(2):
        log.coalesce(1).write.mode("append").parquet(f"{root}/log")
        stream = spark.readStream.schema(log.schema).parquet(f"{root}/log")
        hourly.run_until_caught_up(spark, stream, f"{root}/checkpoint", f"{root}/sink")
    assert not os.path.exists(f"{root.removeprefix('file:')}/checkpoint/state")  # a state store would grow with the log
    hourly._sink_writer(f"{root}/sink")(log, 1)  # as after a restart in the middle of the second batch
    got = {r.status: (r.deliveries, r.recipients, r.error_share) for r in hourly.hourly_view(spark, f"{root}/sink").collect()}
    assert got == {"FAILED": (4, 1, 0.5), "SUCCESS": (2, 1, 0.0)}
