"""Delivery outages against a plain loop, with rows in any order and a restart between them."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from reportburst.plans import jobs
from reportburst.session import fresh_dir
from reportburst.streaming import outages
from tests.conftest import assert_same_rows, data_dir


def plain(rows):
    tried = defaultdict(set)
    for recipient, at, status in rows:
        tried[recipient, at].add(status)
    out, open_run = [], {}
    for (recipient, at), statuses in sorted(tried.items()):
        if statuses & {"SUCCESS", "DRY_RUN"}:
            if recipient in open_run:
                out.append((recipient, *open_run.pop(recipient), at))
        elif "FAILED" in statuses:
            first, _, n = open_run.get(recipient, (at, at, 0))
            open_run[recipient] = (first, at, n + 1)
    return out + [(recipient, *run, None) for recipient, run in open_run.items()]


def test_outages_in_any_order_and_after_a_restart(spark):
    # made-up log rows: several a day, some repeated, some with two outcomes at one time
    pick = random.Random(4)
    start = datetime(2026, 3, 1)
    rows = [(pick.randrange(4), start + timedelta(hours=5 * pick.randrange(60)),
             pick.choice(["FAILED", "FAILED", "FAILED", "SUCCESS", "DRY_RUN", "SKIPPED", "Failed "])) for _ in range(160)]
    rows += rows[:20]
    schema = "recipient_id bigint, delivered_at timestamp_ntz, status string"
    root = fresh_dir(spark, "outages-test")
    for _ in range(2):
        pick.shuffle(rows)
        root = fresh_dir(spark, "outages-test")
        for part in (rows[:70], rows[70:]):  # the second run goes on where the first stopped
            spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(f"{root}/log")
            log = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/log")
            got = outages.run_until_caught_up(spark, log, f"{root}/checkpoint", f"{root}/attempts").collect()
        assert_same_rows([tuple(r) for r in got], plain(rows))


def test_outages_of_a_whole_log(spark):
    root = data_dir("odd")
    log = spark.read.parquet(f"{root}/delivery_audit_log.parquet").select("recipient_id", "delivered_at", "status")
    assert_same_rows([tuple(r) for r in jobs.delivery_outages_stream(spark, root).collect()],
                     plain([tuple(r) for r in log.collect()]))


def test_log_of_a_database_is_read_as_a_stream(spark):
    folder, name = fresh_dir(spark, "outages-database"), f"outages_{random.randrange(10**9)}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    try:
        log = spark.read.parquet(f"{data_dir('sf0.001')}/delivery_audit_log.parquet")
        log.write.saveAsTable(f"{name}.delivery_audit_log")
        assert_same_rows([tuple(r) for r in jobs.delivery_outages_stream(spark, name).collect()],
                         plain([tuple(r) for r in log.select("recipient_id", "delivered_at", "status").collect()]))
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_attempts_are_shuffled_once_into_partitions_that_are_not_merged(spark):
    stored = spark.createDataFrame([(i % 40, datetime(2026, 3, 1 + i % 20), 1 + i % 3 // 2) for i in range(800)], outages.ATTEMPTS)
    found = outages.outages(stored)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    final = plan[:plan.index("== Initial Plan ==")]
    assert "REPARTITION_BY_NUM" in final and "ENSURE_REQUIREMENTS" not in final and "coalesced" not in final
