"""Approximate dashboard figures stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from reportburst.plans import jobs
from tests.conftest import data_dir


def test_distinct_recipients_per_day(spark):
    root = data_dir("sf0.01")
    log = spark.read.parquet(f"{root}/delivery_audit_log.parquet")
    exact = {r.day: r.n for r in log.groupBy(F.to_date("delivered_at").alias("day"))
             .agg(F.countDistinct("recipient_id").alias("n")).collect()}
    est = {r.day: r.recipients_est for r in jobs.approx_recipients_per_day(spark, root).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.1 * n


def test_duration_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    log = spark.read.parquet(f"{root}/delivery_audit_log.parquet").where(
        "status = 'SUCCESS' AND execution_duration_ms IS NOT NULL")
    groups = {}
    for r in log.select("report_type", "execution_duration_ms").collect():
        groups.setdefault(r.report_type, []).append(r.execution_duration_ms)
    for r in jobs.delivery_duration_quantiles(spark, root).collect():
        values = sorted(groups[r.report_type])
        n = len(values)
        assert r.attempts == n
        for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            assert est in values
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
