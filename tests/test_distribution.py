"""Whole runs: one audit row per active recipient, the dry-run gate, send failures and resuming."""

from __future__ import annotations
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from reportburst.operators import burst
from reportburst.plans import distribution, jobs
from reportburst.sources import tables as tbl
from tests.conftest import data_dir


class Refuses:
    """A sender that fails every message it is handed."""

    def __call__(self, message: bytes, delivery_id: str) -> None:
        raise RuntimeError("refused: " + delivery_id)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _counts(spark, root):
    return {(r.recipient_id, r.report_type, r.filter_value): r.row_count
            for r in jobs.report_row_counts(spark, root).collect()}


def test_dry_run_logs_every_active_recipient(spark):
    root = data_dir("odd")
    audit = jobs.run_distribution(spark, root).collect()
    active = spark.read.parquet(f"{root}/recipient_config.parquet").where("is_active").collect()
    assert len(audit) == len(active)
    assert sorted(r.recipient_id for r in audit) == sorted(r.recipient_id for r in active)
    counts = _counts(spark, root)
    for r in audit:
        assert r.delivery_id == f"DEL-20270104070000-{r.recipient_id}"
        assert r.delivered_at == datetime(2027, 1, 4, 7, 0, 0) and r.execution_duration_ms == 0
        if r.report_type in ("portfolio_summary", "collection_report"):
            assert r.status == "DRY_RUN" and r.error_message is None and r.file_size_bytes > 0
            assert r.row_count == counts[(r.recipient_id, r.report_type, r.region_filter)]
        else:
            assert r.status == "FAILED" and r.row_count == 0 and r.file_size_bytes == 0
            assert r.error_message == (f"Unknown report type: '{r.report_type}'. "
                                       "Available: ['portfolio_summary', 'collection_report']")[:500]


def test_dry_run_never_calls_the_sender_and_live_failures_are_recorded(spark):
    root = data_dir("odd")
    t = tbl.Tables(spark, root)
    some = spark.read.parquet(f"{root}/recipient_config.parquet").where("is_active").limit(1).collect()[0].email
    dry = distribution.RunConfig(datetime(2027, 1, 4, 7), dry_run=True, allow_list=(some,))
    work = _fresh()
    res = distribution.run_distribution(spark, t, dry, f"{work}/w", f"{work}/log", send=Refuses())
    assert res.audit.where(F.col("status") == "SUCCESS").count() == 0
    assert res.audit.where(F.col("error_message").startswith("refused")).count() == 0
    live = distribution.RunConfig(datetime(2027, 1, 4, 7), dry_run=False, allow_list=(some,))
    work = _fresh()
    res = distribution.run_distribution(spark, t, live, f"{work}/w", f"{work}/log", send=Refuses())
    refused = res.audit.where(F.col("error_message").startswith("refused")).collect()
    assert refused and all(r.status == "FAILED" and r.file_size_bytes == 0 and r.email == some for r in refused)
    summary = res.summary.collect()[0]
    assert summary.total == res.audit.count() and summary.failed >= len(refused)


def test_resume_twice_yields_only_failed_rows_again(spark):
    root = data_dir("odd")
    t = tbl.Tables(spark, root)
    cfg = distribution.RunConfig(datetime(2026, 12, 31, 7, 0, 0))
    work = _fresh()
    pending = distribution.pending_recipients(t.recipient_config, t.delivery_audit_log, cfg)
    first = distribution.run_distribution(spark, t, cfg, f"{work}/a", f"{work}/log", recipients=pending).audit
    assert first.count() == pending.count()
    log_after = t.delivery_audit_log.unionByName(first)
    again = distribution.pending_recipients(t.recipient_config, log_after, cfg)
    second = distribution.run_distribution(spark, t, cfg, f"{work}/b", f"{work}/log2", recipients=again).audit
    # done is decided per id: a failed row whose id also has a delivered row in this run is done
    delivered_ids = first.where(F.col("status").isin("SUCCESS", "DRY_RUN")).select("recipient_id")
    failed = first.where(F.col("status") == "FAILED").join(delivered_ids, "recipient_id", "left_anti") \
        .select("recipient_id", "report_type")
    assert sorted(map(tuple, second.select("recipient_id", "report_type").collect())) == \
        sorted(map(tuple, failed.collect()))
    assert second.where(F.col("status") != "FAILED").count() == 0


def test_audit_append_writes_nothing_for_an_empty_batch(spark):
    root = data_dir("odd")
    empty = tbl.read_table(spark, root, "delivery_audit_log").limit(0)
    target = f"{_fresh()}/log"
    assert tbl.audit_append(empty, target) is False
    fs, p = tbl._fs(spark, target)
    assert not fs.exists(p)


def test_active_recipient_helpers_agree(spark):
    root = data_dir("odd")
    cfg = spark.read.parquet(f"{root}/recipient_config.parquet")
    assert burst.active(cfg).count() == cfg.where("is_active").count()


class Keep:
    """A sender that writes each message under its key."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, message, key):
        with open(f"{self.folder}/{key.replace('/', '_')}", "xb") as f:
            f.write(message)


def test_runs_in_one_log_return_their_own_rows(spark):
    t, work = tbl.Tables(spark, data_dir("odd")), _fresh()
    cfg = distribution.RunConfig(datetime(2027, 1, 4, 7))
    first = distribution.run_distribution(spark, t, cfg, f"{work}/a", f"{work}/log")
    second = distribution.run_distribution(spark, t, cfg, f"{work}/b", f"{work}/log")
    n = burst.active(t.recipient_config).count()
    assert first.audit.count() == second.audit.count() == n == second.summary.first().total
