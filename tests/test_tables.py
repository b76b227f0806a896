"""Namespaces, typed table creation, validated loads and versioned snapshots."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from reportburst.operators import exports
from reportburst.plans import jobs
from reportburst.sources import schemas
from reportburst.sources import tables as tbl
from tests.conftest import assert_same_rows, data_dir


def test_same_rows_from_a_folder_and_a_catalog_database(spark):
    root = data_dir("odd")
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tbl.create_tables(spark, "reportburst_scan_test", f"{where}/db")
    log = tbl.read_table(spark, root, "delivery_audit_log")
    log.withColumn("delivery_day", F.to_date("delivered_at")).write.insertInto("reportburst_scan_test.delivery_audit_log")
    from_db = tbl.read_table(spark, "reportburst_scan_test", "delivery_audit_log")
    assert from_db.columns == schemas.columns("delivery_audit_log")
    assert_same_rows([tuple(r) for r in from_db.collect()], [tuple(r) for r in log.collect()])
    tbl.create_tables(spark, "reportburst_scan_test", f"{where}/db")   # safe to repeat
    assert {t.name for t in spark.catalog.listTables("reportburst_scan_test")} >= set(schemas.COMMENTS)


def test_load_quarantines_rows_with_null_required_columns(spark):
    root = data_dir("odd")
    raw = {n: tbl.read_table(spark, root, n) for n in ("recipient_config", "portfolio_data", "collection_report")}
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/loaded"
    counts = {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in tbl.load_rows(spark, raw, target).collect()}
    for name, df in raw.items():
        loaded, bad = counts[name]
        assert loaded + bad == df.count()
        assert spark.read.parquet(tbl.table_path(target, name)).count() == loaded
    q = spark.read.parquet(f"{target}/quarantine").where("table_name = 'portfolio_data'")
    assert q.count() == counts["portfolio_data"][1] > 0
    assert all(set(r.null_columns) <= set(schemas.REQUIRED["portfolio_data"]) and r.null_columns
               for r in q.collect())


def test_snapshots_take_the_newest_complete_version(spark):
    root = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/recipient_config"
    cfg = tbl.read_table(spark, data_dir("odd"), "recipient_config")
    first = tbl.write_snapshot(spark, cfg, root)
    second = tbl.write_snapshot(spark, cfg.limit(3), root)
    assert first.endswith("v=000001") and second.endswith("v=000002")
    assert tbl.read_snapshot(spark, root, "recipient_config").count() == 3
    assert tbl.list_versions(spark, root) == [1, 2]


def test_created_tables_keep_their_rows(spark):
    root = data_dir("odd")
    first = sorted(map(tuple, jobs.create_tables(spark, root, "created_twice").collect()))
    spark.sql("""INSERT INTO created_twice.recipient_config (recipient_id, recipient_name) VALUES (1, 'made up')""")
    assert sorted(map(tuple, jobs.create_tables(spark, root, "created_twice").collect())) == first
    row = spark.table("created_twice.recipient_config").first()
    assert row.is_active and row.updated_at is not None
    assert len(first) == 42 and all(r[5] for r in first)
    assert ("delivery_audit_log", 6, "region_filter", "string", False) in {r[:5] for r in first}


def test_exported_records_are_counted_not_lines(spark, tmp_path):
    cells = [("t", "r", 0, "a,b"), ("t", "r", 1, '"made up\r\nfor ""this"" test",1'), ("t", "r", 2, ",2"), ("t", "007", 0, "a,b")]
    lines = spark.createDataFrame(cells, "report_type string, region string, position long, value string")
    exports.write_slice_files(lines, str(tmp_path / "out"))
    assert {tuple(r) for r in exports.read_slice_file_counts(spark, str(tmp_path / "out")).collect()} == {
        ("t", "r", 2), ("t", "007", 0)}
