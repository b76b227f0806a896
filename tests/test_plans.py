"""Physical-plan properties: native rendering, pruned scans, top-k paging, flat job counts."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from reportburst.operators import burst, render, reports
from reportburst.plans import distribution, jobs
from reportburst.sources import tables as tbl
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_html_and_csv_plans_have_no_python_stage(spark):
    root = data_dir("sf0.001")
    for df in (jobs.render_html(spark, root), jobs.render_csv(spark, root), jobs.format_cells(spark, root)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_kpi_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.collection_kpis(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "top_performer" not in scan and "month_date" not in scan and "new_cases" not in scan


def test_active_filter_reaches_the_scan(spark):
    plan = _plan(jobs.route_formats(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)" in plan


def test_paging_is_a_top_k(spark):
    plan = _plan(jobs.audit_page(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_report_head_limits_before_the_shuffle(spark):
    t = tbl.Tables(spark, data_dir("sf0.001"))
    df = burst.report_head(t.recipient_config, {"portfolio_data": t.portfolio_data,
                                                "collection_report": t.collection_report})
    assert "WindowGroupLimit" in _plan(df)


def _jobs_for(spark, action) -> int:
    sc = spark.sparkContext
    group = f"count-{datetime.now().timestamp()}"
    sc.setJobGroup(group, "job count")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_recipients(spark):
    root = data_dir("sf0.001")
    t = tbl.Tables(spark, root)
    cfg = distribution.RunConfig(datetime(2027, 1, 4, 7))
    active = burst.active(t.recipient_config)
    tripled = active.unionByName(active.withColumn("recipient_id", F.col("recipient_id") + 10**6)) \
        .unionByName(active.withColumn("recipient_id", F.col("recipient_id") + 2 * 10**6))
    # both recipient sets are read from written tables, as a run reads its recipient table, so the
    # two plans differ in row count only
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    active.write.parquet(f"{folder}/one")
    tripled.write.parquet(f"{folder}/many")
    one, many = spark.read.parquet(f"{folder}/one"), spark.read.parquet(f"{folder}/many")

    def run(recips):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        return lambda: distribution.run_distribution(spark, t, cfg, f"{work}/w", f"{work}/log",
                                                     recipients=recips).audit.count()

    # three times the recipients: the same plan, give or take a stage that adaptive execution
    # re-plans from the measured sizes
    base, more = _jobs_for(spark, run(one)), _jobs_for(spark, run(many))
    assert abs(more - base) <= 3, (base, more)


def test_empty_body_matches_rendered_empty_slice(spark):
    rec = spark.createDataFrame([(1, "A", "e", "C", "portfolio_summary", "region", "nowhere", "PDF")],
                                "recipient_id long, recipient_name string, email string, company string, "
                                "report_type string, filter_column string, filter_value string, format string")
    src = spark.read.parquet(f"{data_dir('sf0.001')}/portfolio_data.parquet")
    st = jobs._cfg().stamps
    html = render.html_documents(reports.PORTFOLIO, rec, render.slice_sections(reports.PORTFOLIO, src), st) \
        .collect()[0].html
    assert render.empty_body(reports.PORTFOLIO) in html


def test_ranking_broadcasts_its_offsets_instead_of_reshuffling(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.portfolio_summary(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
