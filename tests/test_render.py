"""Documents: CSV against Python's csv module, XLSX read back, HTML escaping and isolation."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from reportburst.operators import render, reports
from reportburst.plans import jobs
from tests.conftest import data_dir

PORTFOLIO_COLUMNS = reports.PORTFOLIO.output_columns


def _py_field(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return repr(v) if "e" not in repr(v) else format(v, "f")
    return str(v)


def _py_csv(rows: list[tuple]) -> str:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(PORTFOLIO_COLUMNS)
    for r in rows:
        w.writerow([_py_field(v) for v in r])
    return buf.getvalue()


def test_render_csv_matches_python_csv(spark):
    root = data_dir("odd")
    got = jobs.render_csv(spark, root).where(F.col("report_type") == "portfolio_summary").collect()
    cfg = spark.read.parquet(f"{root}/recipient_config.parquet")
    ranked = jobs.portfolio_summary(spark, root)
    by_region = {}
    for r in ranked.collect():
        by_region.setdefault(r.region, []).append(r)
    subs = cfg.where("is_active and format = 'CSV' and report_type = 'portfolio_summary'").collect()
    expected = []
    for s in subs:
        slice_rows = sorted(by_region.get(s.filter_value, []), key=lambda r: r.report_rank)
        expected.append((s.recipient_id, _py_csv([tuple(r[c] for c in PORTFOLIO_COLUMNS) for r in slice_rows]),
                         len(slice_rows)))
    assert got
    assert sorted((r.recipient_id, r.csv, r.data_rows) for r in got) == sorted(expected)


def test_html_escapes_and_keeps_slices_apart(spark):
    rows = [(1, "<b>Bob</b> & co", "e1", "ACME", "portfolio_summary", "region", "R1", "PDF"),
            (2, "Ann", "e2", "ACME", "portfolio_summary", "region", "R2", "CSV")]
    rec = spark.createDataFrame(rows, "recipient_id long, recipient_name string, email string, company string, "
                                      "report_type string, filter_column string, filter_value string, format string")
    facts = spark.createDataFrame(
        [("R1", "client<one>", "SME", 1, 10.0, 5.0, 0.5, 3, None), ("R2", "client-two", "SME", 2, 20.0, 0.0, 0.0, 4, None)],
        "region string, client_name string, portfolio_type string, total_cases int, total_outstanding_eur double, "
        "collected_eur double, collection_rate double, avg_days_to_collect int, month_date date")
    st = jobs._cfg().stamps
    docs = {r.recipient_id: r.html for r in render.html_documents(
        reports.PORTFOLIO, rec, render.slice_sections(reports.PORTFOLIO, facts), st).collect()}
    assert "&lt;b&gt;Bob&lt;/b&gt; &amp; co" in docs[1] and "<b>Bob" not in docs[1]
    assert "client&lt;one&gt;" in docs[1] and "client-two" not in docs[1]
    assert "client-two" in docs[2] and "client&lt;one&gt;" not in docs[2]


def test_shared_attachments_equal_single_format_documents(spark):
    root = data_dir("odd")
    cfg = spark.read.parquet(f"{root}/recipient_config.parquet").where("is_active")
    for spec in reports.BUILT_IN.values():
        src = spark.read.parquet(f"{root}/{spec.source}.parquet")
        mine = cfg.where(F.col("report_type") == spec.name)
        csv_w, xl_w = mine.where("format = 'CSV'"), mine.where("format = 'Excel'")
        both = {r._rb_key: (r.csv, r.xlsx) for r in render.attachment_documents(spec, src, csv_w, xl_w).collect()}
        for r in render.csv_documents(spec, src, csv_w).collect():
            assert both[r._rb_key][0] == r.csv
        for r in render.xlsx_documents(spec, src, xl_w).collect():
            assert bytes(both[r._rb_key][1]) == bytes(r.xlsx)
