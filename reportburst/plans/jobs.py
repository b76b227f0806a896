"""One job per report, admin or monitoring question, each over a whole table namespace.

A namespace is a database name or a root folder of Parquet tables (see ``sources.tables``). Jobs
that write (snapshots, logs, exports) write under a fresh folder inside the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.functions import formatting, stamps
from reportburst.operators import audit, burst, delivery, entitlement, exports, history, recipients, render, reports, reviews, xlsx
from reportburst.plans import distribution
from reportburst.session import fresh_dir
from reportburst.sources import schemas
from reportburst.sources import tables as tbl
from reportburst.streaming import hourly, outages


def _t(spark: SparkSession, namespace: str) -> tbl.Tables:
    return tbl.Tables(spark, namespace)


def _sources(t: tbl.Tables) -> dict[str, DataFrame]:
    return {"portfolio_data": t.portfolio_data, "collection_report": t.collection_report}


# --- scans and loads -----------------------------------------------------------------------------

def table_scan(spark: SparkSession, namespace: str) -> DataFrame:
    return tbl.read_table(spark, namespace, "delivery_audit_log")


def table_row_counts(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return tbl.table_row_counts({"recipient_config": t.recipient_config, "portfolio_data": t.portfolio_data,
                                 "collection_report": t.collection_report})


def create_tables(spark: SparkSession, namespace: str, database: str = "reportburst") -> DataFrame:
    """Create the typed tables where absent, and list their columns with the NULLs that the given tables hold."""
    tbl.create_tables(spark, database, fresh_dir(spark, "database"))
    return tbl.declared_columns(spark, database, {n: tbl.read_table(spark, namespace, n) for n in schemas.COMMENTS})


# --- recipients and slices ---------------------------------------------------------------------

def active_recipients(spark: SparkSession, namespace: str) -> DataFrame:
    return burst.active_recipients(_t(spark, namespace).recipient_config)


def recipient_listing(spark: SparkSession, namespace: str) -> DataFrame:
    return burst.recipient_listing(_t(spark, namespace).recipient_config)


def resolve_report_types(spark: SparkSession, namespace: str) -> DataFrame:
    return burst.resolve_report_types(_t(spark, namespace).recipient_config)


def distinct_slices(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return burst.distinct_slices(t.recipient_config, _sources(t))


def report_row_counts(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return burst.report_row_counts(t.recipient_config, _sources(t))


def recipient_kpis(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return burst.recipient_kpis(t.recipient_config, _sources(t))


def burst_portfolio(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return burst.burst(reports.PORTFOLIO, t.recipient_config, t.portfolio_data)


def burst_collection(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return burst.burst(reports.COLLECTION, t.recipient_config, t.collection_report)


def burst_by_filters(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return burst.burst_by_filters(t.recipient_config, _sources(t))


def report_head(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return burst.report_head(t.recipient_config, _sources(t))


# --- report rows and KPIs ----------------------------------------------------------------------

def portfolio_summary(spark: SparkSession, namespace: str) -> DataFrame:
    return reports.ranked_rows(reports.PORTFOLIO, _t(spark, namespace).portfolio_data)


def collection_report_rows(spark: SparkSession, namespace: str) -> DataFrame:
    return reports.ranked_rows(reports.COLLECTION, _t(spark, namespace).collection_report)


def portfolio_kpis(spark: SparkSession, namespace: str) -> DataFrame:
    return reports.kpis_by_key(reports.PORTFOLIO, _t(spark, namespace).portfolio_data)


def collection_kpis(spark: SparkSession, namespace: str) -> DataFrame:
    return reports.kpis_by_key(reports.COLLECTION, _t(spark, namespace).collection_report)


def safe_pct(spark: SparkSession, namespace: str) -> DataFrame:
    c = _t(spark, namespace).collection_report
    return c.select("region", "month_date", "new_cases", "closed_cases",
                    formatting.safe_pct(F.col("closed_cases"), F.col("new_cases")).alias("closure_pct"))


def title_label(spark: SparkSession, namespace: str) -> DataFrame:
    cfg = _t(spark, namespace).recipient_config
    return cfg.select("report_type").distinct().select("report_type",
                                                       formatting.title_label(F.col("report_type")).alias("label"))


def format_cells(spark: SparkSession, namespace: str) -> DataFrame:
    spec = reports.PORTFOLIO
    rows = spec.rows(_t(spark, namespace).portfolio_data)
    types = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select(*[formatting.format_cell(F.col(c), types[c], c).alias(c) for c in spec.output_columns])


def format_kpis(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    parts = [render.kpi_entries(spec, reports.kpis_by_key(spec, _sources(t)[spec.source]))
             for spec in reports.BUILT_IN.values()]
    return parts[0].unionByName(parts[1]).select("report_type", "region", "position", "label", "value")


# --- per-recipient stamps ------------------------------------------------------------------------

RUN_TS = "2027-01-04 07:00:00"


def _stamps(run_ts: str = RUN_TS) -> stamps.RunStamps:
    from datetime import datetime
    return stamps.RunStamps(datetime.fromisoformat(run_ts))


def subject_line(spark: SparkSession, namespace: str, run_ts: str = RUN_TS) -> DataFrame:
    act = burst.active(_t(spark, namespace).recipient_config)
    return act.select("recipient_id", stamps.subject_line(F.col("report_type"), F.col("filter_value"),
                                                          _stamps(run_ts)).alias("subject"))


def attachment_name(spark: SparkSession, namespace: str, run_ts: str = RUN_TS) -> DataFrame:
    act = burst.active(_t(spark, namespace).recipient_config).where(F.col("format").isin("CSV", "Excel"))
    return act.select("recipient_id", "format", stamps.attachment_name(
        F.col("report_type"), F.col("filter_value"), F.col("format"), _stamps(run_ts)).alias("file_name"))


def delivery_id(spark: SparkSession, namespace: str, run_ts: str = RUN_TS) -> DataFrame:
    act = burst.active(_t(spark, namespace).recipient_config)
    return act.select("recipient_id", stamps.delivery_id(F.col("recipient_id"), _stamps(run_ts)).alias("delivery_id"))


def error_text(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.error_texts(_t(spark, namespace).delivery_audit_log)


def iso_timestamp(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.iso_timestamps(_t(spark, namespace).delivery_audit_log)


# --- delivery log --------------------------------------------------------------------------------

def audit_stats(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.audit_stats(_t(spark, namespace).delivery_audit_log)


def audit_count(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.audit_count(_t(spark, namespace).delivery_audit_log)


def audit_page(spark: SparkSession, namespace: str, status: str = "FAILED", limit: int = 100,
               offset: int = 200) -> DataFrame:
    return audit.audit_page(_t(spark, namespace).delivery_audit_log, status, limit, offset)


def recent_deliveries(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.recent_deliveries(_t(spark, namespace).delivery_audit_log)


def last_delivery(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.last_delivery(_t(spark, namespace).delivery_audit_log)


def delivery_history(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.delivery_history(_t(spark, namespace).delivery_audit_log)


def latest_failures(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return audit.latest_failures(t.delivery_audit_log, t.recipient_config)


def daily_delivery_counts(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.daily_delivery_counts(_t(spark, namespace).delivery_audit_log)


def run_summary(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.run_summary(_t(spark, namespace).delivery_audit_log)


def orphan_deliveries(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return audit.orphan_deliveries(t.delivery_audit_log, t.recipient_config)


def undelivered_recipients(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return audit.undelivered_recipients(t.recipient_config, t.delivery_audit_log)


def delivery_sla_breaches(spark: SparkSession, namespace: str) -> DataFrame:
    """Recipients whose report came after 08:00 on a working day."""
    return reviews.delivery_sla_breaches(_t(spark, namespace).delivery_audit_log)


def access_review(spark: SparkSession, namespace: str) -> DataFrame:
    """Report data sent to people without an active subscription to it, for compliance."""
    t = _t(spark, namespace)
    return reviews.access_review(t.delivery_audit_log, t.recipient_config)


def missed_report_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """Recipients whose reports lack rows because region names are spelt differently."""
    t = _t(spark, namespace)
    return reviews.missed_report_rows(t.recipient_config, _sources(t))


def region_month_performance(spark: SparkSession, namespace: str) -> DataFrame:
    """Balances, cases and collections side by side per region and month."""
    t = _t(spark, namespace)
    return reviews.region_month_performance(t.portfolio_data, t.collection_report)


def approx_recipients_per_day(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.approx_recipients_per_day(_t(spark, namespace).delivery_audit_log)


def delivery_duration_quantiles(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.delivery_duration_quantiles(_t(spark, namespace).delivery_audit_log)


def recipient_stats(spark: SparkSession, namespace: str) -> DataFrame:
    return audit.recipient_stats(_t(spark, namespace).recipient_config)


def overview(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return audit.overview(t.recipient_config, t.delivery_audit_log)


# --- recipient table -----------------------------------------------------------------------------

def list_recipients(spark: SparkSession, namespace: str) -> DataFrame:
    return recipients.list_recipients(_t(spark, namespace).recipient_config)


def normalize_filters(spark: SparkSession, namespace: str) -> DataFrame:
    return recipients.normalize_filters(_t(spark, namespace).recipient_config)


def next_recipient_id(spark: SparkSession, namespace: str) -> DataFrame:
    return recipients.next_recipient_id(_t(spark, namespace).recipient_config)


def add_recipients(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows added by the create requests. The next table version (old rows plus these) and the
    rejected creates are written beside each other; the added rows are returned."""
    t = _t(spark, namespace)
    added, rejected = recipients.add_recipients(t.recipient_config, t.recipient_requests)
    root = fresh_dir(spark, "add")
    added.write.mode("errorifexists").parquet(f"{root}/added")
    written = spark.read.parquet(f"{root}/added")
    tbl.write_snapshot(spark, t.recipient_config.unionByName(tbl.conform(written, "recipient_config")),
                       f"{root}/recipient_config")
    rejected.write.mode("errorifexists").parquet(f"{root}/rejected_creates")
    return written


def _snapshot(spark: SparkSession, name: str, df: DataFrame, not_found: DataFrame | None = None) -> DataFrame:
    root = fresh_dir(spark, name)
    tbl.write_snapshot(spark, df, f"{root}/recipient_config")
    if not_found is not None:
        not_found.write.mode("errorifexists").parquet(f"{root}/toggles_not_found")
    return tbl.read_snapshot(spark, f"{root}/recipient_config", "recipient_config")


def patch_recipients(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return _snapshot(spark, "patch", recipients.patch_recipients(t.recipient_config, t.recipient_requests))


def delete_recipients(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return _snapshot(spark, "delete", recipients.delete_recipients(t.recipient_config, t.recipient_requests))


def toggle_recipients(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    toggled, not_found = recipients.toggle_recipients(t.recipient_config, t.recipient_requests)
    return _snapshot(spark, "toggle", toggled, not_found)


def set_all_active(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return _snapshot(spark, "bulk", recipients.set_all_active(t.recipient_config, t.recipient_requests))


def apply_recipient_requests(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    merged = recipients.apply_requests(t.recipient_config, t.recipient_requests)
    return _snapshot(spark, "requests", merged.table, merged.not_found)


def recipient_history(spark: SparkSession, namespace: str) -> DataFrame:
    """Which subscription settings held between any two change requests."""
    t = _t(spark, namespace)
    return history.recipient_history(t.recipient_config, t.recipient_requests)


def dedupe_audit_log(spark: SparkSession, namespace: str) -> DataFrame:
    root = fresh_dir(spark, "dedupe")
    log = _t(spark, namespace).delivery_audit_log
    tbl.write_snapshot(spark, audit.dedupe_audit_log(log), f"{root}/delivery_audit_log")
    return tbl.read_snapshot(spark, f"{root}/delivery_audit_log", "delivery_audit_log")


def load_rows(spark: SparkSession, namespace: str) -> DataFrame:
    raw = {n: tbl.read_table(spark, namespace, n) for n in ("recipient_config", "portfolio_data", "collection_report")}
    return tbl.load_rows(spark, raw, fresh_dir(spark, "load"))


# --- rendering ---------------------------------------------------------------------------------

def _cfg(run_ts: str = RUN_TS, dry_run: bool = True, allow_list: tuple[str, ...] = ()) -> distribution.RunConfig:
    from datetime import datetime
    return distribution.RunConfig(datetime.fromisoformat(run_ts), dry_run, allow_list)


def _known_by_type(t: tbl.Tables):
    act = burst.active(t.recipient_config).select(*distribution.STAGED)
    for spec in reports.BUILT_IN.values():
        yield spec, act.where(F.col("report_type") == spec.name), _sources(t)[spec.source]


def render_html(spark: SparkSession, namespace: str) -> DataFrame:
    t, cfg = _t(spark, namespace), _cfg()
    parts = [render.html_documents(spec, mine, render.slice_sections(spec, src), cfg.stamps)
             .select("recipient_id", "report_type", "html", F.length("html").alias("html_length"))
             for spec, mine, src in _known_by_type(t)]
    return parts[0].unionByName(parts[1])


def render_csv(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    parts = []
    for spec, mine, src in _known_by_type(t):
        subs = mine.where(F.col("format") == "CSV")
        docs = render.csv_documents(spec, src, subs)
        j = subs.join(docs, subs["filter_value"] == docs["_rb_key"], "left")
        parts.append(j.select("recipient_id", "report_type",
                              F.coalesce("csv", F.lit(render.csv_header(spec))).alias("csv"),
                              F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows")))
    return parts[0].unionByName(parts[1])


def render_excel(spark: SparkSession, namespace: str) -> DataFrame:
    """Each Excel subscriber's workbook, with sheet name, headers and row count read back from it.

    Workbooks are built and read back once per slice, then joined to their subscribers.
    """
    t = _t(spark, namespace)
    parts = []
    for spec, mine, src in _known_by_type(t):
        subs = mine.where(F.col("format") == "Excel")
        docs = render.xlsx_documents(spec, src, subs)
        docs = docs.withColumn("_b", render.read_back_workbook("xlsx"))
        empty = render.empty_workbook(spec)
        name, headers, _ = xlsx.read_back(empty)
        j = subs.join(docs, subs["filter_value"] == docs["_rb_key"], "left")
        parts.append(j.select(
            "recipient_id", F.coalesce(F.col("_b.sheet_name"), F.lit(name)).alias("sheet_name"),
            F.coalesce(F.col("_b.headers"), F.array(*[F.lit(h) for h in headers])).alias("headers"),
            F.coalesce(F.col("_b.data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
            F.coalesce("xlsx", F.lit(empty)).alias("xlsx")))
    return parts[0].unionByName(parts[1])


def route_formats(spark: SparkSession, namespace: str) -> DataFrame:
    act = burst.known_active(_t(spark, namespace).recipient_config)
    return act.select("recipient_id", "format", render.attachment_kind(F.col("format")).alias("attachment"))


def export_report_files(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return exports.export_report_files(t.recipient_config, _sources(t), fresh_dir(spark, "export"))


def report_preview(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return exports.report_preview(t.recipient_config, _sources(t), _cfg())


# --- delivery and runs ---------------------------------------------------------------------------

LIVE_LIST = ("reports-desk@example.com",)


def delivery_gate(spark: SparkSession, namespace: str) -> DataFrame:
    act = burst.known_active(_t(spark, namespace).recipient_config)
    return delivery.delivery_gate(act, dry_run=False, allow_list=LIVE_LIST)


def _outbox(t: tbl.Tables, cfg) -> tuple[DataFrame, DataFrame, DataFrame]:
    act = burst.active(t.recipient_config)
    slices, pieces = distribution.stage_documents(act, _sources(t), fresh_dir(act.sparkSession, "outbox"))
    return distribution.envelopes(act, slices.select("report_type", "slice_key", "row_count"), cfg), slices, pieces


PART_BYTES = 8 << 20


def build_messages(spark: SparkSession, namespace: str) -> DataFrame:
    """The message of each live recipient; those of over 8 MB in several rows, by ``message_id`` and ``part``."""
    t, cfg = _t(spark, namespace), _cfg(dry_run=False, allow_list=LIVE_LIST)
    env, slices, pieces = _outbox(t, cfg)
    live = distribution.documents(env.where(F.col("gate") == "SEND"), slices, pieces, sharing=16)
    path = fresh_dir(spark, "messages")
    # By default, Parquet's writer holds 100 rows before it looks at their size, and readers take a row group at once.
    delivery.build_messages(live, cfg.sender_address, PART_BYTES).write.options(**{
        "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1,
        "parquet.block.size": 4 * PART_BYTES}).parquet(path)
    return spark.read.parquet(path).select("recipient_id", "delivery_id", "message", "error", F.col("_row").alias("message_id"), "part")


def payload_size(spark: SparkSession, namespace: str) -> DataFrame:
    env, slices, _ = _outbox(_t(spark, namespace), _cfg())
    sized = distribution.payload_sizes(env, slices)
    return sized.where(F.col("error_message").isNull()).select(
        "recipient_id", "format", "html_chars", "csv_chars", "xlsx_bytes", F.col("payload_bytes").alias("payload_size"))


def recipient_slice_skew(spark: SparkSession, namespace: str) -> DataFrame:
    """Recipients, fact rows and share of a run's rendered bytes per report slice; nothing is sent or logged."""
    env, slices, _ = _outbox(_t(spark, namespace), _cfg())
    sized = distribution.payload_sizes(env, slices).where(F.col("error_message").isNull())
    per_slice = sized.groupBy("report_type", "filter_value").agg(
        F.count(F.lit(1)).alias("recipients"), F.coalesce(F.max("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.sum(F.col("payload_bytes").cast("bigint")).alias("rendered_bytes"))
    total = sized.agg(F.sum(F.col("payload_bytes").cast("bigint")).alias("_all"))
    return per_slice.crossJoin(F.broadcast(total)).withColumn(
        "bytes_share", F.col("rendered_bytes") / F.col("_all").cast("double")).drop("_all")


def _run(spark: SparkSession, namespace: str, name: str, cfg, **kw) -> distribution.RunResult:
    root = fresh_dir(spark, name)
    return distribution.run_distribution(spark, _t(spark, namespace), cfg, f"{root}/work",
                                         f"{root}/delivery_audit_log", **kw)


def run_distribution(spark: SparkSession, namespace: str) -> DataFrame:
    return _run(spark, namespace, "run", _cfg()).audit


def audit_rows(spark: SparkSession, namespace: str) -> DataFrame:
    return _run(spark, namespace, "live", _cfg(dry_run=False, allow_list=LIVE_LIST)).audit


def dispatch_outbox(spark: SparkSession, namespace: str) -> DataFrame:
    """Dispatch results of a live run: one row per staged live message.

    Messages are staged for addresses on the allow-list whose report type is known.
    """
    res = _run(spark, namespace, "dispatch", _cfg(dry_run=False, allow_list=LIVE_LIST))
    return res.audit.where(F.col("status").isin("SUCCESS", "FAILED") & F.col("email").isin(*LIVE_LIST)
                           & F.col("report_type").isin(*reports.BUILT_IN))


def resume_distribution(spark: SparkSession, namespace: str, run_ts: str = "2026-12-31 07:00:00") -> DataFrame:
    t, cfg = _t(spark, namespace), _cfg(run_ts=run_ts)
    pending = distribution.pending_recipients(t.recipient_config, t.delivery_audit_log, cfg)
    return _run(spark, namespace, "resume", cfg, recipients=pending).audit


def audit_append(spark: SparkSession, namespace: str) -> DataFrame:
    """The log after appending a dry run's batch: the stored log plus the newly written day."""
    t = _t(spark, namespace)
    return t.delivery_audit_log.unionByName(_run(spark, namespace, "append", _cfg()).audit)


def custom_report(spark: SparkSession, namespace: str) -> DataFrame:
    """A dry run with one more report type declared as data; its recipients get reports too."""
    registry = {**reports.BUILT_IN, reports.AGING.name: reports.AGING}
    return _run(spark, namespace, "custom", _cfg(), registry=registry).audit


def client_data_exposure(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return reviews.client_data_exposure(t.portfolio_data, t.delivery_audit_log)


def wrongful_deliveries(spark: SparkSession, namespace: str) -> DataFrame:
    """Reports that were sent although the recipient's settings at that moment didn't cover them."""
    t = _t(spark, namespace)
    return entitlement.wrongful_deliveries(t.delivery_audit_log, t.recipient_config, t.recipient_requests)


def restated_figures(spark: SparkSession, namespace: str) -> DataFrame:
    t = _t(spark, namespace)
    return reviews.restated_figures(t.recipient_config, _sources(t))


# --- monitoring ----------------------------------------------------------------------------------

def hourly_status_stream(spark: SparkSession, namespace: str) -> DataFrame:
    root = fresh_dir(spark, "hourly")
    return hourly.run_until_caught_up(spark, hourly.log_stream(spark, namespace), f"{root}/checkpoint",
                                      f"{root}/counts")


def delivery_outages_stream(spark: SparkSession, namespace: str) -> DataFrame:
    """Each recipient's stretches of failed attempts between deliveries."""
    root = fresh_dir(spark, "outages")
    return outages.run_until_caught_up(spark, hourly.log_stream(spark, namespace), f"{root}/checkpoint",
                                       f"{root}/attempts")


# --- reference SQL (DuckDB, over views named like the tables) ---------------------------------------

def _cell_sql(expr: str, kind: str) -> str:
    if kind == "pct":
        text = f"format('{{:.1f}}', CASE WHEN {expr} < 1 THEN {expr} * 100 ELSE {expr} END) || '%'"
    elif kind == "money":
        text = f"format('{{:,.2f}}', {expr})"
    elif kind == "int":
        text = f"format('{{:,}}', {expr})"
    elif kind == "date":
        text = f"strftime({expr}, '%Y-%m-%d')"
    else:
        text = expr
    return f"coalesce({text}, '-')"


_CELL_KINDS = {"region": "text", "client_name": "text", "portfolio_type": "text", "total_cases": "int",
               "total_outstanding_eur": "money", "collected_eur": "money", "collection_rate": "pct",
               "avg_days_to_collect": "int", "month_date": "date", "recovery_pct": "pct"}

FORMAT_CELLS_SQL = ("SELECT " + ", ".join(f"{_cell_sql(c, k)} AS {c}" for c, k in _CELL_KINDS.items())
                    + f" FROM ({reports.PORTFOLIO_ROWS_SQL})")


def _kpi_sql(expr: str, key: str, integral: bool) -> str:
    if integral:
        return f"coalesce(format('{{:,}}', {expr}), '-')"
    if "rate" in key:
        return f"coalesce(format('{{:.1f}}', CASE WHEN {expr} < 1 THEN {expr} * 100 ELSE {expr} END) || '%', '-')"
    return f"coalesce('€' || format('{{:,.0f}}', {expr}), '-')"


_PORTFOLIO_KPI_SQL = [("total_outstanding", "sum(total_outstanding_eur)", False),
                      ("total_collected", "sum(collected_eur)", False),
                      ("avg_collection_rate", "avg(collection_rate)", False),
                      ("total_cases", "sum(total_cases)", True), ("portfolios", "count(*)", True)]
_COLLECTION_KPI_SQL = [("total_collected", "sum(total_collected_eur)", False),
                       ("avg_recovery_rate", "avg(recovery_rate)", False),
                       ("cases_closed", "sum(closed_cases)", True),
                       ("avg_resolution_days", "avg(avg_resolution_days)", False)]

FORMAT_KPIS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rt}' AS report_type, region, {i + 1} AS position, '{formatting.title_text(k)}' AS label, "
    f"{_kpi_sql(e, k, integral)} AS value FROM {table} GROUP BY region"
    for rt, table, kpis in (("portfolio_summary", "portfolio_data", _PORTFOLIO_KPI_SQL),
                            ("collection_report", "collection_report", _COLLECTION_KPI_SQL))
    for i, (k, e, integral) in enumerate(kpis))

DELIVERY_ID_SQL = ("SELECT recipient_id, 'DEL-20270104070000-' || CAST(recipient_id AS VARCHAR) AS delivery_id "
                   "FROM recipient_config WHERE is_active")

ATTACHMENT_NAME_SQL = r"""
SELECT recipient_id, format,
       regexp_replace(report_type || '_' || coalesce(filter_value, 'None') || '_20270104'
                      || CASE format WHEN 'CSV' THEN '.csv' ELSE '.xlsx' END, '[/\\\x00-\x1F\x7F]', '', 'g') AS file_name
FROM recipient_config WHERE is_active AND format IN ('CSV', 'Excel')
"""

ROUTE_FORMATS_SQL = """
SELECT recipient_id, format, CASE format WHEN 'CSV' THEN 'CSV' WHEN 'Excel' THEN 'Excel' END AS attachment
FROM recipient_config WHERE is_active AND report_type IN ('portfolio_summary', 'collection_report')
"""

DELIVERY_GATE_SQL = """
SELECT recipient_id, email, CASE WHEN email = 'reports-desk@example.com' THEN 'SEND' ELSE 'DRY_RUN' END AS gate,
       CASE WHEN email = 'reports-desk@example.com' THEN NULL ELSE 'recipient ' || email || ' not in live list' END
       AS reason
FROM recipient_config WHERE is_active AND report_type IN ('portfolio_summary', 'collection_report')
"""

EXPORT_REPORT_FILES_SQL = """
WITH s AS (SELECT DISTINCT report_type, filter_value FROM recipient_config
           WHERE is_active AND filter_value IS NOT NULL AND report_type IN ('portfolio_summary', 'collection_report')),
c AS (SELECT 'portfolio_summary' AS report_type, region, count(*) AS n FROM portfolio_data GROUP BY region
      UNION ALL SELECT 'collection_report', region, count(*) FROM collection_report GROUP BY region)
SELECT s.report_type, s.filter_value AS region, CAST(coalesce(c.n, 0) AS BIGINT) AS data_rows
FROM s LEFT JOIN c ON c.report_type = s.report_type AND c.region = s.filter_value
"""
