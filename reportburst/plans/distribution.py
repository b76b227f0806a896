"""The scheduled distribution run and its resumption.

Flow: active recipients -> report type resolution -> per report type: slice KPIs, HTML bodies,
CSV and XLSX documents for the slices that need them -> outbox of slice documents (one copy per
slice, attachments in pieces) and per-recipient envelopes (gate, ids, subject, HTML head and tail), written before
anything is sent -> full messages assembled and dispatched for live rows only (results written
once) -> one audit row per active recipient, sized from document lengths, appended to the log in
one write.

The number of Spark jobs depends on the number of report types, not on recipients.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.functions.stamps import RunStamps, attachment_name, delivery_id, subject_line
from reportburst.operators import render
from reportburst.operators.burst import active
from reportburst.operators.delivery import DISPATCH_SCHEMA, AcceptAll, Sender, build_and_dispatch, gate
from reportburst.operators.reports import BUILT_IN, ReportSpec, unknown_type_message
from reportburst.sources import tables as tbl
from reportburst.sources.schemas import columns

DONE = ("SUCCESS", "DRY_RUN")
SHEET_ROWS = 1_048_575  # of an Excel sheet, below its header


@dataclass(frozen=True)
class RunConfig:
    run_ts: datetime
    dry_run: bool = True
    allow_list: tuple[str, ...] = ()
    sender_address: str = "reports@example.com"
    theme: render.Theme = field(default_factory=render.Theme)

    @property
    def stamps(self) -> RunStamps:
        return RunStamps(self.run_ts)


@dataclass
class RunResult:
    audit: DataFrame          # this run's audit rows, read back from the log
    summary: DataFrame        # delivered, failed and total counts
    outbox_path: str


STAGED = ["recipient_id", "recipient_name", "email", "company", "report_type", "filter_column",
          "filter_value", "format"]


def _by_type(registry: dict[str, ReportSpec], value) -> Column:
    """A literal CASE on report_type: ``value(spec)`` for each declared type, NULL otherwise."""
    out = None
    for name, spec in registry.items():
        lit = F.lit(value(spec))
        out = F.when(F.col("report_type") == name, lit) if out is None else out.when(F.col("report_type") == name, lit)
    return out


def stage_documents(recipients: DataFrame, sources: dict[str, DataFrame], outbox: str,
                    registry: dict[str, ReportSpec] = BUILT_IN) -> tuple[DataFrame, DataFrame]:
    """Write the documents of each slice that the recipients need once, however many share it, and read them back.

    ``<outbox>/slices`` has a row per slice, ``(report_type, slice_key, body_html, row_count)`` with the documents' lengths
    and the frame of its workbook. ``<outbox>/pieces`` has the CSV and XLSX documents in pieces, so that no task holds a
    whole one. They are built only for slices with a subscriber in that format, and XLSX only where a sheet can hold the
    slice.
    """
    spark, base = recipients.sparkSession, recipients.select(*STAGED)
    needed = []
    for spec in registry.values():
        src = sources[spec.source]
        mine = base.where(F.col("report_type") == spec.name)
        # row counts alone (a partial aggregate over the key column), so that bodies aren't rendered twice
        sizes = src.groupBy(F.col(spec.key).alias("filter_value")).agg(F.count(F.lit(1)).alias("row_count"))
        # a NULL or empty filter value selects nothing: such recipients get the empty report
        wanted = mine.where((F.col("filter_value") != "") & F.col("format").isin("CSV", "Excel"))
        sheets = wanted.where(F.col("format") == "Excel").join(
            sizes.where(F.col("row_count") > SHEET_ROWS), "filter_value", "left_anti")
        needed.append((spec, src, mine, wanted.where(F.col("format") == "CSV"), sheets))
        render.write_pieces(render.attachment_pieces(spec, src, *needed[-1][3:]).withColumn("report_type", F.lit(spec.name)),
                            f"{outbox}/pieces", "append")
    pieces = spark.read.parquet(f"{outbox}/pieces")
    parts = []
    for spec, src, mine, csvs, sheets in needed:
        keys = mine.select(F.col("filter_value").alias("_rb_key")).where(F.col("_rb_key") != "").distinct()
        bodies = keys.join(render.slice_sections(spec, src), "_rb_key", "left").select(
            "_rb_key", render.body_html(spec).alias("body_html"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        attached = render.attachment_sizes(spec, pieces.where(F.col("report_type") == spec.name), csvs, sheets)
        parts.append(bodies.join(attached.drop("data_rows"), "_rb_key", "left").select(
            F.lit(spec.name).alias("report_type"), F.col("_rb_key").alias("slice_key"), "body_html", "row_count",
            F.length("body_html").alias("body_chars"), "csv_chars", "xlsx_bytes", "xlsx_head", "xlsx_tail"))
    reduce(DataFrame.unionByName, parts).write.mode("errorifexists").parquet(f"{outbox}/slices")
    return staged_documents(spark, outbox)


def staged_documents(spark: SparkSession, outbox: str) -> tuple[DataFrame, DataFrame]:
    """The slices of an outbox and the pieces of their attachments."""
    return spark.read.parquet(f"{outbox}/slices"), spark.read.parquet(f"{outbox}/pieces")


def envelopes(recipients: DataFrame, slice_counts: DataFrame, cfg: RunConfig,
              registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Per recipient row: gate, ids, subject, attachment name, the recipient's HTML head and tail,
    the slice row count, and the error for unknown report types and slices that no sheet can hold. ``_row`` is a stable row key."""
    st = cfg.stamps
    counts = slice_counts.select(F.col("report_type").alias("_rt"), F.col("slice_key"), F.col("row_count").alias("_n"))
    base = recipients.select(*STAGED)
    j = base.join(counts, (base["report_type"] == counts["_rt"]) & (base["filter_value"] == counts["slice_key"]), "left")
    rows = F.coalesce(F.col("_n"), F.lit(0))
    error = F.when(~F.col("report_type").isin(list(registry)), unknown_type_message(F.col("report_type"), registry)).when(
        (F.col("format") == "Excel") & (rows > SHEET_ROWS),
        F.concat(F.lit(f"an Excel sheet holds {SHEET_ROWS} rows, the report has "), rows.cast("string")))
    known = error.isNull()
    n = F.when(known, rows).otherwise(F.lit(0)).cast("bigint")
    head, tail = render.envelope(n, st, cfg.theme)
    g, reason = gate(F.col("email"), cfg.dry_run, cfg.allow_list)
    return j.select(
        F.monotonically_increasing_id().alias("_row"), *[base[c] for c in STAGED], n.alias("row_count"),
        error.alias("error_message"),
        delivery_id(F.col("recipient_id"), st).alias("delivery_id"),
        subject_line(F.col("report_type"), F.col("filter_value"), st).alias("subject"),
        attachment_name(F.col("report_type"), F.col("filter_value"), F.col("format"), st).alias("attachment_name"),
        F.when(known, g).alias("gate"), F.when(known, reason).alias("reason"),
        F.when(known, head).alias("head_html"), F.when(known, tail).alias("tail_html"))


def _slice_join(env: DataFrame, slices: DataFrame) -> DataFrame:
    sl = slices.withColumnRenamed("report_type", "_srt").withColumnRenamed("row_count", "_srows")
    return env.join(sl, (env["report_type"] == sl["_srt"]) & (env["filter_value"] == sl["slice_key"]), "left")


def documents(env: DataFrame, slices: DataFrame, pieces: DataFrame, registry: dict[str, ReportSpec] = BUILT_IN,
              sharing: int = 256) -> DataFrame:
    """The given envelopes as ``delivery.build_messages`` takes them, with ``html`` and their attachments.

    The pieces of a slice's attachment stand before the recipients that share it. A copy serves about ``sharing`` of them,
    so that those of a hot slice are spread over many tasks.
    """
    takers = env.groupBy(F.col("report_type").alias("_rt"), F.col("filter_value").alias("_fv")).agg(
        *[F.ceil(F.count_if(F.col("format") == f) / sharing).alias(f"_for_{f}") for f in ("CSV", "Excel")])
    shared = slices.join(takers, (F.col("report_type") == F.col("_rt")) & (F.col("slice_key") == F.col("_fv"))) \
        .drop("_rt", "_fv", "row_count")
    j = _slice_join(env, shared.withColumn("row_count", F.lit(0)))
    fmt, known = F.col("format"), F.col("slice_key").isNotNull()
    copies = F.when(fmt == "CSV", F.col("_for_CSV")).when(fmt == "Excel", F.col("_for_Excel"))
    attached = known & fmt.isin("CSV", "Excel")
    place = [F.col(c) for c in ("_type", "_key", "_format", "_copy", "_place")]
    rows = j.select(
        "_row", "recipient_id", "delivery_id", "email", "subject",
        F.concat("head_html", F.coalesce("body_html", _by_type(registry, render.empty_body)), "tail_html").alias("html"),
        F.when(~known & (fmt == "CSV"), _by_type(registry, render.csv_header)).alias("csv"),
        F.when(~known & (fmt == "Excel"), _by_type(registry, render.empty_workbook)).alias("xlsx"), "attachment_name",
        F.when(attached, "shared").otherwise("own").alias("attachment"), env["report_type"].alias("_type"),
        env["filter_value"].alias("_key"), fmt.alias("_format"),
        F.pmod(F.xxhash64("_row"), F.when(attached, copies).otherwise(64)).alias("_copy"),
        F.lit(None).cast("bigint").alias("_place"))

    def part(df: DataFrame, form: str, at: Column, csv: Column | None = None, xlsx: Column | None = None) -> DataFrame:
        none = {"_row": "bigint", "recipient_id": "bigint", "delivery_id": "string", "email": "string", "subject": "string",
                "html": "string"}
        return df.where(F.col(f"_for_{form}") > 0).select(
            *[F.lit(None).cast(kind).alias(c) for c, kind in none.items()],
            (F.lit(None).cast("string") if csv is None else csv).alias("csv"),
            (F.lit(None).cast("binary") if xlsx is None else xlsx).alias("xlsx"),
            F.lit(None).cast("string").alias("attachment_name"), F.lit("piece").alias("attachment"),
            F.col("report_type").alias("_type"), F.col("slice_key").alias("_key"), F.lit(form).alias("_format"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"_for_{form}") - 1)).alias("_copy"), at.alias("_place"))

    served = shared.select(F.col("report_type"), F.col("slice_key").alias("_rb_key"), "slice_key", "_for_CSV", "_for_Excel")
    middle = pieces.join(served, ["report_type", "_rb_key"])
    first, last = F.lit(-1).cast("bigint"), F.lit(2**62)
    header = _by_type(registry, render.csv_header)
    parts = [part(shared, "CSV", first, csv=header),
             part(middle.where("chars is not null"), "CSV", F.col("piece"), csv=F.col("csv")),
             part(shared, "Excel", first, xlsx=F.col("xlsx_head")),
             part(middle.where("packed is not null"), "Excel", F.col("piece"), xlsx=F.col("sheet")),
             part(shared, "Excel", last, xlsx=F.col("xlsx_tail"))]
    return reduce(DataFrame.unionByName, parts, rows).repartition(*place[:4]) \
        .sortWithinPartitions(*place[:4], place[4].asc_nulls_last())


def payload_sizes(env: DataFrame, slices: DataFrame, registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Per envelope: HTML characters, CSV characters and XLSX bytes, from lengths only, so no
    document is copied per recipient."""
    lengths = slices.select("report_type", "slice_key", F.col("body_chars").alias("_bl"),
                            F.col("csv_chars").alias("_cl"), F.col("xlsx_bytes").alias("_xl"))
    j = _slice_join(env, lengths)
    known = F.col("head_html").isNotNull()
    html = F.length("head_html") + F.coalesce(F.col("_bl"), F.length(_by_type(registry, render.empty_body))) \
        + F.length("tail_html")
    csv = F.when(F.col("format") == "CSV",
                 F.coalesce(F.col("_cl"), F.length(_by_type(registry, render.csv_header))))
    xlsx = F.when(F.col("format") == "Excel",
                  F.coalesce(F.col("_xl"), F.octet_length(_by_type(registry, render.empty_workbook))))
    return j.select(*[env[c] for c in env.columns], F.when(known, html).alias("html_chars"),
                    F.when(known, csv).alias("csv_chars"), F.when(known, xlsx).alias("xlsx_bytes"),
                    F.when(known, F.coalesce(html, F.lit(0)) + F.coalesce(csv, F.lit(0)) + F.coalesce(xlsx, F.lit(0)))
                    .cast("int").alias("payload_bytes"))


def audit_batch(sized: DataFrame, results: DataFrame, cfg: RunConfig, *keep: str) -> DataFrame:
    """Exactly one audit row per envelope, with the envelope columns ``keep`` after the log's own."""
    j = sized.join(results.select("_row", "sent", "error", "duration_ms"), "_row", "left")
    failed_type = F.col("error_message").isNotNull()
    live = F.col("gate") == "SEND"
    send_failed = live & ~F.coalesce(F.col("sent"), F.lit(False))
    status = (F.when(failed_type, F.lit("FAILED")).when(send_failed, F.lit("FAILED"))
              .when(live, F.lit("SUCCESS")).otherwise(F.lit("DRY_RUN")))
    error = (F.when(failed_type, F.col("error_message"))
             .when(send_failed, F.coalesce(F.col("error"), F.lit("message was not dispatched"))))
    size = F.when(failed_type | send_failed, F.lit(0)).otherwise(F.col("payload_bytes"))
    return j.select(
        "delivery_id", "recipient_id", "recipient_name", "email", "report_type",
        F.col("filter_value").alias("region_filter"), "format",
        F.when(failed_type, F.lit(0)).otherwise(F.col("row_count")).cast("int").alias("row_count"),
        size.cast("int").alias("file_size_bytes"), status.alias("status"),
        F.substring(error, 1, 500).alias("error_message"), cfg.stamps.ts.alias("delivered_at"),
        F.when(live & ~failed_type, F.coalesce(F.col("duration_ms"), F.lit(0))).otherwise(F.lit(0))
         .cast("int").alias("execution_duration_ms"), *keep)


def run_summary(batch: DataFrame) -> DataFrame:
    s = F.col("status")
    return batch.agg(F.count_if(s.isin(*DONE)).alias("delivered"), F.count_if(s == "FAILED").alias("failed"),
                     F.count(F.lit(1)).alias("total"))


def run_distribution(spark: SparkSession, t: tbl.Tables, cfg: RunConfig, work_dir: str, log_root: str,
                     registry: dict[str, ReportSpec] = BUILT_IN, send: Sender | None = None,
                     recipients: DataFrame | None = None) -> RunResult:
    """Run one distribution for ``recipients`` (default: every active recipient).

    The outbox (``slices``, ``pieces`` and ``envelopes`` in ``<work_dir>/outbox``) is written before
    any send; dispatch results are written once to ``<work_dir>/dispatch``; the audit rows are written to
    ``<work_dir>/audit`` and appended from there to the day-partitioned log at ``log_root``, which may hold other runs.
    """
    sources = {spec.source: tbl.read_table(spark, t.namespace, spec.source) for spec in registry.values()}
    who = recipients if recipients is not None else active(t.recipient_config)
    outbox = f"{work_dir}/outbox"
    slices, pieces = stage_documents(who, sources, outbox, registry)
    envelopes(who, slices.select("report_type", "slice_key", "row_count"), cfg, registry) \
        .write.mode("errorifexists").parquet(f"{outbox}/envelopes")
    env = spark.read.parquet(f"{outbox}/envelopes")
    if cfg.dry_run or not cfg.allow_list:
        # nothing can be live: no message is built and the sender is never called
        results = spark.createDataFrame([], DISPATCH_SCHEMA)
    else:
        live = documents(env.where(F.col("gate") == "SEND"), slices, pieces, registry)
        dispatch_path = f"{work_dir}/dispatch"
        build_and_dispatch(live, cfg.sender_address, send or AcceptAll()) \
            .write.mode("errorifexists").parquet(dispatch_path)
        results = spark.read.parquet(dispatch_path)
    batch = tbl.conform(audit_batch(payload_sizes(env, slices, registry), results, cfg), "delivery_audit_log")
    batch.write.mode("errorifexists").parquet(f"{work_dir}/audit")
    written = spark.read.parquet(f"{work_dir}/audit")
    tbl.audit_append(written, log_root)
    run_summary(written).write.mode("errorifexists").parquet(f"{work_dir}/summary")
    return RunResult(audit=written.select(*columns("delivery_audit_log")),
                     summary=spark.read.parquet(f"{work_dir}/summary"), outbox_path=outbox)


def pending_recipients(config: DataFrame, log: DataFrame, cfg: RunConfig) -> DataFrame:
    """Active rows the log does not show as done ('SUCCESS' or 'DRY_RUN') under this run's id."""
    ids = log.where(F.col("delivery_id").startswith(f"DEL-{cfg.stamps.second}-") & F.col("status").isin(*DONE)) \
        .select("delivery_id").distinct()
    act = active(config).withColumn("_did", delivery_id(F.col("recipient_id"), cfg.stamps))
    return act.join(ids, act["_did"] == ids["delivery_id"], "left_anti").drop("_did")
