"""Queries over the delivery log: admin statistics, paging, history, retries and dashboards.

Each is one declarative plan over the whole log. Per-group results use partial aggregation, so a
hot day, status or recipient is combined on the map side; top-k and paging keep only
``offset + limit`` rows per task; distinct counts are planned in two phases by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportburst.functions.stamps import error_text, iso_timestamp
from reportburst.sources import schemas

LOG_COLUMNS = schemas.columns("delivery_audit_log")
DELIVERED = ("SUCCESS", "DRY_RUN")


def _count_if(cond) -> F.Column:
    """Count of rows meeting ``cond``; NULL only when there are no rows at all."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def audit_stats(log: DataFrame) -> DataFrame:
    """One row: total_deliveries and the exact-status counts success, failed and dry_run."""
    s = F.col("status")
    return log.agg(F.count(F.lit(1)).alias("total_deliveries"),
                   _count_if(s == "SUCCESS").alias("success"),
                   _count_if(s == "FAILED").alias("failed"),
                   _count_if(s == "DRY_RUN").alias("dry_run"))


def last_delivery(log: DataFrame) -> DataFrame:
    """One row: the greatest delivered_at of any status, NULL for an empty log."""
    return log.agg(F.max("delivered_at").alias("last_delivery"))


def audit_count(log: DataFrame, status_filters: Sequence[str] = ("", "SUCCESS", "FAILED", "DRY_RUN", "SKIPPED", "success")) -> DataFrame:
    """Row totals for each optional exact status filter ('' means no filter), in one scan."""
    aggs = [(F.count(F.lit(1)) if f == "" else F.count_if(F.col("status") == f)).alias(f"c{i}")
            for i, f in enumerate(status_filters)]
    pairs = [F.struct(F.lit(f).alias("status_filter"), F.col(f"c{i}").cast("bigint").alias("total"))
             for i, f in enumerate(status_filters)]
    return log.agg(*aggs).select(F.inline(F.array(*pairs)))


def _newest_first() -> list:
    rest = [c for c in LOG_COLUMNS if c not in ("delivered_at", "delivery_id")]
    return ([F.col("delivered_at").desc_nulls_last(), F.col("delivery_id").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in rest])


def audit_page(log: DataFrame, status: str | None = "FAILED", limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of the log, newest first, under an optional exact status filter, with position.

    ``orderBy(...).offset(o).limit(n)`` plans as a top-k: every task keeps only ``o + n`` rows.
    """
    rows = log.where(F.col("status") == status) if status else log
    page = rows.orderBy(*_newest_first()).offset(offset).limit(limit)
    numbered = page.withColumn("position", F.row_number().over(Window.orderBy(*_newest_first())) + offset)
    return numbered.select(F.col("position").cast("bigint"), "delivery_id", "recipient_name", "email", "report_type",
                           "region_filter", "format", "row_count", "status", "execution_duration_ms", "delivered_at")


def recent_deliveries(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest attempts with rank 1 for the newest; ids and error text omitted."""
    top = log.orderBy(*_newest_first()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_newest_first())).cast("int"))
    return ranked.select("rank", "recipient_name", "email", "report_type", "region_filter", "format",
                         "row_count", "file_size_bytes", "status", "delivered_at", "execution_duration_ms")


def delivery_history(log: DataFrame) -> DataFrame:
    """Who received which report with which filter and when."""
    ok = F.col("status") == "SUCCESS"
    return log.groupBy("recipient_id", "report_type", "region_filter").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("delivered"),
        F.min(F.when(ok, F.col("delivered_at"))).alias("first_delivered_at"),
        F.max(F.when(ok, F.col("delivered_at"))).alias("last_delivered_at"),
        F.sum(F.when(ok, F.col("row_count"))).cast("bigint").alias("total_rows"))


def latest_failures(log: DataFrame, config: DataFrame) -> DataFrame:
    """Recipients whose most recent attempt failed: the retry list.

    The latest attempt is found with one ``max(struct(time, failed, error))`` per recipient, a
    partial aggregate: among rows at the latest time a failed row sorts above the others.
    """
    latest = log.groupBy("recipient_id").agg(F.max(F.struct(
        F.col("delivered_at"), (F.col("status") == "FAILED").alias("failed"), F.col("error_message"))).alias("m"))
    failed = latest.where(F.col("m.failed")).select(
        "recipient_id", F.col("m.delivered_at").alias("last_delivered_at"), F.col("m.error_message").alias("error_message"))
    activity = config.groupBy("recipient_id").agg(F.max(F.col("is_active").cast("int")).alias("_a"))
    return failed.join(activity, "recipient_id", "left").select(
        "recipient_id", "last_delivered_at", "error_message", (F.col("_a") == 1).alias("still_active"))


def daily_delivery_counts(log: DataFrame) -> DataFrame:
    """Attempts, distinct recipients, reported rows and bytes per day and stored status."""
    return log.groupBy(F.to_date("delivered_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("recipient_id").alias("recipients"),
        F.sum("row_count").cast("bigint").alias("report_rows"),
        F.sum("file_size_bytes").cast("bigint").alias("bytes"))


def run_summary(log: DataFrame) -> DataFrame:
    """Delivered ('SUCCESS' or 'DRY_RUN'), failed and total attempts per day."""
    s = F.col("status")
    return log.groupBy(F.to_date("delivered_at").alias("day")).agg(
        F.count_if(s.isin(*DELIVERED)).alias("delivered"),
        F.count_if(s == "FAILED").alias("failed"),
        F.count(F.lit(1)).alias("total"))


def orphan_deliveries(log: DataFrame, config: DataFrame) -> DataFrame:
    """Log recipients with no row in the recipient table, with attempts and last address used."""
    known = config.select("recipient_id").distinct()
    orphans = log.join(known, "recipient_id", "left_anti")
    return orphans.groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.max(F.struct("delivered_at", "email"))["email"].alias("last_email"))


def undelivered_recipients(config: DataFrame, log: DataFrame) -> DataFrame:
    """Active recipients with no 'SUCCESS' or 'DRY_RUN' row in the log."""
    done = log.where(F.col("status").isin(*DELIVERED)).select("recipient_id").distinct()
    return config.where(F.col("is_active")).join(done, "recipient_id", "left_anti") \
        .select("recipient_id", "recipient_name", "email", "report_type", "filter_value")


def dedupe_audit_log(log: DataFrame) -> DataFrame:
    """One copy of each fully identical row (NULL equals NULL); rows differing anywhere stay."""
    return log.select(*LOG_COLUMNS).distinct()


def approx_recipients_per_day(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct recipients per day from mergeable HLL sketches.

    With ``lg_config_k = 14`` the relative standard error is about 0.8%. Small days stay in the
    sketch's exact list mode, so their counts are exact.
    """
    return log.groupBy(F.to_date("delivered_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("recipient_id", lg_config_k)).cast("bigint").alias("recipients_est"))


def delivery_duration_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th-percentile send time per report type over 'SUCCESS' rows.

    ``percentile_approx`` returns values present in the group with rank error at most
    ``attempts / accuracy``.
    """
    ok = log.where((F.col("status") == "SUCCESS") & F.col("execution_duration_ms").isNotNull())
    d = F.col("execution_duration_ms")
    return ok.groupBy("report_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile_approx(d, 0.5, accuracy).cast("int").alias("p50_ms"),
        F.percentile_approx(d, 0.95, accuracy).cast("int").alias("p95_ms"))


def error_texts(log: DataFrame) -> DataFrame:
    return log.select("delivery_id", error_text(F.col("error_message")).alias("error_text"))


def iso_timestamps(log: DataFrame) -> DataFrame:
    return log.select("delivery_id", iso_timestamp(F.col("delivered_at")).alias("delivered_at_iso"))


def recipient_stats(config: DataFrame) -> DataFrame:
    """One row: rows, active rows (NULL when empty), distinct report types and regions."""
    return config.agg(F.count(F.lit(1)).alias("total"),
                      _count_if(F.col("is_active")).alias("active"),
                      F.countDistinct("report_type").alias("report_types"),
                      F.countDistinct("region").alias("regions"))


def overview(config: DataFrame, log: DataFrame) -> DataFrame:
    """Recipient statistics, delivery statistics and the last delivery time, side by side.

    Each part is a one-row aggregate, so the cross joins are of single rows.
    """
    return recipient_stats(config).crossJoin(audit_stats(log)).crossJoin(last_delivery(log))


# --- reference SQL (DuckDB, over views named like the tables) ---------------------------------------

_NEWEST_FIRST_SQL = (
    "delivered_at DESC NULLS LAST, delivery_id DESC NULLS LAST, recipient_id DESC NULLS LAST, "
    "recipient_name DESC NULLS LAST, email DESC NULLS LAST, report_type DESC NULLS LAST, "
    "region_filter DESC NULLS LAST, format DESC NULLS LAST, row_count DESC NULLS LAST, "
    "file_size_bytes DESC NULLS LAST, status DESC NULLS LAST, error_message DESC NULLS LAST, "
    "execution_duration_ms DESC NULLS LAST")

AUDIT_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_deliveries,
       CAST(sum(CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END) AS BIGINT) AS success,
       CAST(sum(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(sum(CASE WHEN status = 'DRY_RUN' THEN 1 ELSE 0 END) AS BIGINT) AS dry_run
FROM delivery_audit_log
"""

LAST_DELIVERY_SQL = "SELECT max(delivered_at) AS last_delivery FROM delivery_audit_log"

AUDIT_COUNT_SQL = """
SELECT f.status_filter, CAST((SELECT count(*) FROM delivery_audit_log
                              WHERE f.status_filter = '' OR status = f.status_filter) AS BIGINT) AS total
FROM (VALUES (''), ('SUCCESS'), ('FAILED'), ('DRY_RUN'), ('SKIPPED'), ('success')) AS f(status_filter)
"""

AUDIT_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_NEWEST_FIRST_SQL}) AS BIGINT) AS position, delivery_id, recipient_name,
         email, report_type, region_filter, format, row_count, status, execution_duration_ms, delivered_at
  FROM delivery_audit_log WHERE status = 'FAILED')
WHERE position BETWEEN 201 AND 300
"""

RECENT_DELIVERIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_NEWEST_FIRST_SQL}) AS INTEGER) AS rank, recipient_name, email,
         report_type, region_filter, format, row_count, file_size_bytes, status, delivered_at, execution_duration_ms
  FROM delivery_audit_log)
WHERE rank <= 20
"""

DELIVERY_HISTORY_SQL = """
SELECT recipient_id, report_type, region_filter, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS delivered,
       min(delivered_at) FILTER (WHERE status = 'SUCCESS') AS first_delivered_at,
       max(delivered_at) FILTER (WHERE status = 'SUCCESS') AS last_delivered_at,
       CAST(sum(row_count) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS total_rows
FROM delivery_audit_log GROUP BY recipient_id, report_type, region_filter
"""

LATEST_FAILURES_SQL = """
WITH last AS (SELECT recipient_id, max(delivered_at) AS t FROM delivery_audit_log GROUP BY recipient_id),
f AS (SELECT l.recipient_id, l.t AS last_delivered_at, max(d.error_message) AS error_message
      FROM last l JOIN delivery_audit_log d ON d.recipient_id = l.recipient_id AND d.delivered_at = l.t
      WHERE d.status = 'FAILED' GROUP BY l.recipient_id, l.t),
a AS (SELECT recipient_id, max(CAST(is_active AS INTEGER)) AS a FROM recipient_config GROUP BY recipient_id)
SELECT f.recipient_id, f.last_delivered_at, f.error_message, a.a = 1 AS still_active
FROM f LEFT JOIN a ON f.recipient_id = a.recipient_id
"""

DAILY_DELIVERY_COUNTS_SQL = """
SELECT CAST(delivered_at AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT recipient_id) AS BIGINT) AS recipients, CAST(sum(row_count) AS BIGINT) AS report_rows,
       CAST(sum(file_size_bytes) AS BIGINT) AS bytes
FROM delivery_audit_log GROUP BY 1, 2
"""

RUN_SUMMARY_SQL = """
SELECT CAST(delivered_at AS DATE) AS day,
       CAST(count(*) FILTER (WHERE status IN ('SUCCESS', 'DRY_RUN')) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed, CAST(count(*) AS BIGINT) AS total
FROM delivery_audit_log GROUP BY 1
"""

ORPHAN_DELIVERIES_SQL = """
WITH o AS (SELECT * FROM delivery_audit_log d
           WHERE NOT EXISTS (SELECT 1 FROM recipient_config r WHERE r.recipient_id = d.recipient_id)),
g AS (SELECT recipient_id, count(*) AS n, max(delivered_at) AS t FROM o GROUP BY recipient_id)
SELECT g.recipient_id, CAST(g.n AS BIGINT) AS deliveries, g.t AS last_delivered_at,
       (SELECT max(email) FROM o WHERE o.recipient_id = g.recipient_id AND o.delivered_at = g.t) AS last_email
FROM g
"""

UNDELIVERED_RECIPIENTS_SQL = """
SELECT recipient_id, recipient_name, email, report_type, filter_value FROM recipient_config r
WHERE is_active AND NOT EXISTS (SELECT 1 FROM delivery_audit_log d WHERE d.recipient_id = r.recipient_id
                                 AND d.status IN ('SUCCESS', 'DRY_RUN'))
"""

DEDUPE_AUDIT_LOG_SQL = "SELECT DISTINCT * FROM delivery_audit_log"

ERROR_TEXT_SQL = "SELECT delivery_id, substring(error_message, 1, 500) AS error_text FROM delivery_audit_log"

ISO_TIMESTAMP_SQL = """
SELECT delivery_id, strftime(delivered_at, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN microsecond(delivered_at) % 1000000 <> 0
               THEN '.' || lpad(CAST(microsecond(delivered_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       AS delivered_at_iso
FROM delivery_audit_log
"""

RECIPIENT_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(sum(CASE WHEN is_active THEN 1 ELSE 0 END) AS BIGINT) AS active,
       CAST(count(DISTINCT report_type) AS BIGINT) AS report_types, CAST(count(DISTINCT region) AS BIGINT) AS regions
FROM recipient_config
"""

OVERVIEW_SQL = f"""
SELECT * FROM ({RECIPIENT_STATS_SQL}) CROSS JOIN ({AUDIT_STATS_SQL}) CROSS JOIN ({LAST_DELIVERY_SQL})
"""
