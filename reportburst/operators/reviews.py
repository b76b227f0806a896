"""Questions that people who run the reports ask: late reports, past access, missed rows and monthly performance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportburst.operators.burst import active
from reportburst.operators.reports import BUILT_IN, ReportSpec

DEADLINE_SECONDS = 8 * 3600  # of the day: 08:00


def delivery_sla_breaches(log: DataFrame, deadline_seconds: int = DEADLINE_SECONDS) -> DataFrame:
    """Recipients whose first delivery of a working day came after the deadline, with the seconds it was late.

    Sent and dry-run reports count as delivered. Resent and repeated rows change nothing, since the earliest counts.
    """
    day = F.to_date("delivered_at")
    first = log.where(F.col("status").isin("SUCCESS", "DRY_RUN") & (F.weekday(day) < 5)) \
        .groupBy(day.alias("day"), "recipient_id").agg(F.min("delivered_at").alias("delivered_at"))
    deadline = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=F.lit(deadline_seconds))
    seconds = F.hour("delivered_at") * 3600 + F.minute("delivered_at") * 60 + F.second("delivered_at")
    return first.where(F.col("delivered_at") > deadline).withColumn(
        "late_seconds", (seconds - deadline_seconds).cast("bigint"))


def client_data_exposure(portfolio: DataFrame, log: DataFrame) -> DataFrame:
    """How many reports and addresses received each client's portfolio data, and when.

    A sent portfolio report covers its region's clients from their first month on. A region's deliveries are first
    counted per day, and each address on the last day it received any; both are then added up from a client's first
    month on. So the rows of a region with many clients and deliveries aren't paired with each other.
    """
    clients = portfolio.groupBy("client_name", "region").agg(F.min("month_date").alias("since"))
    sent = log.where("status = 'SUCCESS' and report_type = 'portfolio_summary' and region_filter is not null").select(
        F.col("region_filter").alias("region"), "email", "delivered_at", F.to_date("delivered_at").alias("day"))
    last = sent.groupBy("region", "email").agg(F.max("day").alias("day")).groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("addresses"))
    days = sent.groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last")
    ).join(last, ["region", "day"], "left")
    starts = clients.select("region", "since").distinct().join(days, "region").where("day >= since").groupBy("region", "since").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("addresses").alias("addresses"),
        F.min("first").alias("first_sent_at"), F.max("last").alias("last_sent_at"))
    return clients.join(starts, ["region", "since"], "left").select(
        "client_name", "region", "since", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("deliveries", "addresses")),
        "first_sent_at", "last_sent_at")


AMOUNTS = {"portfolio_summary": "total_outstanding_eur", "collection_report": "total_collected_eur"}


def restated_figures(config: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Facts that reports count more than once, as they were restated or loaded twice, with the subscribers affected.

    ``versions`` is 1 for mere copies. Copies are counted together before facts are, so very many take little memory.
    """
    subscribers = active(config).groupBy("report_type", F.col("filter_value").alias("region")).agg(F.count(F.lit(1)).alias("recipients"))
    parts = []
    for name, amount in AMOUNTS.items():
        source = BUILT_IN[name].source
        facts = sources[source]
        own = [c for c in ("client_name", "portfolio_type") if c in facts.columns]
        keys = ["region", *own, "month_date"]
        versions = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
        groups = versions.groupBy(*keys).agg(
            F.sum("copies").alias("fact_rows"), F.count(F.lit(1)).alias("versions"), F.sum(F.col(amount) * F.col("copies")).alias("counted_eur"),
            F.min(amount).alias("lowest_eur"), F.max(amount).alias("highest_eur")).where("fact_rows > 1")
        readers = subscribers.where(F.col("report_type") == name).drop("report_type")
        parts.append(groups.join(readers, "region", "left").select(
            F.lit(source).alias("table_name"), "region",
            *(F.col(c) if c in own else F.lit(None).cast("string").alias(c) for c in ("client_name", "portfolio_type")),
            "month_date", "fact_rows", "versions", "counted_eur", "lowest_eur", "highest_eur",
            F.coalesce("recipients", F.lit(0)).cast("bigint").alias("recipients")))
    return reduce(DataFrame.unionByName, parts)


def access_review(log: DataFrame, config: DataFrame) -> DataFrame:
    """Who received report data that no active subscription entitles them to today.

    One row per address, report type and filter. A subscription under another recipient id still entitles, and a NULL
    filter equals a NULL filter. ``still_subscriber`` tells whether the address has any active subscription.
    """
    received = log.where(F.col("status") == "SUCCESS").groupBy("email", "report_type", "region_filter").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"))
    now = active(config)
    entitled = now.select(F.col("email").alias("_email"), F.col("report_type").alias("_type"), "filter_value").distinct()
    open_rows = received.join(entitled, (F.col("email") == F.col("_email")) & (F.col("report_type") == F.col("_type"))
                              & F.col("region_filter").eqNullSafe(F.col("filter_value")), "left_anti")
    subscribers = now.select("email", F.lit(True).alias("_known")).distinct()
    return open_rows.join(subscribers, "email", "left").withColumn(
        "still_subscriber", F.coalesce("_known", F.lit(False))).drop("_known")


def missed_report_rows(config: DataFrame, sources: dict[str, DataFrame],
                       registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Active recipients whose report lacks rows because names differ only in case or outer spaces.

    ``row_count`` rows are shown, ``missed_rows`` have a name that is alike but not equal, and ``main_spelling`` is the
    most frequent of the names alike. Facts are counted once per name before anything is joined.
    """
    parts = []
    for spec in registry.values():
        names = sources[spec.source].groupBy(F.col(spec.key).alias("name")).agg(F.count(F.lit(1)).alias("n"))
        alike = names.groupBy(F.lower(F.trim("name")).alias("alike")).agg(
            F.sum("n").alias("total"), F.min(F.struct(-F.col("n"), "name"))["name"].alias("main_spelling"))
        wanted = active(config).where((F.col("report_type") == spec.name) & (F.trim("filter_value") != "")).select(
            "recipient_id", "report_type", "filter_value", F.lower(F.trim("filter_value")).alias("alike"))
        shown = names.select(F.col("name").alias("filter_value"), F.col("n").alias("shown"))
        parts.append(wanted.join(alike, "alike").join(shown, "filter_value", "left").withColumn(
            "row_count", F.coalesce("shown", F.lit(0))))
    return reduce(DataFrame.unionByName, parts).withColumn("missed_rows", F.col("total") - F.col("row_count")).where(
        "missed_rows > 0").select("recipient_id", "report_type", "filter_value", "row_count", "missed_rows", "main_spelling")


def region_month_performance(portfolio: DataFrame, collection: DataFrame) -> DataFrame:
    """Portfolio and collection figures per region and month, with balance and collections of the month before.

    A month that only one table has is listed too, with NULL for the other table's figures.
    """
    keys = ["region", F.trunc("month_date", "month").alias("month")]
    balances = portfolio.groupBy(*keys).agg(F.sum("total_outstanding_eur").alias("outstanding"),
                                            F.sum("collected_eur").alias("portfolio_collected"))
    cases = collection.groupBy(*keys).agg(F.sum("new_cases").alias("new_cases"), F.sum("closed_cases").alias("closed_cases"),
                                          F.sum("total_collected_eur").alias("report_collected"))
    figures = ["outstanding", "portfolio_collected", "new_cases", "closed_cases", "report_collected"]
    # Each table has one row per region and month by now, so the greatest value is the only one.
    both = balances.unionByName(cases, allowMissingColumns=True).groupBy("region", "month").agg(
        *(F.max(c).alias(c) for c in figures))
    in_order = Window.partitionBy("region").orderBy("month")  # a region has one row per month
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    return both.select(
        "region", "month", "outstanding", "portfolio_collected",
        (F.col("portfolio_collected") / F.nullif("outstanding", F.lit(0.0)) * 100).alias("recovery_pct"),
        "new_cases", "closed_cases", "report_collected",
        F.when(follows, F.lag("outstanding").over(in_order)).alias("previous_outstanding"),
        F.when(follows, F.lag("report_collected").over(in_order)).alias("previous_collected"))


# --- reference SQL (DuckDB, over views named like the tables) ---------------------------------------

DELIVERY_SLA_BREACHES_SQL = """
WITH firsts AS (
  SELECT CAST(delivered_at AS DATE) AS day, recipient_id, min(delivered_at) AS first_at
  FROM delivery_audit_log WHERE status IN ('SUCCESS', 'DRY_RUN') AND isodow(delivered_at) <= 5 GROUP BY 1, 2)
SELECT day, recipient_id, first_at AS delivered_at,
       CAST(floor(epoch(first_at - (day + INTERVAL 8 HOUR))) AS BIGINT) AS late_seconds
FROM firsts WHERE first_at > day + INTERVAL 8 HOUR
"""

ACCESS_REVIEW_SQL = """
SELECT email, report_type, region_filter, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at,
       email IN (SELECT email FROM recipient_config WHERE is_active) AS still_subscriber
FROM delivery_audit_log l
WHERE status = 'SUCCESS' AND NOT EXISTS (
  SELECT 1 FROM recipient_config c WHERE c.is_active AND c.email = l.email AND c.report_type = l.report_type
    AND c.filter_value IS NOT DISTINCT FROM l.region_filter)
GROUP BY email, report_type, region_filter
"""

MISSED_REPORT_ROWS_SQL = """
WITH names AS (
  SELECT 'portfolio_summary' AS report_type, region, count(*) AS n FROM portfolio_data GROUP BY region
  UNION ALL SELECT 'collection_report', region, count(*) FROM collection_report GROUP BY region),
alike AS (
  SELECT report_type, lower(trim(region, ' ')) AS alike, sum(n) AS total, first(region ORDER BY n DESC, region) AS main_spelling
  FROM names GROUP BY 1, 2)
SELECT c.recipient_id, c.report_type, c.filter_value, coalesce(n.n, 0) AS row_count,
       CAST(a.total - coalesce(n.n, 0) AS BIGINT) AS missed_rows, a.main_spelling
FROM recipient_config c
JOIN alike a ON a.report_type = c.report_type AND a.alike = lower(trim(c.filter_value, ' '))
LEFT JOIN names n ON n.report_type = c.report_type AND n.region = c.filter_value
WHERE c.is_active AND trim(c.filter_value, ' ') <> '' AND a.total > coalesce(n.n, 0)
"""

REGION_MONTH_PERFORMANCE_SQL = """
WITH p AS (
  SELECT region, CAST(date_trunc('month', month_date) AS DATE) AS month, sum(total_outstanding_eur) AS outstanding,
         sum(collected_eur) AS portfolio_collected FROM portfolio_data GROUP BY 1, 2),
c AS (
  SELECT region, CAST(date_trunc('month', month_date) AS DATE) AS month, CAST(sum(new_cases) AS BIGINT) AS new_cases,
         CAST(sum(closed_cases) AS BIGINT) AS closed_cases, sum(total_collected_eur) AS report_collected
  FROM collection_report GROUP BY 1, 2),
keys AS (SELECT region, month FROM p UNION SELECT region, month FROM c)
SELECT k.region, k.month, p.outstanding, p.portfolio_collected,
       p.portfolio_collected / nullif(p.outstanding, 0) * 100 AS recovery_pct, c.new_cases, c.closed_cases,
       c.report_collected, pp.outstanding AS previous_outstanding, pc.report_collected AS previous_collected
FROM keys k
LEFT JOIN p ON p.region IS NOT DISTINCT FROM k.region AND p.month IS NOT DISTINCT FROM k.month
LEFT JOIN c ON c.region IS NOT DISTINCT FROM k.region AND c.month IS NOT DISTINCT FROM k.month
LEFT JOIN p pp ON pp.region IS NOT DISTINCT FROM k.region AND pp.month = k.month - INTERVAL 1 MONTH
LEFT JOIN c pc ON pc.region IS NOT DISTINCT FROM k.region AND pc.month = k.month - INTERVAL 1 MONTH
"""

CLIENT_DATA_EXPOSURE_SQL = """
WITH clients AS (SELECT client_name, region, min(month_date) AS since FROM portfolio_data GROUP BY ALL)
SELECT client_name, c.region, since, count(l.email) AS deliveries, count(DISTINCT l.email) AS addresses,
       min(l.delivered_at) AS first_sent_at, max(l.delivered_at) AS last_sent_at
FROM clients c LEFT JOIN delivery_audit_log l
  ON l.status = 'SUCCESS' AND l.report_type = 'portfolio_summary' AND l.region_filter = c.region
     AND CAST(l.delivered_at AS DATE) >= since
GROUP BY ALL
"""


def _restated_sql(table: str, report: str, amount: str, own: str) -> str:
    keys = f"region, {own}month_date"
    names = own or "CAST(NULL AS VARCHAR) AS client_name, CAST(NULL AS VARCHAR) AS portfolio_type, "
    return f"""
SELECT '{table}' AS table_name, region, {names}month_date, count(*) AS fact_rows, count(DISTINCT f) AS versions,
       sum({amount}) AS counted_eur, min({amount}) AS lowest_eur, max({amount}) AS highest_eur,
       (SELECT count(*) FROM recipient_config r
        WHERE r.is_active AND r.report_type = '{report}' AND r.filter_value = f.region) AS recipients
FROM {table} f GROUP BY {keys} HAVING count(*) > 1"""


RESTATED_FIGURES_SQL = " UNION ALL ".join((
    _restated_sql("portfolio_data", "portfolio_summary", "total_outstanding_eur", "client_name, portfolio_type, "),
    _restated_sql("collection_report", "collection_report", "total_collected_eur", "")))
