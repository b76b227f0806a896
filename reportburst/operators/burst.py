"""From recipients to report slices.

A slice is one distinct ``(report_type, filter_value)``. Everything per recipient is computed per
slice and joined back, so the number of Spark jobs does not grow with the number of recipients,
and recipients sharing a slice share its work. Per-key aggregates use partial aggregation, so a hot
region is combined on the map side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportburst.operators.joins import expanding_join
from reportburst.operators.ranking import positions, top_k
from reportburst.operators.reports import (
    BUILT_IN, COLLECTION_ORDER_SQL, COLLECTION_ROWS_SQL, PORTFOLIO_ORDER_SQL, PORTFOLIO_ROWS_SQL, ReportSpec,
    unknown_type_message,
)
from reportburst.sources import schemas

CONFIG_COLUMNS = schemas.columns("recipient_config")


def active(config: DataFrame) -> DataFrame:
    """Rows with ``is_active`` true."""
    return config.where(F.col("is_active"))


def active_recipients(config: DataFrame) -> DataFrame:
    """Active rows with ``run_position``, the order the run visits them: region, recipient_name,
    then the remaining columns in table order, ascending by code point."""
    rest = [c for c in CONFIG_COLUMNS if c not in ("region", "recipient_name")]
    order = [F.col(c).asc_nulls_first() for c in ["region", "recipient_name", *rest]]
    return positions(active(config), order, name="run_position")


def recipient_listing(config: DataFrame) -> DataFrame:
    """Active recipients for inspection, without filter text or change time, with ``position``
    ordered by region, recipient_id, then the remaining output columns."""
    cols = ["recipient_id", "recipient_name", "email", "company", "region", "report_type",
            "filter_column", "filter_value", "format"]
    rest = [c for c in cols if c not in ("region", "recipient_id")]
    order = [F.col(c).asc_nulls_first() for c in ["region", "recipient_id", *rest]]
    ranked = positions(active(config).select(*cols), order, name="position")
    return ranked.select("position", *cols)


def source_table(report_type: Column, registry: dict[str, ReportSpec]) -> Column:
    """Source table of a report type, NULL for unknown types. A literal CASE: no join needed."""
    out = None
    for name, spec in registry.items():
        out = (F.when(report_type == name, F.lit(spec.source)) if out is None
               else out.when(report_type == name, F.lit(spec.source)))
    return out if out is not None else F.lit(None).cast("string")


def resolve_report_types(config: DataFrame, registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Each active recipient with ``known``, ``source_table`` and, for unknown types, the error."""
    src = source_table(F.col("report_type"), registry)
    return active(config).select(
        "recipient_id", "report_type", src.isNotNull().alias("known"), src.alias("source_table"),
        F.when(src.isNull(), unknown_type_message(F.col("report_type"), registry)).alias("error_message"))


def known_active(config: DataFrame, registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    return active(config).where(F.col("report_type").isin(list(registry)))


def key_counts(spec: ReportSpec, source: DataFrame) -> DataFrame:
    """``(report_type, filter_value, row_count)`` for every key value of a report's source table."""
    return source.groupBy(F.col(spec.key).alias("filter_value")).agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(spec.name).alias("report_type"), "filter_value", "row_count")


def all_key_counts(sources: dict[str, DataFrame], registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_counts(s, sources[s.source]) for s in registry.values()])


def distinct_slices(config: DataFrame, sources: dict[str, DataFrame],
                    registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """One row per slice needed by active recipients, with its recipient count and row count."""
    slices = known_active(config, registry).where(F.col("filter_value").isNotNull()) \
        .groupBy("report_type", "filter_value").agg(F.count(F.lit(1)).alias("recipients"))
    counts = all_key_counts(sources, registry)
    return slices.join(counts, ["report_type", "filter_value"], "left").select(
        "report_type", "filter_value", "recipients", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def report_row_counts(config: DataFrame, sources: dict[str, DataFrame],
                      registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Each active recipient of a known type with its full report row count; a NULL or empty
    filter value selects nothing, so it counts 0."""
    recips = known_active(config, registry).select("recipient_id", "report_type", "filter_value")
    counts = all_key_counts(sources, registry).where(F.col("filter_value") != "")
    return recips.join(counts, ["report_type", "filter_value"], "left").select(
        "recipient_id", "report_type", "filter_value", F.coalesce("row_count", F.lit(0)).alias("row_count"))


# KPI columns shared by both built-in reports, so recipients of either can sit in one table.
def _common_kpis() -> dict[str, dict[str, Column]]:
    return {
    "portfolio_summary": {"total_outstanding": F.sum("total_outstanding_eur"),
                          "total_collected": F.sum("collected_eur"),
                          "avg_rate": F.avg("collection_rate"),
                          "total_cases": F.sum("total_cases").cast("bigint"),
                          "avg_resolution_days": F.lit(None).cast("double")},
    "collection_report": {"total_outstanding": F.lit(None).cast("double"),
                          "total_collected": F.sum("total_collected_eur"),
                          "avg_rate": F.avg("recovery_rate"),
                          "total_cases": F.sum("closed_cases").cast("bigint"),
                          "avg_resolution_days": F.avg("avg_resolution_days")},
    }


def recipient_kpis(config: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Each active recipient of a built-in type with its slice KPIs; empty slices are kept."""
    parts = []
    for name, aggs in _common_kpis().items():
        spec = BUILT_IN[name]
        parts.append(sources[spec.source].groupBy(F.col(spec.key).alias("filter_value"))
                     .agg(F.count(F.lit(1)).alias("row_count"), *[a.alias(k) for k, a in aggs.items()])
                     .withColumn("report_type", F.lit(name)))
    kpis = reduce(DataFrame.unionByName, parts)
    recips = known_active(config, BUILT_IN).select("recipient_id", "report_type", "filter_value")
    j = recips.join(kpis, ["report_type", "filter_value"], "left")
    rows = F.coalesce("row_count", F.lit(0))
    return j.select("recipient_id", "report_type", "filter_value", rows.alias("row_count"),
                    "total_outstanding", "total_collected", "avg_rate", "total_cases",
                    F.when(F.col("report_type") == "portfolio_summary", rows).alias("portfolios"),
                    "avg_resolution_days")


def burst(spec: ReportSpec, config: DataFrame, source: DataFrame) -> DataFrame:
    """Every (active subscriber of ``spec``, slice row) pair: the recipient's detail rows.

    The subscriber side is broadcast when its counted size allows; otherwise hot regions are
    salted so that no task receives a whole hot region (see ``joins.expanding_join``).
    """
    recips = active(config).where(F.col("report_type") == spec.name) \
        .select("recipient_id", "email", "filter_value")
    rows = spec.rows(source)
    return expanding_join(rows, recips, spec.key, "filter_value") \
        .select("recipient_id", "email", "filter_value", *[rows[c] for c in spec.output_columns])


def report_head(config: DataFrame, sources: dict[str, DataFrame], registry: dict[str, ReportSpec] = BUILT_IN,
                k: int = 100) -> DataFrame:
    """The first ``k`` rows of every needed slice in report order, with shading and full row count.

    The limit runs per key before the shuffle, so at most ``k`` rows per key and map task move.
    """
    slices = known_active(config, registry).select("report_type", "filter_value").distinct()
    parts = []
    for spec in registry.values():
        src = sources[spec.source]
        head = top_k(spec.rows(src), k, spec.total_order(), [spec.key])
        has = set(spec.output_columns)
        part = head.select(
            F.lit(spec.name).alias("report_type"), F.col(spec.key).alias("region"),
            F.col("position").cast("int").alias("position"), (F.col("position") % 2 == 0).alias("shaded"),
            (F.col("month_date") if "month_date" in has else F.lit(None).cast("date")).alias("month_date"),
            (F.col("client_name") if "client_name" in has else F.lit(None).cast("string")).alias("client_name"),
            (F.col("portfolio_type") if "portfolio_type" in has else F.lit(None).cast("string")).alias("portfolio_type"),
            (F.col(spec.amount).cast("double") if spec.amount else F.lit(None).cast("double")).alias("amount"))
        parts.append(part)
    heads = reduce(DataFrame.unionByName, parts)
    counts = all_key_counts(sources, registry).withColumnRenamed("filter_value", "region") \
        .withColumnRenamed("row_count", "total_rows")
    needed = slices.withColumnRenamed("filter_value", "region")
    return heads.join(needed, ["report_type", "region"], "left_semi").join(counts, ["report_type", "region"], "inner")


# --- stored filter lists -------------------------------------------------------------------------

FILTER_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("column", T.StringType()),
    T.StructField("operator", T.StringType()),
    T.StructField("value", T.StringType()),
]))


def _elements(filters: Column) -> Column:
    """Raw JSON text of each element of a JSON array (NULL for anything that is not an array)."""
    return F.from_json(filters, T.ArrayType(T.StringType()))


def filters_status(filters: Column) -> Column:
    """'empty' for NULL, '' or an array without elements; 'malformed' for text that isn't exactly one JSON array
    of objects; otherwise 'ok'."""
    # JSON functions ignore what follows a complete value, but not inside an array or object. Text such as "[]]"
    # closes the one but not the other.
    alone = F.when(F.try_parse_json(F.concat(F.lit('{"f":'), filters, F.lit("}"))).isNotNull(),
                   F.try_parse_json(F.concat(F.lit("["), filters, F.lit("]"))))
    one = F.try_variant_get(alone, "$[0]", "variant").isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    kind = F.schema_of_variant(alone)
    no_nulls = F.forall(_elements(filters), lambda e: e.isNotNull())
    return (F.when(filters.isNull() | (filters == ""), F.lit("empty"))
            .when(alone.isNull() | ~one | ~kind.startswith("ARRAY<ARRAY<"), F.lit("malformed"))
            .when(F.json_array_length(filters) == 0, F.lit("empty"))
            .when(kind.startswith("ARRAY<ARRAY<OBJECT<") & no_nulls, F.lit("ok"))
            .otherwise(F.lit("malformed")))


def parse_filters(filters: Column) -> Column:
    """The stored list as ``array<struct<column, operator, value>>`` in array order; an empty list
    for NULL, blank, malformed, non-array or non-object input."""
    ok = filters_status(filters) == "ok"
    return F.when(ok, F.from_json(filters, FILTER_SCHEMA)).otherwise(F.array().cast(FILTER_SCHEMA))


def burst_by_filters(config: DataFrame, sources: dict[str, DataFrame],
                     registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Apply each active recipient's stored filter list to its report's fact table.

    The list (or ``filter_column = filter_value`` when it is empty) is ANDed and compared exactly.
    A list that cannot be applied safely rejects the recipient with the first reason among
    'report_type', 'malformed', 'operator', 'column', 'value'; a rejection never widens data.

    Recipients are grouped by the set of columns their conditions name. For each distinct column set
    (few, and collected to the driver) the conditions become one equi-join of the fact table's
    per-key counts, so a fact row is never compared against conditions one recipient at a time.
    """
    spark = config.sparkSession
    rcpt = active(config).select(
        F.monotonically_increasing_id().alias("_rid"), "recipient_id", "report_type", "filters",
        "filter_column", "filter_value")
    status = filters_status(F.col("filters"))
    fallback = F.array(F.struct(
        F.when(F.col("filter_column").isNull() | (F.col("filter_column") == ""), F.lit("region"))
         .otherwise(F.col("filter_column")).alias("column"),
        F.lit("=").alias("operator"), F.col("filter_value").alias("value")))
    conds = F.when(status == "empty", fallback).when(status == "ok", F.from_json("filters", FILTER_SCHEMA))
    # The generated row key is used by several branches below; a reliable checkpoint (written to the
    # shared checkpoint folder) fixes it once, so every branch sees the same keys.
    rcpt = rcpt.withColumn("_status", status).withColumn("_conds", conds).checkpoint()

    # Column types per report type, as a literal map, for the column and value checks.
    type_rows = []
    for name, spec in registry.items():
        src = sources[spec.source]
        for f in src.schema.fields:
            type_rows.append((name, f.name, f.dataType.simpleString()))
    col_types = spark.createDataFrame(type_rows, "report_type string, column string, dtype string")

    exploded = rcpt.where(F.col("_status") != "malformed").select(
        "_rid", "report_type", F.posexplode_outer("_conds").alias("_i", "_c"))
    exploded = exploded.select("_rid", "report_type", "_i", F.col("_c.column").alias("column"),
                               F.col("_c.operator").alias("operator"), F.col("_c.value").alias("value"))
    typed = exploded.join(F.broadcast(col_types), ["report_type", "column"], "left")
    value = F.col("value")
    cast_ok = (value.isNull()
               | F.when(F.col("dtype") == "string", F.lit(True))
                  .when(F.col("dtype") == "date", value.rlike(r"^\d{4}-\d{2}-\d{2}$")
                        & F.try_to_date(value, "yyyy-MM-dd").isNotNull())
                  .when(F.col("dtype") == "int", value.try_cast("int").isNotNull())
                  .when(F.col("dtype") == "bigint", value.try_cast("bigint").isNotNull())
                  .when(F.col("dtype") == "double", value.try_cast("double").isNotNull())
                  .otherwise(F.lit(False)))
    typed_value = F.coalesce(*[F.when(F.col("dtype") == t, value.try_cast(t).cast("string")) for t in ("int", "bigint", "double")],
                             value)
    per_cond = typed.select(
        "_rid", "_i", "column", "value", "dtype", typed_value.alias("typed_value"),
        F.when(F.col("operator").isNull() | (F.col("operator") != "="), F.lit(2))
         .when(F.col("dtype").isNull(), F.lit(3))
         .when(~cast_ok, F.lit(4)).alias("_reason_rank"))
    reasons = per_cond.groupBy("_rid").agg(
        F.min("_reason_rank").alias("_worst"),
        F.sort_array(F.collect_set("column")).alias("_colset"),
        F.max(F.col("value").isNull().cast("int")).alias("_has_null"))
    named = {2: "operator", 3: "column", 4: "value"}
    reason_text = F.when(F.col("_worst") == 2, F.lit(named[2])).when(F.col("_worst") == 3, F.lit(named[3])) \
        .when(F.col("_worst") == 4, F.lit(named[4]))
    judged = rcpt.join(reasons, "_rid", "left").select(
        "_rid", "recipient_id", "report_type", "_colset", "_has_null",
        F.when(~F.col("report_type").isin(list(registry)), F.lit("report_type"))
         .when(F.col("_status") == "malformed", F.lit("malformed"))
         .otherwise(reason_text).alias("rejected_reason"))

    # Accepted recipients: pivot their conditions into one value per named column.
    accepted = judged.where(F.col("rejected_reason").isNull())
    conds_ok = per_cond.join(accepted.select("_rid"), "_rid", "left_semi")
    colsets = [tuple(r["_colset"]) + (r["report_type"],) for r in
               accepted.where(F.col("_has_null") == 0).select("_colset", "report_type").distinct().collect()]
    matched_parts = []
    for entry in colsets:
        cols, report_type = list(entry[:-1]), entry[-1]
        spec = registry[report_type]
        src = sources[spec.source]
        members = accepted.where((F.col("report_type") == report_type)
                                 & (F.col("_colset") == F.array(*[F.lit(c) for c in cols]))
                                 & (F.col("_has_null") == 0)).select("_rid")
        # Conditions naming the same column twice must agree as values of its type; otherwise nothing matches.
        value_of = [F.when(F.col("column") == c, F.col("typed_value")) for c in cols]
        want = conds_ok.join(members, "_rid", "left_semi").groupBy("_rid").agg(
            *[F.min(v).alias(f"_k{i}") for i, v in enumerate(value_of)], *[F.max(v).alias(f"_h{i}") for i, v in enumerate(value_of)])
        want = want.where(reduce(lambda a, b: a & b, [F.col(f"_k{i}") == F.col(f"_h{i}") for i in range(len(cols))])).select(
            "_rid", *[f"_k{i}" for i in range(len(cols))])
        dtypes = dict((f.name, f.dataType) for f in src.schema.fields)
        counts = src.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]) \
            .agg(F.count(F.lit(1)).alias("matched_rows"))
        cond = [want[f"_k{i}"].cast(dtypes[c]) == counts[f"_k{i}"] if not isinstance(dtypes[c], T.DateType)
                else F.try_to_date(want[f"_k{i}"], "yyyy-MM-dd") == counts[f"_k{i}"]
                for i, c in enumerate(cols)]
        matched_parts.append(want.join(counts, cond, "left").groupBy(want["_rid"])
                             .agg(F.sum("matched_rows").alias("matched_rows")))
    if matched_parts:
        matched = reduce(DataFrame.unionByName, matched_parts)
    else:
        matched = spark.createDataFrame([], "_rid bigint, matched_rows bigint")
    out = judged.join(matched, "_rid", "left")
    return out.select(
        "recipient_id", "report_type", "rejected_reason",
        F.when(F.col("rejected_reason").isNull(), F.coalesce(F.col("matched_rows").cast("bigint"), F.lit(0)))
         .alias("matched_rows"))


__all__ = ["active", "active_recipients", "recipient_listing", "resolve_report_types", "known_active",
           "distinct_slices", "report_row_counts", "recipient_kpis", "burst", "report_head",
           "parse_filters", "filters_status", "burst_by_filters"]


# --- reference SQL (DuckDB, over views named like the tables) ---------------------------------------

_KNOWN_SQL = "report_type IN ('portfolio_summary', 'collection_report')"

_SLICE_COUNTS_SQL = """
SELECT 'portfolio_summary' AS report_type, region AS filter_value, count(*) AS n FROM portfolio_data GROUP BY region
UNION ALL
SELECT 'collection_report', region, count(*) FROM collection_report GROUP BY region
"""

ACTIVE_RECIPIENTS_SQL = """
SELECT *, ROW_NUMBER() OVER (ORDER BY region ASC NULLS FIRST, recipient_name ASC NULLS FIRST,
    recipient_id ASC NULLS FIRST, email ASC NULLS FIRST, company ASC NULLS FIRST, report_type ASC NULLS FIRST,
    filter_column ASC NULLS FIRST, filter_value ASC NULLS FIRST, filters ASC NULLS FIRST, format ASC NULLS FIRST,
    is_active ASC NULLS FIRST, updated_at ASC NULLS FIRST) AS run_position
FROM recipient_config WHERE is_active
"""

RECIPIENT_LISTING_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY region ASC NULLS FIRST, recipient_id ASC NULLS FIRST,
    recipient_name ASC NULLS FIRST, email ASC NULLS FIRST, company ASC NULLS FIRST, report_type ASC NULLS FIRST,
    filter_column ASC NULLS FIRST, filter_value ASC NULLS FIRST, format ASC NULLS FIRST) AS position,
    recipient_id, recipient_name, email, company, region, report_type, filter_column, filter_value, format
FROM recipient_config WHERE is_active
"""

RESOLVE_REPORT_TYPES_SQL = """
SELECT recipient_id, report_type, report_type IN ('portfolio_summary', 'collection_report') AS known,
    CASE report_type WHEN 'portfolio_summary' THEN 'portfolio_data' WHEN 'collection_report' THEN 'collection_report' END
        AS source_table,
    CASE WHEN report_type NOT IN ('portfolio_summary', 'collection_report') THEN
        substring('Unknown report type: ''' || report_type || '''. Available: [''portfolio_summary'', ''collection_report'']', 1, 500)
    END AS error_message
FROM recipient_config WHERE is_active
"""

DISTINCT_SLICES_SQL = f"""
WITH s AS (SELECT report_type, filter_value, count(*) AS recipients FROM recipient_config
           WHERE is_active AND {_KNOWN_SQL} AND filter_value IS NOT NULL GROUP BY ALL),
     c AS ({_SLICE_COUNTS_SQL})
SELECT s.report_type, s.filter_value, CAST(s.recipients AS BIGINT) AS recipients,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM s LEFT JOIN c ON s.report_type = c.report_type AND s.filter_value = c.filter_value
"""

REPORT_ROW_COUNTS_SQL = f"""
WITH c AS ({_SLICE_COUNTS_SQL})
SELECT r.recipient_id, r.report_type, r.filter_value, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM recipient_config r LEFT JOIN c ON r.report_type = c.report_type AND r.filter_value = c.filter_value
     AND r.filter_value <> ''
WHERE r.is_active AND r.{_KNOWN_SQL}
"""

RECIPIENT_KPIS_SQL = f"""
WITH k AS (
  SELECT 'portfolio_summary' AS report_type, region AS filter_value, count(*) AS n,
         sum(total_outstanding_eur) AS total_outstanding, sum(collected_eur) AS total_collected,
         avg(collection_rate) AS avg_rate, CAST(sum(total_cases) AS BIGINT) AS total_cases,
         CAST(NULL AS DOUBLE) AS avg_resolution_days
  FROM portfolio_data GROUP BY region
  UNION ALL
  SELECT 'collection_report', region, count(*), NULL, sum(total_collected_eur), avg(recovery_rate),
         CAST(sum(closed_cases) AS BIGINT), avg(avg_resolution_days)
  FROM collection_report GROUP BY region)
SELECT r.recipient_id, r.report_type, r.filter_value, CAST(coalesce(k.n, 0) AS BIGINT) AS row_count,
       k.total_outstanding, k.total_collected, k.avg_rate, k.total_cases,
       CASE WHEN r.report_type = 'portfolio_summary' THEN CAST(coalesce(k.n, 0) AS BIGINT) END AS portfolios,
       k.avg_resolution_days
FROM recipient_config r LEFT JOIN k ON r.report_type = k.report_type AND r.filter_value = k.filter_value
WHERE r.is_active AND r.{_KNOWN_SQL}
"""

BURST_PORTFOLIO_SQL = """
SELECT r.recipient_id, r.email, r.filter_value, p.*
FROM recipient_config r JOIN ({rows}) p ON p.region = r.filter_value
WHERE r.is_active AND r.report_type = 'portfolio_summary'
""".replace("{rows}", PORTFOLIO_ROWS_SQL)

BURST_COLLECTION_SQL = """
SELECT r.recipient_id, r.email, r.filter_value, c.*
FROM recipient_config r JOIN ({rows}) c ON c.region = r.filter_value
WHERE r.is_active AND r.report_type = 'collection_report'
""".replace("{rows}", COLLECTION_ROWS_SQL)

REPORT_HEAD_SQL = f"""
WITH need AS (SELECT DISTINCT report_type, filter_value FROM recipient_config WHERE is_active AND {_KNOWN_SQL}),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY {PORTFOLIO_ORDER_SQL}) AS pos,
             count(*) OVER (PARTITION BY region) AS n FROM ({PORTFOLIO_ROWS_SQL})),
c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY {COLLECTION_ORDER_SQL}) AS pos,
             count(*) OVER (PARTITION BY region) AS n FROM ({COLLECTION_ROWS_SQL})),
h AS (SELECT 'portfolio_summary' AS report_type, region, pos, month_date, client_name, portfolio_type,
             total_outstanding_eur AS amount, n FROM p WHERE pos <= 100
      UNION ALL
      SELECT 'collection_report', region, pos, month_date, NULL, NULL, total_collected_eur, n FROM c WHERE pos <= 100)
SELECT h.report_type, h.region, CAST(h.pos AS INTEGER) AS position, h.pos % 2 = 0 AS shaded, h.month_date,
       h.client_name, h.portfolio_type, h.amount, CAST(h.n AS BIGINT) AS total_rows
FROM h JOIN need ON h.report_type = need.report_type AND h.region = need.filter_value
"""
