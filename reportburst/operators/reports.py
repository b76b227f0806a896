"""Report types declared as data.

A :class:`ReportSpec` names its source table, the column a recipient's filter value selects, the
detail columns, any derived columns, the report order and the KPIs. Every piece is a Spark
``Column``, so Catalyst sees whole report plans: filters reach the scan, KPIs fuse into one
aggregate per report type, and a new report type needs no new code path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportburst.functions.formatting import safe_pct
from reportburst.operators.ranking import positions
from reportburst.sources import schemas


@dataclass(frozen=True)
class Kpi:
    key: str
    agg: Callable[[], Column]   # builds the aggregate expression over the slice rows
    integral: bool = False
    empty: str = "-"     # display value for a slice with no rows


@dataclass(frozen=True)
class ReportSpec:
    name: str                                   # the report_type value that selects this report
    source: str                                 # table name in the namespace
    key: str                                    # fact column compared with filter_value
    columns: tuple[str, ...]                    # detail columns, in document order
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()
    order: tuple[tuple[str, str], ...] = ()     # (column, 'asc' | 'desc'); made total by the rest
    kpis: tuple[Kpi, ...] = ()
    amount: str | None = None                   # headline money column for report previews

    @property
    def output_columns(self) -> list[str]:
        return list(self.columns) + [n for n, _ in self.derived]

    def rows(self, source: DataFrame) -> DataFrame:
        """Detail rows of every slice: the declared columns plus derived columns."""
        return source.select(*self.columns, *[expr().alias(n) for n, expr in self.derived])

    def total_order(self) -> list[Column]:
        """Report order, then every remaining output column ascending; ascending keys put NULLs
        first and descending keys put them last."""
        named = [c for c, _ in self.order]
        keys = [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_first() for c, d in self.order]
        return keys + [F.col(c).asc_nulls_first() for c in self.output_columns if c not in named]

    def kpi_aggregates(self) -> list[Column]:
        return [k.agg().alias(k.key) for k in self.kpis]


PORTFOLIO = ReportSpec(
    name="portfolio_summary",
    source="portfolio_data",
    key="region",
    columns=tuple(schemas.columns("portfolio_data")),
    derived=(("recovery_pct", lambda: safe_pct(F.col("collected_eur"), F.col("total_outstanding_eur"))),),
    order=(("total_outstanding_eur", "desc"), ("client_name", "asc"), ("portfolio_type", "asc"),
           ("month_date", "asc")),
    kpis=(
        Kpi("total_outstanding", lambda: F.sum("total_outstanding_eur")),
        Kpi("total_collected", lambda: F.sum("collected_eur")),
        Kpi("avg_collection_rate", lambda: F.avg("collection_rate")),
        Kpi("total_cases", lambda: F.sum("total_cases").cast("bigint"), integral=True),
        Kpi("portfolios", lambda: F.count(F.lit(1)), integral=True, empty="0"),
    ),
    amount="total_outstanding_eur",
)

COLLECTION = ReportSpec(
    name="collection_report",
    source="collection_report",
    key="region",
    columns=tuple(schemas.columns("collection_report")),
    derived=(("closure_pct", lambda: safe_pct(F.col("closed_cases"), F.col("new_cases"))),),
    order=(("month_date", "desc"),),
    kpis=(
        Kpi("total_collected", lambda: F.sum("total_collected_eur")),
        Kpi("avg_recovery_rate", lambda: F.avg("recovery_rate")),
        Kpi("cases_closed", lambda: F.sum("closed_cases").cast("bigint"), integral=True),
        Kpi("avg_resolution_days", lambda: F.avg("avg_resolution_days")),
    ),
    amount="total_collected_eur",
)

# The built-in registry: report_type value to its declaration. Matching is exact.
BUILT_IN = {PORTFOLIO.name: PORTFOLIO, COLLECTION.name: COLLECTION}


def unknown_type_message(report_type: Column, registry: dict[str, ReportSpec]) -> Column:
    """"Unknown report type: '<type>'. Available: [...]" cut to 500 characters."""
    available = "[" + ", ".join(f"'{k}'" for k in registry) + "]"
    return F.substring(F.concat(F.lit("Unknown report type: '"), report_type,
                                F.lit(f"'. Available: {available}")), 1, 500)


def ranked_rows(spec: ReportSpec, source: DataFrame, name: str = "report_rank") -> DataFrame:
    """Every detail row of every slice with its 1-based position in report order within its key."""
    return positions(spec.rows(source), spec.total_order(), partition_by=[spec.key], name=name)


def kpis_by_key(spec: ReportSpec, source: DataFrame) -> DataFrame:
    """One row per distinct key value with the report's KPIs, in one fused aggregate."""
    return source.groupBy(spec.key).agg(*spec.kpi_aggregates())


def _aging_bucket(days: Column) -> Column:
    return (F.when(days.isNull(), F.lit(None).cast("string")).when(days <= 30, F.lit("0-30"))
            .when(days <= 60, F.lit("31-60")).when(days <= 90, F.lit("61-90")).otherwise(F.lit("90+")))


# A report type added purely as data: how long each region's portfolios take to collect.
AGING = ReportSpec(
    name="aging_report",
    source="portfolio_data",
    key="region",
    columns=("region", "client_name", "portfolio_type", "avg_days_to_collect", "total_outstanding_eur",
             "collected_eur", "month_date"),
    derived=(("aging_bucket", lambda: _aging_bucket(F.col("avg_days_to_collect"))),),
    order=(("avg_days_to_collect", "desc"), ("total_outstanding_eur", "desc")),
    kpis=(
        Kpi("avg_days_to_collect", lambda: F.avg("avg_days_to_collect")),
        Kpi("max_days_to_collect", lambda: F.max("avg_days_to_collect").cast("bigint"), integral=True),
        Kpi("over_90_days_rate", lambda: F.avg(F.when(F.col("avg_days_to_collect") > 90, 1.0).otherwise(0.0))),
        Kpi("total_outstanding", lambda: F.sum("total_outstanding_eur")),
    ),
    amount="total_outstanding_eur",
)


# --- reference SQL (DuckDB, over views named like the tables) ---------------------------------------

def _pct_sql(num: str, den: str) -> str:
    """SQL for the safe percentage: half-up rounding of the double's shortest decimal text."""
    return (f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST(ROUND(CAST(CAST(CAST({num} AS DOUBLE) / "
            f"CAST({den} AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END")


PORTFOLIO_ROWS_SQL = (
    "SELECT region, client_name, portfolio_type, total_cases, total_outstanding_eur, collected_eur, "
    "collection_rate, avg_days_to_collect, month_date, "
    f"{_pct_sql('collected_eur', 'total_outstanding_eur')} AS recovery_pct FROM portfolio_data")

COLLECTION_ROWS_SQL = (
    "SELECT region, month_date, new_cases, closed_cases, total_collected_eur, recovery_rate, "
    f"avg_resolution_days, top_performer, {_pct_sql('closed_cases', 'new_cases')} AS closure_pct "
    "FROM collection_report")

PORTFOLIO_ORDER_SQL = (
    "total_outstanding_eur DESC NULLS LAST, client_name ASC NULLS FIRST, portfolio_type ASC NULLS FIRST, "
    "month_date ASC NULLS FIRST, region ASC NULLS FIRST, total_cases ASC NULLS FIRST, collected_eur ASC NULLS FIRST, "
    "collection_rate ASC NULLS FIRST, avg_days_to_collect ASC NULLS FIRST, recovery_pct ASC NULLS FIRST")

COLLECTION_ORDER_SQL = (
    "month_date DESC NULLS LAST, region ASC NULLS FIRST, new_cases ASC NULLS FIRST, closed_cases ASC NULLS FIRST, "
    "total_collected_eur ASC NULLS FIRST, recovery_rate ASC NULLS FIRST, avg_resolution_days ASC NULLS FIRST, "
    "top_performer ASC NULLS FIRST, closure_pct ASC NULLS FIRST")

PORTFOLIO_SUMMARY_SQL = (
    f"SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY {PORTFOLIO_ORDER_SQL}) AS report_rank "
    f"FROM ({PORTFOLIO_ROWS_SQL})")

COLLECTION_REPORT_ROWS_SQL = (
    f"SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY {COLLECTION_ORDER_SQL}) AS report_rank "
    f"FROM ({COLLECTION_ROWS_SQL})")

PORTFOLIO_KPIS_SQL = """
SELECT region, sum(total_outstanding_eur) AS total_outstanding, sum(collected_eur) AS total_collected,
       avg(collection_rate) AS avg_collection_rate, CAST(sum(total_cases) AS BIGINT) AS total_cases,
       CAST(count(*) AS BIGINT) AS portfolios
FROM portfolio_data GROUP BY region
"""

COLLECTION_KPIS_SQL = """
SELECT region, sum(total_collected_eur) AS total_collected, avg(recovery_rate) AS avg_recovery_rate,
       CAST(sum(closed_cases) AS BIGINT) AS cases_closed, avg(avg_resolution_days) AS avg_resolution_days
FROM collection_report GROUP BY region
"""

SAFE_PCT_SQL = (f"SELECT region, month_date, new_cases, closed_cases, {_pct_sql('closed_cases', 'new_cases')} "
                "AS closure_pct FROM collection_report")
