"""Stored filter lists applied to the fact tables, against a direct Python evaluation."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from reportburst.operators import burst
from reportburst.plans import jobs
from tests.conftest import data_dir

KNOWN = {"portfolio_summary": "portfolio_data", "collection_report": "collection_report"}


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def _castable(value: str, dtype: str) -> bool:
    try:
        if dtype == "string":
            return True
        if dtype in ("int", "bigint"):
            int(value.strip())
            return True
        if dtype == "double":
            float(value)
            return True
        if dtype == "date":
            date.fromisoformat(value)
            return len(value) == 10
    except ValueError:
        return False
    return False


def _convert(value: str, dtype: str):
    if dtype in ("int", "bigint"):
        return int(value.strip())
    if dtype == "double":
        return float(value)
    if dtype == "date":
        return date.fromisoformat(value)
    return value


def evaluate(rec, facts, dtypes):
    if rec.report_type not in KNOWN:
        return "report_type", None
    f = rec.filters
    if f is None or f.strip() == "":
        conds = None
    else:
        try:
            parsed = json.loads(f)
        except ValueError:
            return "malformed", None
        if not isinstance(parsed, list):
            return "malformed", None
        if not all(isinstance(e, dict) for e in parsed):
            return "malformed", None
        conds = [(_text(e.get("column")), _text(e.get("operator")), _text(e.get("value"))) for e in parsed] or None
    if conds is None:
        conds = [(rec.filter_column or "region", "=", rec.filter_value)]
    types = dtypes[KNOWN[rec.report_type]]
    if any(op != "=" for _, op, _ in conds):
        return "operator", None
    if any(c not in types for c, _, _ in conds):
        return "column", None
    if any(v is not None and not _castable(v, types[c]) for c, _, v in conds):
        return "value", None
    if any(v is None for _, _, v in conds):
        return None, 0
    want = [(c, _convert(v, types[c])) for c, _, v in conds]
    rows = facts[KNOWN[rec.report_type]]
    return None, sum(1 for r in rows if all(r[c] == v for c, v in want))


def test_burst_by_filters_matches_python(spark):
    root = data_dir("odd")
    cfg = spark.read.parquet(f"{root}/recipient_config.parquet").where("is_active").collect()
    facts, dtypes = {}, {}
    for t in ("portfolio_data", "collection_report"):
        df = spark.read.parquet(f"{root}/{t}.parquet")
        facts[t] = [r.asDict() for r in df.collect()]
        dtypes[t] = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = Counter((r.recipient_id, r.report_type) + evaluate(r, facts, dtypes) for r in cfg)
    got = Counter((r.recipient_id, r.report_type, r.rejected_reason, r.matched_rows)
                  for r in jobs.burst_by_filters(spark, root).collect())
    assert got == expected


def test_strict_json_and_repeated_columns(spark):
    region = '{"column": "region", "operator": "=", "value": "%s"}'
    cases = "{" + '"column": "total_cases", "operator": "=", "value": "%s"}'
    lists = {
        "same twice": (f"[{region % 'A'}, {region % 'A'}]", "ok", None, 2), "different": (f"[{region % 'A'}, {region % 'B'}]", "ok", None, 0),
        "written differently": (f"[{cases % '5'}, {cases % '05'}]", "ok", None, 1), "blank": ("   ", "malformed", "malformed", 0),
        "text after": (f"[{region % 'A'}] more", "malformed", "malformed", 0),
        "bracket after": (f"[{region % 'A'}]]", "malformed", "malformed", 0), "brace after": (f"[{region % 'A'}]}}", "malformed", "malformed", 0), "second array": (f"[{region % 'A'}], []", "malformed", "malformed", 0),
        "strings": ('["{}"]', "malformed", "malformed", 0), "lone": (region % "A", "malformed", "malformed", 0),
        "null element": (f"[{region % 'A'}, null]", "malformed", "malformed", 0)}
    rows = [(i, "portfolio_summary", text, None, None, True) for i, (text, *_) in enumerate(lists.values())]
    config = spark.createDataFrame(rows, "recipient_id long, report_type string, filters string, filter_column string, "
                                         "filter_value string, is_active boolean")
    status = [r[0] for r in config.orderBy("recipient_id").select(burst.filters_status(F.col("filters"))).collect()]
    assert status == [s for _, s, _, _ in lists.values()]
    facts = spark.read.parquet(data_dir("odd") + "/portfolio_data.parquet").limit(2)
    facts = facts.withColumn("region", F.lit("A")).withColumn("total_cases", F.row_number().over(Window.orderBy("month_date")) + 4)
    facts = facts.withColumn("total_cases", F.col("total_cases").cast("int"))
    got = {r.recipient_id: r for r in burst.burst_by_filters(config, {"portfolio_data": facts, "collection_report": spark.read.parquet(
        data_dir("odd") + "/collection_report.parquet")}).collect()}
    assert [(got[i].rejected_reason, got[i].matched_rows or 0) for i in range(len(lists))] == [(r, n) for _, _, r, n in lists.values()]
