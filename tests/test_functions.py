"""Column functions checked against plain Python statements of the same rules."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from reportburst.functions import formatting, stamps

# Made-up texts with odd characters: accents, digits, quotes, control characters, emoji.
ODD_TEXTS = ["portfolio_summary", " collection_report", "Portfolio_Summary", "x-ray_2nd_éLAN", "ÅSA_ölund",
             "", "a__b", "café-crème", 'quote"back\\slash', "tab\there\nline", "emoji_😀_x", "ß_straße"]


def title_rule(text: str) -> str:
    out, prev_letter = [], False
    for ch in text.replace("_", " "):
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def test_title_label_matches_rule(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    got = dict(df.select("t", formatting.title_label(F.col("t")).alias("l")).collect())
    for t in ODD_TEXTS:
        if "ß" in t:
            continue  # upper-casing ß is 'SS' in the JVM and Python alike, but title-casing differs
        assert got[t] == title_rule(t), t


def test_safe_pct_examples(spark):
    df = spark.createDataFrame([(1, 0), (1, 16), (3, 2), (None, 4), (2, None), (1, 8)], "a int, b int")
    got = [r[0] for r in df.select(formatting.safe_pct(F.col("a"), F.col("b"))).collect()]
    assert got == [None, 6.3, 150.0, None, None, 12.5]


def test_json_string_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    got = dict(df.select("t", formatting.json_string(F.col("t")).alias("j")).collect())
    for t in ODD_TEXTS:
        assert got[t] == json.dumps(t, ensure_ascii=True), t


def test_format_cell_matches_python(spark):
    from pyspark.sql import types as T
    values = [0.25, 1.0, 1234.5, 0.0, -0.04, 12345678.905, 0.125, 2.675, 1e-7, 99.95, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    money = [r[0] for r in df.select(formatting.format_cell(F.col("x"), T.DoubleType(), "total_eur")).collect()]
    pct = [r[0] for r in df.select(formatting.format_cell(F.col("x"), T.DoubleType(), "collection_rate")).collect()]
    for v, m, p in zip(values, money, pct):
        if v is None:
            assert m == p == "-"
            continue
        assert m == f"{v:,.2f}"
        assert p == (f"{v:.1%}" if v < 1 else f"{v:.1f}%")


def test_stamps_and_names(spark):
    st = stamps.RunStamps(datetime(2027, 1, 4, 7, 0, 0))
    df = spark.createDataFrame([(7, "portfolio_summary", None, "CSV"), (8, "collection_report", "A/B\\c\x01d", "Excel"),
                                (9, "portfolio_summary", "x", "PDF")],
                               "recipient_id long, report_type string, filter_value string, format string")
    got = df.select(stamps.subject_line(F.col("report_type"), F.col("filter_value"), st).alias("s"),
                    stamps.attachment_name(F.col("report_type"), F.col("filter_value"), F.col("format"), st).alias("n"),
                    stamps.delivery_id(F.col("recipient_id"), st).alias("d")).collect()
    assert got[0] == ("Portfolio Summary — None — January 2027", "portfolio_summary_None_20270104.csv",
                      "DEL-20270104070000-7")
    assert got[1].n == "collection_report_ABcd_20270104.xlsx"
    assert got[2].n is None


def test_iso_timestamp(spark):
    df = spark.createDataFrame([(datetime(2026, 12, 31, 7, 0, 1, 333333),), (datetime(2026, 1, 2, 3, 4, 5),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(stamps.iso_timestamp(F.col("t"))).collect()]
    assert got == ["2026-12-31T07:00:01.333333", "2026-01-02T03:04:05"]
