"""Rendering report documents on the executors.

Documents are built per slice, never per recipient, and joined to recipients afterwards:

* HTML body: KPI cards from one fused aggregate per report type, and the first 100 rows in report
  order from a per-key top-k (limited before the shuffle). Recipient-specific header and footer
  are added by a join. Everything is native column expressions inside whole-stage codegen.
* CSV: every slice row becomes one line natively; lines are joined in pieces of a fixed number of rows, so no task
  sorts or holds a whole hot slice.
* XLSX: every row becomes ``<row>`` XML natively, joined like CSV and deflated piece by piece. The file around the pieces
  is made from their lengths and checksums alone.

Row positions come from ``ranking.positions``, which spreads a hot slice over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportburst.functions.formatting import format_cell, format_kpi, html_escape, plain_double, title_label, title_text
from reportburst.functions.stamps import RunStamps
from reportburst.operators import xlsx
from reportburst.operators.joins import semi_join_checked
from reportburst.operators.ranking import positions, top_k
from reportburst.operators.reports import ReportSpec
from reportburst.session import fresh_dir, shuffle_partitions

CHUNK_ROWS = 4096
HEAD_ROWS = 100


@dataclass(frozen=True)
class Theme:
    """Name and colours of the HTML body; meant to be changed per deployment."""

    sender: str = "Portfolio Reports"
    ink: str = "#1d2b2a"
    tint: str = "#0f766e"
    soft: str = "#eef6f4"


# --- KPIs ------------------------------------------------------------------------------------------

def kpi_entries(spec: ReportSpec, kpis: DataFrame) -> DataFrame:
    """Unpivot one KPI row per key into ``(report_type, region, position, label, value)``."""
    types = {f.name: f.dataType for f in kpis.schema.fields}
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(title_text(k.key)).alias("label"),
                                 format_kpi(F.col(k.key), types[k.key], k.key).alias("value"))
                        for i, k in enumerate(spec.kpis)])
    return kpis.select(F.lit(spec.name).alias("report_type"), F.col(spec.key).alias("region"),
                       F.inline(entries))


def _card(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"<tr><th scope=row>{label}</th><td>"), html_escape(value), F.lit("</td></tr>"))


def kpi_cards(spec: ReportSpec, kpis: DataFrame) -> Column:
    types = {f.name: f.dataType for f in kpis.schema.fields}
    return F.concat(*[_card(title_text(k.key), format_kpi(F.col(k.key), types[k.key], k.key)) for k in spec.kpis])


def empty_kpi_cards(spec: ReportSpec) -> str:
    return "".join(f"<tr><th scope=row>{title_text(k.key)}</th><td>{k.empty}</td></tr>"
                   for k in spec.kpis)


# --- HTML --------------------------------------------------------------------------------------------

def _row_html(spec: ReportSpec, rows: DataFrame) -> Column:
    types = {f.name: f.dataType for f in rows.schema.fields}
    def cell(c: str) -> Column:
        text = format_cell(F.col(c), types[c], c)
        return html_escape(text) if isinstance(types[c], T.StringType) else text
    cells = [F.concat(F.lit("<td>"), cell(c), F.lit("</td>")) for c in spec.output_columns]
    shade = F.when(F.col("position") % 2 == 0, F.lit('<tr class="even">')).otherwise(F.lit("<tr>"))
    return F.concat(shade, *cells, F.lit("</tr>"))


def slice_sections(spec: ReportSpec, source: DataFrame, k: int = HEAD_ROWS) -> DataFrame:
    """Per key of the report's source: ``row_count``, KPI cards and the first ``k`` table rows."""
    kpis = source.groupBy(spec.key).agg(F.count(F.lit(1)).alias("row_count"), *spec.kpi_aggregates())
    cards = kpis.select(F.col(spec.key).alias("_rb_key"), "row_count", kpi_cards(spec, kpis).alias("kpi_html"))
    head = top_k(spec.rows(source), k, spec.total_order(), [spec.key])
    lines = head.select(F.col(spec.key).alias("_rb_key"), "position", _row_html(spec, head).alias("line"))
    body = lines.groupBy("_rb_key").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "line"))), lambda x: x["line"]), "").alias("rows_html"))
    return cards.join(body, "_rb_key", "left")


# Plain enough for mail programs: two tables in one column, key figures first.
STYLE = """
body {{ font: 15px/1.5 Georgia, serif; color: {ink}; margin: 2em auto; max-width: 60em }}
h1 {{ font-size: 1.6em; border-left: .3em solid {tint}; padding-left: .5em }}
table {{ border-spacing: 0; margin: 1.5em 0 }}
th, td {{ padding: .3em .9em; text-align: left; vertical-align: top }}
.figures td {{ font-weight: bold; color: {tint} }}
.rows thead th {{ border-bottom: 2px solid {tint} }}
.even {{ background: {soft} }}
footer {{ border-top: 1px solid {tint}; font-size: .85em }}
"""


def body_html(spec: ReportSpec, k: int = HEAD_ROWS) -> Column:
    """Slice part of the HTML document (KPI cards and the first ``k`` rows), over slice sections."""
    header_cells = "".join(f"<th>{title_text(c)}</th>" for c in spec.output_columns)
    return F.concat(F.lit('<table class="figures">'), F.coalesce(F.col("kpi_html"), F.lit(empty_kpi_cards(spec))),
                    F.lit(f"</table><table class=rows><thead><tr>{header_cells}</tr></thead><tbody>"),
                    F.coalesce(F.col("rows_html"), F.lit("")), F.lit("</tbody></table>"))


def empty_body(spec: ReportSpec) -> str:
    """Slice part of the HTML document for a slice with no rows."""
    header_cells = "".join(f"<th>{title_text(c)}</th>" for c in spec.output_columns)
    return (f'<table class="figures">{empty_kpi_cards(spec)}</table><table class=rows><thead><tr>{header_cells}</tr></thead>'
            "<tbody></tbody></table>")


def envelope(rows: Column, stamps: RunStamps, theme: Theme = Theme(), k: int = HEAD_ROWS) -> tuple[Column, Column]:
    """Recipient parts of the HTML document: ``(head, tail)`` around the slice body.

    Needs the recipient columns and ``rows``, the slice's full row count, for the truncation note.
    """
    def esc(name: str) -> Column:
        return html_escape(F.coalesce(F.col(name).cast("string"), F.lit("-")))

    n = F.coalesce(rows, F.lit(0))
    attached = F.when(F.col("format").isin("CSV", "Excel"), F.lit(" The attached file has them all.")).otherwise(F.lit(""))
    note = F.when(n > k, F.concat(F.lit(f"<p>These are the first {k} of "), F.format_number(n, 0), F.lit(" rows."), attached,
                                  F.lit("</p>"))).otherwise(F.lit(""))
    head = F.concat(
        F.lit(f'<!DOCTYPE html><html><head><meta charset="utf-8"><style>{STYLE.format(**theme.__dict__)}</style></head><body><h1>'),
        html_escape(title_label(F.col("report_type"))), F.lit(": "), esc("filter_value"),
        F.lit(f"</h1><p>{stamps.long_date}, for "), esc("recipient_name"), F.lit(", "), esc("company"), F.lit("</p>"))
    tail = F.concat(
        note, F.lit(f"<footer><p>{theme.sender} sends you this report for subscription "), esc("recipient_id"),
        F.lit(", which selects "), esc("filter_column"), F.lit(" "), esc("filter_value"),
        F.lit(". Whoever maintains the subscriptions can change or end it.</p></footer></body></html>"))
    return head, tail


def html_documents(spec: ReportSpec, recipients: DataFrame, sections: DataFrame, stamps: RunStamps,
                   theme: Theme = Theme(), k: int = HEAD_ROWS) -> DataFrame:
    """Join slice sections to recipients and wrap them into one HTML document per recipient.

    ``recipients`` keeps all its columns and gains ``html`` and ``row_count``.
    """
    j = recipients.join(sections, recipients["filter_value"] == sections["_rb_key"], "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    head, tail = envelope(n, stamps, theme, k)
    html = F.concat(head, F.when(F.col("_rb_key").isNull(), F.lit(empty_body(spec))).otherwise(body_html(spec, k)), tail)
    keep = [recipients[c] for c in recipients.columns]
    return j.select(*keep, html.alias("html"), n.alias("row_count"))


# --- CSV -----------------------------------------------------------------------------------------------

def csv_field(x: Column, dtype: T.DataType) -> Column:
    """One CSV field: minimal quoting with doubled quotes, NULL empty, plain numbers, ISO dates."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = plain_double(x)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(x, "yyyy-MM-dd")
    elif isinstance(dtype, T.StringType):
        text = F.when(x.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))) \
            .otherwise(x)
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_header(spec: ReportSpec) -> str:
    return ",".join(spec.output_columns) + "\r\n"


def csv_lines(spec: ReportSpec, rows: DataFrame) -> Column:
    types = {f.name: f.dataType for f in rows.schema.fields}
    return F.concat(F.concat_ws(",", *[csv_field(F.col(c), types[c]) for c in spec.output_columns]), F.lit("\r\n"))


def slice_rows(spec: ReportSpec, source: DataFrame, wanted: DataFrame) -> DataFrame:
    """All detail rows of the slices whose key values appear in ``wanted.filter_value``, with their
    1-based ``position`` in report order."""
    rows, n_keys = semi_join_checked(spec.rows(source), spec.key, wanted, "filter_value")
    return positions(rows, spec.total_order(), partition_by=[spec.key], name="position",
                     max_groups=n_keys)


def csv_documents(spec: ReportSpec, source: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(_rb_key, csv, data_rows)`` for every key in ``wanted.filter_value`` (header-only if empty)."""
    return attachment_documents(spec, source, wanted, wanted.limit(0)).select("_rb_key", "csv", "data_rows")


# --- XLSX ----------------------------------------------------------------------------------------------

def _xml_text(x: Column) -> Column:
    clean = F.regexp_replace(x, "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]", "")
    return F.replace(F.replace(F.replace(clean, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def _xlsx_cell(x: Column, dtype: T.DataType, letter: str, row: Column) -> Column:
    ref = F.concat(F.lit(f'<c r="{letter}'), row.cast("string"))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)):
        cell = F.concat(ref, F.lit('"><v>'), x.cast("string"), F.lit("</v></c>"))
    elif isinstance(dtype, T.DateType):
        serial = F.datediff(x, F.lit("1899-12-30").cast("date"))
        cell = F.concat(ref, F.lit('" s="2"><v>'), serial.cast("string"), F.lit("</v></c>"))
    else:
        cell = F.concat(ref, F.lit('" t="inlineStr"><is><t xml:space="preserve">'), _xml_text(x.cast("string")),
                        F.lit("</t></is></c>"))
    return F.when(x.isNotNull(), cell).otherwise(F.lit(""))


def _width_text(x: Column, dtype: T.DataType) -> Column:
    """Text whose length sizes a column; 0 and NULL count as empty."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)):
        return F.when(x != 0, x.cast("string")).otherwise(F.lit(""))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.date_format(x, "yyyy-MM-dd"), F.lit(""))
    return F.coalesce(x.cast("string"), F.lit(""))


_READ_BACK = T.StructType([T.StructField("sheet_name", T.StringType()),
                           T.StructField("headers", T.ArrayType(T.StringType())),
                           T.StructField("data_rows", T.LongType())])


@F.pandas_udf(_READ_BACK)
def read_back_workbook(data: pd.Series) -> pd.DataFrame:
    """Sheet name, header texts and data row count parsed back out of workbook bytes."""
    out = [xlsx.read_back(b) if b is not None else (None, None, None) for b in data]
    return pd.DataFrame(out, columns=["sheet_name", "headers", "data_rows"])


def xlsx_documents(spec: ReportSpec, source: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(_rb_key, xlsx, data_rows)`` for every key in ``wanted.filter_value``: one-sheet workbooks."""
    return attachment_documents(spec, source, wanted.limit(0), wanted).select("_rb_key", "xlsx", "data_rows")


def _frame(spec: ReportSpec, pieces: list[dict]) -> tuple[bytes, bytes]:
    """The workbook file around the sheet pieces of a slice, sized by the widest text of each column."""
    labels = [title_text(c) for c in spec.output_columns]
    widest = [max(ws) for ws in zip([len(h) for h in labels], *(p["widths"] for p in pieces))]
    return xlsx.workbook_frame(title_text(spec.name), labels, [min(w + 4, 30) for w in widest],
                               [(p["crc"], p["xml_bytes"], p["packed"]) for p in pieces])


def empty_workbook(spec: ReportSpec) -> bytes:
    """The header-only workbook of a report, for subscribers whose slice is empty."""
    return b"".join(_frame(spec, []))


# --- attachments in pieces -------------------------------------------------------------------------

PIECES = ("_rb_key string, piece bigint, rows bigint, csv string, chars bigint, sheet binary, crc bigint, xml_bytes bigint, "
          "packed bigint, widths array<int>")
BATCH_BYTES = 8 << 20


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one row of each piece's lines, which come one after the other."""
    schema = pa.schema([("_rb_key", pa.string()), ("piece", pa.int64()), ("rows", pa.int64()), ("csv", pa.string()),
                        ("chars", pa.int64()), ("sheet", pa.binary()), ("crc", pa.int64()), ("xml_bytes", pa.int64()),
                        ("packed", pa.int64()), ("widths", pa.list_(pa.int32()))])

    def runs() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for b in batches:
            if b.num_rows:
                keys, pieces = b.column("_rb_key"), b.column("piece")
                new = pc.or_(pc.not_equal(keys[1:], keys[:-1]), pc.not_equal(pieces[1:], pieces[:-1]))
                starts = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist(), b.num_rows]
                for start, end in pairwise(starts):
                    yield (keys[start].as_py(), pieces[start].as_py()), b.slice(start, end - start)

    done, size = [], 0
    for (key, piece), same in groupby(runs(), itemgetter(0)):
        lines = pa.Table.from_batches([b for _, b in same])
        row = {"_rb_key": key, "piece": piece, "rows": lines.num_rows}
        if lines["csv_line"][0].is_valid:
            row["csv"] = "".join(lines["csv_line"].to_pylist())
            row["chars"] = len(row["csv"])
        if lines["xml_line"][0].is_valid:
            row["sheet"], row["crc"], row["xml_bytes"] = xlsx.deflated("".join(lines["xml_line"].to_pylist()))
            row["packed"] = len(row["sheet"])
            row["widths"] = [pc.max(lines[c]).as_py() for c in lines.column_names if c.startswith("_w")]
        done.append(row)
        size += row.get("chars", 0) + row.get("packed", 0)
        if size > BATCH_BYTES or len(done) >= 1000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done, size = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _needs(csv_wanted: DataFrame, xlsx_wanted: DataFrame) -> DataFrame:
    """Each slice key with the formats it is needed in."""
    return csv_wanted.select("filter_value", F.lit(True).alias("csv"), F.lit(False).alias("xlsx")).unionByName(
        xlsx_wanted.select("filter_value", F.lit(False).alias("csv"), F.lit(True).alias("xlsx"))) \
        .where(F.col("filter_value").isNotNull()).groupBy(F.col("filter_value").alias("_rb_key")) \
        .agg(F.max("csv").alias("_need_csv"), F.max("xlsx").alias("_need_xlsx"))


def attachment_pieces(spec: ReportSpec, source: DataFrame, csv_wanted: DataFrame, xlsx_wanted: DataFrame) -> DataFrame:
    """CSV text and deflated sheet rows of the needed slices, in pieces of ``CHUNK_ROWS`` report rows.

    One ranking serves both formats. Only fact rows are shuffled; their lines are built where a piece is joined, and no
    task holds more of a slice than a piece.
    """
    needs = _needs(csv_wanted, xlsx_wanted)
    ranked = slice_rows(spec, source, needs.select(F.col("_rb_key").alias("filter_value")))
    types = {f.name: f.dataType for f in ranked.schema.fields}
    cols = spec.output_columns
    row_no = F.col("position") + 1
    row_xml = F.concat(F.lit('<row r="'), row_no.cast("string"), F.lit('">'),
                       *[_xlsx_cell(F.col(c), types[c], xlsx.column_letter(i), row_no) for i, c in enumerate(cols)],
                       F.lit("</row>"))
    piece = F.floor((F.col("position") - 1) / CHUNK_ROWS).cast("bigint")
    # A given number of partitions isn't merged by their size, which says little here: lines are many times longer than rows.
    placed = ranked.join(needs, ranked[spec.key] == needs["_rb_key"]).withColumn("piece", piece) \
        .repartition(shuffle_partitions(source.sparkSession), "_rb_key", "piece").sortWithinPartitions("_rb_key", "position")
    lines = placed.select(
        "_rb_key", "piece", F.when(F.col("_need_csv"), csv_lines(spec, ranked)).alias("csv_line"),
        F.when(F.col("_need_xlsx"), row_xml).alias("xml_line"),
        *[F.length(_width_text(F.col(c), types[c])).alias(f"_w{i}") for i, c in enumerate(cols)])
    return lines.mapInArrow(_join_lines, PIECES)


def write_pieces(pieces: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write attachment pieces in small row groups, as writers hold a row group, and readers take one, as a whole."""
    # By default, Parquet's writer holds 100 rows before it looks at their size.
    pieces.write.mode(mode).options(**{
        "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 16,
        "parquet.block.size": 2 * BATCH_BYTES}).parquet(path)


def attachment_sizes(spec: ReportSpec, pieces: DataFrame, csv_wanted: DataFrame, xlsx_wanted: DataFrame) -> DataFrame:
    """Per needed slice the length of its attachments, and the workbook file around its sheet pieces.

    Returns ``(_rb_key, csv_chars, xlsx_bytes, xlsx_head, xlsx_tail, data_rows)`` from what ``pieces`` says of each piece,
    without their contents. A needed but empty slice gets the header-only document.
    """
    sheets = F.when(F.col("packed").isNotNull(), F.struct("piece", "crc", "xml_bytes", "packed", "widths"))
    found = pieces.groupBy("_rb_key").agg(F.sum("rows").alias("data_rows"), F.sum("chars").alias("chars"),
                                          F.sort_array(F.collect_list(sheets)).alias("sheets"))
    header = len(csv_header(spec))

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for r in b.to_pylist():
                head, tail = _frame(spec, r["sheets"] or []) if r["_need_xlsx"] else (None, None)
                rows.append({
                    "_rb_key": r["_rb_key"], "csv_chars": header + (r["chars"] or 0) if r["_need_csv"] else None,
                    "xlsx_bytes": len(head) + sum(p["packed"] for p in r["sheets"] or []) + len(tail) if head else None,
                    "xlsx_head": head, "xlsx_tail": tail, "data_rows": r["data_rows"] or 0})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("_rb_key", pa.string()), ("csv_chars", pa.int64()), ("xlsx_bytes", pa.int64()),
                ("xlsx_head", pa.binary()), ("xlsx_tail", pa.binary()), ("data_rows", pa.int64())]))

    return _needs(csv_wanted, xlsx_wanted).join(found, "_rb_key", "left").mapInArrow(
        framed, "_rb_key string, csv_chars bigint, xlsx_bytes bigint, xlsx_head binary, xlsx_tail binary, data_rows bigint")


@F.pandas_udf(T.BinaryType())
def _put_together(head: pd.Series, sheets: pd.Series, tail: pd.Series) -> pd.Series:
    return pd.Series([None if h is None else b"".join([h, *s, t]) for h, s, t in zip(head, sheets, tail)])


def attachment_documents(spec: ReportSpec, source: DataFrame, csv_wanted: DataFrame,
                         xlsx_wanted: DataFrame) -> DataFrame:
    """Whole CSV and XLSX documents of the slices either format needs.

    Returns ``(_rb_key, csv, xlsx, data_rows)``: ``csv`` for keys in ``csv_wanted.filter_value`` and ``xlsx`` for keys in
    ``xlsx_wanted.filter_value``, NULL otherwise; a needed but empty slice gets the header-only document.
    """
    spark, path = source.sparkSession, fresh_dir(source.sparkSession, "attachments")
    write_pieces(attachment_pieces(spec, source, csv_wanted, xlsx_wanted), path)
    pieces = spark.read.parquet(path)

    def ordered(column: str) -> Column:
        kept = F.when(F.col(column).isNotNull(), F.struct("piece", column))
        return F.transform(F.array_sort(F.collect_list(kept)), lambda x: x[column])

    whole = pieces.groupBy("_rb_key").agg(F.array_join(ordered("csv"), "").alias("_c"), ordered("sheet").alias("_x"))
    j = attachment_sizes(spec, pieces, csv_wanted, xlsx_wanted).join(whole, "_rb_key", "left")
    text = F.concat(F.lit(csv_header(spec)), F.coalesce("_c", F.lit("")))
    return j.select("_rb_key", F.when(F.col("csv_chars").isNotNull(), text).alias("csv"),
                    _put_together("xlsx_head", F.coalesce("_x", F.array().cast("array<binary>")), "xlsx_tail").alias("xlsx"),
                    "data_rows")


# --- routing ---------------------------------------------------------------------------------------

def attachment_kind(fmt: Column) -> Column:
    """'CSV' or 'Excel' for exactly those formats; any other value gets no attachment."""
    return F.when(fmt == "CSV", F.lit("CSV")).when(fmt == "Excel", F.lit("Excel"))
