"""File exports of whole slices and single-report previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportburst.operators import render
from reportburst.operators.burst import active, known_active
from reportburst.operators.reports import BUILT_IN, ReportSpec


def slice_file_lines(spec: ReportSpec, source: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(report_type, region, position, value)``: a header line (position 0) and one CSV line per
    slice row, for every key in ``wanted.filter_value``."""
    keys = wanted.select("filter_value").where(F.col("filter_value").isNotNull()).distinct()
    ranked = render.slice_rows(spec, source, keys)
    types = {f.name: f.dataType for f in ranked.schema.fields}
    line = F.concat_ws(",", *[render.csv_field(F.col(c), types[c]) for c in spec.output_columns])
    data = ranked.select(F.lit(spec.name).alias("report_type"), F.col(spec.key).alias("region"),
                         F.col("position").cast("bigint").alias("position"), line.alias("value"))
    header = keys.select(F.lit(spec.name).alias("report_type"), F.col("filter_value").alias("region"),
                         F.lit(0).cast("bigint").alias("position"),
                         F.lit(",".join(spec.output_columns)).alias("value"))
    return data.unionByName(header)


def write_slice_files(lines: DataFrame, out_dir: str) -> None:
    """Write lines as one CSV file per slice under ``report_type=<t>/region=<r>``, in position order.

    Lines are rows of a text table sorted within each slice, so a slice's file is streamed line by
    line rather than built as one value. ``out_dir`` must be new.
    """
    (lines.repartition("report_type", "region").sortWithinPartitions("report_type", "region", "position")
     .select("value", "report_type", "region")
     .write.mode("errorifexists").partitionBy("report_type", "region").option("lineSep", "\r\n").text(out_dir))


def read_slice_file_counts(spark, out_dir: str) -> DataFrame:
    """``(report_type, region, data_rows)`` counted from written slice files."""
    # Records are counted, not lines: a quoted cell may hold line ends.
    written = spark.read.schema("first_cell string, report_type string, region string").csv(
        out_dir, multiLine=True, quote='"', escape='"')
    # An empty-string region is stored as the default (NULL) partition; NULL slices are never written.
    written = written.withColumn("region", F.coalesce(F.col("region"), F.lit("")))
    return written.groupBy("report_type", "region").agg((F.count(F.lit(1)) - 1).cast("bigint").alias("data_rows"))


def export_report_files(config: DataFrame, sources: dict[str, DataFrame], out_dir: str,
                        registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Write each needed slice in full as one CSV file under ``report_type=<t>/region=<r>``.

    ``out_dir`` must be new; each export is a complete new folder, and readers take the newest.
    Returns ``(report_type, region, data_rows)`` counted from the files written.
    """
    parts = []
    for spec in registry.values():
        wanted = known_active(config, registry).where(F.col("report_type") == spec.name)
        parts.append(slice_file_lines(spec, sources[spec.source], wanted))
    write_slice_files(reduce(DataFrame.unionByName, parts), out_dir)
    return read_slice_file_counts(config.sparkSession, out_dir)


def report_preview(config: DataFrame, sources: dict[str, DataFrame], cfg,
                   registry: dict[str, ReportSpec] = BUILT_IN) -> DataFrame:
    """Render the report of the active recipient with the smallest id (then name, then email).

    Only that recipient's slice is read: the one-row pick is broadcast into a semi-join that the
    scan can prune with. Nothing is sent and nothing is logged.
    """
    cols = ["recipient_id", "recipient_name", "email", "company", "report_type", "filter_column",
            "filter_value", "format"]
    pick = active(config).select(*cols).orderBy("recipient_id", "recipient_name", "email").limit(1)
    parts = []
    for spec in registry.values():
        mine = pick.where(F.col("report_type") == spec.name)
        src = sources[spec.source]
        src = src.join(F.broadcast(mine.select("filter_value")), src[spec.key] == F.col("filter_value"), "left_semi")
        docs = render.html_documents(spec, mine, render.slice_sections(spec, src), cfg.stamps)
        parts.append(docs.select("recipient_id", "report_type", F.col("row_count").cast("bigint").alias("row_count"),
                                 "html", F.length("html").alias("html_length")))
    other = pick.where(~F.col("report_type").isin(list(registry))).select(
        "recipient_id", "report_type", F.lit(None).cast("bigint").alias("row_count"),
        F.lit(None).cast("string").alias("html"), F.lit(None).cast("int").alias("html_length"))
    return reduce(DataFrame.unionByName, parts + [other])
