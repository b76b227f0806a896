"""Converting legacy ARC archives to WARC, and reading WARC records.

An ARC file starts with a version block whose last line names the fields of every record header; versions differ in
them. A record is a header line, then as many bytes as its last field declares. Records are found by these lengths
alone, never by searching their contents. WARC asks for more: identifiers, ISO dates, record types and payload digests
are derived from the ARC record, always the same for the same archive. Of captures with equal payloads the latest is
written in full, and the others as revisits that refer to it.

Spark reads each archive as one value and writes each record as one row of a text file that has the end of a WARC record
as its line separator, so archives can lie in any store that Spark reaches. Archives should fit in an executor's
memory; those written here are as large as Spark's partitions.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_FIELDS = "record_id string, uri string, ip string, date string, content_type string, head binary, payload binary, digest string"
WARC_FIELDS = "record_id string, record_type string, date string, uri string, digest string, payload_bytes long, refers_to string"


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with the blank line that ends it, and payload; other content has no head."""
    if content[:5] != b"HTTP/":
        return b"", content
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[:end.end()], content[end.end():]) if end else (content, b"")


def arc_records(archive: bytes) -> Iterator[dict]:
    """Records of one ARC file of version 1 or 2, without the version block."""
    fields, at, name = None, 0, ""
    while at < len(archive):
        line = archive.find(b"\n", at)
        if line < 0:
            raise ValueError(f"an ARC header line doesn't end, at byte {at}")
        header = archive[at:line].decode("utf-8", "replace").strip()
        if not header:  # records are separated by line ends
            at = line + 1
            continue
        values = header.split(" ")
        length = int(values[-1])
        content = archive[line + 1:line + 1 + length]
        if len(content) < length:
            raise ValueError(f"an ARC record is cut short, at byte {at}")
        if fields is None:
            if not header.startswith("filedesc:"):
                raise ValueError("an ARC file must start with its version block")
            name, fields = values[0], content.decode("utf-8", "replace").split("\n")[1].split(" ")
        else:
            if len(values) != len(fields):
                raise ValueError(f"an ARC header has {len(values)} fields instead of {len(fields)}, at byte {at}")
            record = dict(zip(fields, values))
            head, payload = _split_http(content)
            date = record["Archive-date"]
            yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {at}')}", "uri": record["URL"],
                   "ip": record["IP-address"], "date": "{}-{}-{}T{}:{}:{}Z".format(date[:4], *re.findall("..", date[4:14])),
                   "content_type": record["Content-type"], "head": head, "payload": payload,
                   "digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
        at = line + 1 + length


def warc_records(archive: bytes) -> Iterator[dict]:
    """Response, resource and revisit records of one WARC file."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines[1:])}
        length = int(fields["content-length"])
        _, payload = _split_http(archive[end + 4:end + 4 + length])
        at = end + 4 + length + 4
        revisit = fields["warc-type"] == "revisit"
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        if not revisit and digest != hashlib.sha1(payload).digest():
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
        yield {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "date": fields["warc-date"],
               "uri": fields["warc-target-uri"], "digest": digest.hex(), "payload_bytes": None if revisit else len(payload),
               "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}


def _each(parse, names: list[str], types: list[pa.DataType]):
    schema = pa.schema(list(zip(names, types)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                data = archive.as_py()
                for row in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append({k: row[k] for k in names})
                    size += len(row.get("payload") or b"")
                    if size > 8 << 20 or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content")


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all ARC files in a folder, gzipped or not."""
    kinds = dict(x.split(" ") for x in ARC_FIELDS.split(", "))
    names = columns or list(kinds)
    types = [pa.binary() if kinds[c] == "binary" else pa.string() for c in names]
    return _archives(spark, path).mapInArrow(_each(arc_records, names, types), ", ".join(f"{c} {kinds[c]}" for c in names))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder, gzipped or not, with the payload size and digest (hexadecimal SHA-1).

    Payload digests are checked. A revisit has the digest of the payload it stands for, but no size of its own.
    """
    names = [x.split(" ")[0] for x in WARC_FIELDS.split(", ")]
    types = [pa.int64() if c == "payload_bytes" else pa.string() for c in names]
    return _archives(spark, path).mapInArrow(_each(warc_records, names, types), WARC_FIELDS)


def convert_arc(spark: SparkSession, source: str, target: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write the records of all ARC files in ``source`` as gzipped WARC files into the new folder ``target``.

    Of captures with equal payloads of at least ``min_revisit_bytes``, all but the latest become revisits (of
    captures in the same second, the one with the largest identifier is in full). Empty payloads are records too;
    a folder without records gives one without WARC records. Broken archives raise an error.
    """
    records = read_arc(spark, source)
    brief = records.select("record_id", "date", "digest", F.length("payload").alias("n")).where(F.col("n") >= min_revisit_bytes).drop("n")
    latest = brief.groupBy("digest").agg(F.max(F.struct("date", "record_id")).alias("full"), F.count("*").alias("c")).where("c > 1")
    revisits = brief.join(latest, "digest").where("record_id <> full.record_id").select("record_id", "full")
    line = F.lit("\r\n")
    http = F.length("head") > 0
    block = F.when(F.col("full").isNull(), F.concat("head", "payload")).otherwise(F.col("head"))
    kind = F.when(F.col("full").isNotNull(), "revisit").when(http, "response").otherwise("resource")
    refers = F.when(F.col("full").isNotNull(), F.concat(
        F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <"), F.col("full.record_id"),
        F.lit(">\r\nWARC-Refers-To-Date: "), F.col("full.date"), line)).otherwise("")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), "record_id", F.lit(">\r\nWARC-Date: "), "date",
        F.lit("\r\nWARC-Target-URI: "), "uri", F.lit("\r\nWARC-IP-Address: "), "ip", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        line, refers, F.lit("Content-Type: "), F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type")),
        F.lit("\r\nContent-Length: "), F.length("block").cast("string"), F.lit("\r\n\r\n"))
    written = records.join(revisits, "record_id", "left").withColumn("block", block)
    rows = written.select(F.concat(F.encode(header, "UTF-8"), "block").cast("string").alias("value"))
    rows.write.options(lineSep="\r\n\r\n", compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}).text(target)
