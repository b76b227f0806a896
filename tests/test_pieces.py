"""Attachments in pieces: none holds a whole large slice, and together they are the document."""

from __future__ import annotations

import io
import random
import zipfile
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reportburst.operators import render
from reportburst.operators.reports import COLLECTION, PORTFOLIO
from reportburst.session import fresh_dir


def test_pieces_are_stored_in_small_row_groups(spark):
    made_up = F.udf(lambda i: random.Random(i).randbytes(1 << 20), "binary")
    path = fresh_dir(spark, "row-groups-test")
    render.write_pieces(spark.range(0, 48, 1, 1).select("id", made_up("id").alias("sheet")), path)
    file = pq.ParquetFile(urlparse(spark.read.parquet(path).inputFiles()[0]).path).metadata
    sizes = [file.row_group(i).total_byte_size for i in range(file.num_row_groups)]
    assert file.num_rows == 48 and max(sizes) <= 4 * render.BATCH_BYTES
