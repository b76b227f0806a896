"""Intermediate tables in the cluster's shared folder.

Executors can be lost at any time, so a result that several later steps read is written once as
Parquet under ``spark.checkpoint.dir`` and reread, which also cuts its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportburst.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared directory and read it back."""
    path = fresh_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


BROADCAST_ROWS = 1_000_000  # of one to four 64-bit numbers, 32 to 64 MB as a hash table


def sent_if_few(rows: DataFrame) -> DataFrame:
    """A stored table of a few numbers per row, to be sent to every task if it has at most ``BROADCAST_ROWS`` rows.

    What it is joined with needn't be shuffled then.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose id is ("left_semi") or isn't ("left_anti") among ``ids``, a table of one column of that name.

    Few ids are sent to every task, so that texts needn't be shuffled; more are joined in the usual way.
    """
    return rows.join(sent_if_few(stored(ids.distinct(), "ids")), ids.columns[0], how).select(rows.columns)
