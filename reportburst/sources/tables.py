"""Reading and writing the tables.

A namespace is either a database in the session catalog (``"reports"`` or ``"main.reports"``) or
a root folder holding one Parquet table per name (``<root>/<name>.parquet``, file or folder).
Every read casts to the declared schema, so the rest of the library sees fixed types.

Tables that change (the recipient table, the cleaned delivery log) are written as versioned
snapshots: each change writes ``<root>/<name>/v=<n>`` and readers take the newest complete
version. Plain Parquet has no UPDATE or DELETE, and a version that crashed mid-write lacks the
``_SUCCESS`` marker, so it is never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.sources import schemas


def _is_catalog(namespace: str) -> bool:
    return "/" not in namespace and ":" not in namespace


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in table order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS[name].fields])


def table_path(namespace: str, name: str) -> str:
    return f"{namespace.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read table ``name`` from a namespace with its declared schema; rows are never altered."""
    if _is_catalog(namespace):
        raw = spark.table(f"{namespace}.{name}")
    else:
        raw = spark.read.parquet(table_path(namespace, name))
    return conform(raw, name)


class Tables:
    """The five tables of one namespace, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SCHEMAS:
            return read_table(self.spark, self.namespace, name)
        raise AttributeError(name)

    recipient_config: DataFrame
    portfolio_data: DataFrame
    collection_report: DataFrame
    delivery_audit_log: DataFrame
    recipient_requests: DataFrame


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, as one UNION ALL of single-row counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def null_required(name: str) -> Column:
    """Array of the required columns of ``name`` that are NULL in this row (empty when valid)."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.REQUIRED[name]]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_valid(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid rows (declared schema) and quarantined rows with their NULL columns."""
    tagged = conform(df, name).withColumn("_nulls", null_required(name))
    valid = tagged.where(F.size("_nulls") == 0).drop("_nulls")
    bad = tagged.where(F.size("_nulls") > 0).select(
        F.lit(name).alias("table_name"),
        F.col("_nulls").alias("null_columns"),
        F.to_json(F.struct(*schemas.columns(name))).alias("row_json"),
    )
    return valid, bad


def load_rows(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Validate raw tables against their required columns and load them under ``target``.

    ``target`` must be a new folder: nothing already there is replaced. Valid rows are written unchanged to ``<target>/<name>.parquet``; invalid rows go to
    ``<target>/quarantine`` with their table name and the names of their NULL required columns.
    Returns ``(table_name, loaded_rows, quarantined_rows)`` read back from what was written.
    """
    quarantine = []
    for name, df in raw.items():
        valid, bad = split_valid(df, name)
        valid.write.mode("errorifexists").parquet(table_path(target, name))
        quarantine.append(bad)
    reduce(DataFrame.unionByName, quarantine).write.mode("errorifexists").partitionBy("table_name") \
        .parquet(f"{target}/quarantine")
    loaded = table_row_counts({n: spark.read.parquet(table_path(target, n)) for n in raw}) \
        .withColumnRenamed("row_count", "loaded_rows")
    quarantined = spark.read.parquet(f"{target}/quarantine").groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return loaded.join(quarantined, "table_name", "left").select(
        "table_name", "loaded_rows", F.coalesce("quarantined_rows", F.lit(0)).alias("quarantined_rows"))


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and the four typed, commented tables; safe to repeat."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, comment in schemas.COMMENTS.items():
        cols = []
        for f in schemas.SCHEMAS[name].fields:
            default = schemas.DEFAULTS.get((name, f.name))
            cols.append(f"{f.name} {f.dataType.simpleString()}" + (f" DEFAULT {default}" if default else "")
                        + f" COMMENT '{schemas.COLUMN_COMMENTS[f.name]}'")
        part = ""
        if name == "delivery_audit_log":
            cols.append("delivery_day date COMMENT 'Day of the attempt'")
            part = " PARTITIONED BY (delivery_day)"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({', '.join(cols)}) USING parquet{part} COMMENT '{comment}'")


def declared_columns(spark: SparkSession, database: str, given: dict[str, DataFrame]) -> DataFrame:
    """Each column of the created tables as the catalog has it, with its number of NULLs in the ``given`` tables."""
    declared, nulls = [], []
    for name, df in given.items():
        names = schemas.columns(name)
        stored = {c.name: c for c in spark.catalog.listColumns(f"{database}.{name}")}
        declared += [(name, i, c, stored[c].dataType, c in schemas.REQUIRED[name], stored[c].description)
                     for i, c in enumerate(names, 1)]
        counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in names))
        nulls.append(counts.unpivot([], names, "column_name", "null_values").withColumn("table_name", F.lit(name)))
    rows = spark.createDataFrame(declared, "table_name string, position int, column_name string, data_type string, "
                                           "required boolean, comment string")
    return rows.join(reduce(DataFrame.unionByName, nulls), ["table_name", "column_name"]).select(*rows.columns, "null_values")


def audit_append(batch: DataFrame, log_root: str) -> bool:
    """Append one run's audit rows to the log folder in one write, partitioned by delivery day.

    An empty batch writes nothing and returns False. The emptiness probe reads one row at most.
    """
    rows = conform(batch, "delivery_audit_log")
    if rows.isEmpty():
        return False
    rows.withColumn("delivery_day", F.to_date("delivered_at")) \
        .write.mode("append").partitionBy("delivery_day").parquet(log_root)
    return True


def read_audit_folder(spark: SparkSession, log_root: str) -> DataFrame:
    """Read a day-partitioned delivery log folder back with its declared schema."""
    return conform(spark.read.parquet(log_root), "delivery_audit_log")


# --- versioned snapshots ---------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Complete versions (folders ``v=<n>`` holding ``_SUCCESS``) under a snapshot table folder."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def write_snapshot(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the next version of a snapshot table and return the version's path."""
    versions = list_versions(spark, table_root)
    path = f"{table_root.rstrip('/')}/v={(versions[-1] + 1) if versions else 1:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    """Read the newest complete version of a snapshot table with the declared schema of ``name``."""
    versions = list_versions(spark, table_root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {table_root}")
    return conform(spark.read.parquet(f"{table_root.rstrip('/')}/v={versions[-1]:06d}"), name)


# --- reference SQL (DuckDB, over views named like the tables) ---------------------------------------

TABLE_SCAN_SQL = "SELECT * FROM delivery_audit_log"

TABLE_ROW_COUNTS_SQL = """
SELECT 'recipient_config' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM recipient_config
UNION ALL SELECT 'portfolio_data', count(*) FROM portfolio_data
UNION ALL SELECT 'collection_report', count(*) FROM collection_report
"""


def _null_count_sql(name: str) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in schemas.REQUIRED[name])
    return (f"SELECT '{name}' AS table_name, CAST(count(*) FILTER (WHERE NOT ({any_null})) AS BIGINT) AS loaded_rows, "
            f"CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS quarantined_rows FROM {name}")


LOAD_ROWS_SQL = "\nUNION ALL\n".join(_null_count_sql(n) for n in ("recipient_config", "portfolio_data", "collection_report"))
