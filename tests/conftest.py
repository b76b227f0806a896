"""Shared fixtures: one local Spark session, table folders from TEST_DATA_DIR, DuckDB references."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from reportburst.session import apply_recommended_conf

TABLES = ["recipient_config", "portfolio_data", "collection_report", "delivery_audit_log", "recipient_requests"]


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR ('sf0.01', 'odd', ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("reportburst-tests")
               .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, Decimal):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (date, bytes, bytearray)):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f" and isinstance(b, tuple) and len(b) == 2 and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _coarse(row):
    """Row key with doubles rounded, to pair rows before a tolerant comparison."""
    def c(v):
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
            return None if v[1] is None else round(v[1], 3)
        return v
    return tuple(c(v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Multiset equality, doubles compared with a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    exact_a, exact_e = Counter(a), Counter(e)
    if exact_a == exact_e:
        return
    left = sorted((exact_a - exact_e).elements(), key=lambda r: repr(_coarse(r)))
    right = sorted((exact_e - exact_a).elements(), key=lambda r: repr(_coarse(r)))
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert _close(x, y), f"row differs:\n  got      {x}\n  expected {y}"
