"""Recipient versions against a model that applies one request after another."""

from __future__ import annotations

import random
from datetime import datetime

from reportburst.operators import history
from reportburst.sources import schemas
from tests.conftest import assert_same_rows, data_dir
from tests.test_recipients import _random_feed, sequential_model

COLS = schemas.columns("recipient_config")


def model_versions(config: list[dict], requests: list[dict]) -> list[tuple]:
    rows = [{**r, "_row": i} for i, r in enumerate(config)]
    held = {r["_row"]: (tuple(r[c] for c in COLS), None) for r in rows}
    out = []
    for q in sorted(requests, key=lambda q: q["request_seq"]):
        rows = sequential_model(rows, [q])
        for r in rows:
            r.setdefault("_row", ("created", q["request_seq"]))
        now = {r["_row"]: tuple(r[c] for c in COLS) for r in rows}
        for row, (values, since) in list(held.items()):
            if now.get(row) != values:
                out.append((*values, since, q["request_seq"]))
                del held[row]
        for row, values in now.items():
            held.setdefault(row, (values, q["request_seq"]))
    return out + [(*values, since, None) for values, since in held.values()]


def _check(cfg, req):
    got = [tuple(r) for r in history.recipient_history(cfg, req).collect()]
    assert_same_rows(got, model_versions([r.asDict() for r in cfg.collect()], [r.asDict() for r in req.collect()]))
    return got


def test_versions_of_random_feeds_match_model(spark):
    # made-up recipients: two equal rows, two that share an id, and a gap below the largest id
    a = (1, "A", "a@x", "C", "R", "portfolio_summary", "region", "R1", None, "PDF", True, None)
    cfg = spark.createDataFrame([a, a, (2, "B", "b@x", "C", "R", "portfolio_summary", None, None, "[]", "CSV", False, None),
                                 (2, "B2", "b2@x", "C", "R", "collection_report", "region", "R2", "[]", "CSV", True, None),
                                 (4, "D", "d@x", "C", "R", "portfolio_summary", "region", "R1", None, "PDF", True, None)],
                                schemas.RECIPIENT_CONFIG)
    rng = random.Random(11)
    for start in (cfg, cfg, cfg.limit(0)):
        _check(start, spark.createDataFrame(_random_feed(rng, [1, 2, 4], 80, datetime(2026, 7, 1)), schemas.RECIPIENT_REQUESTS))


def test_no_requests_leave_the_given_versions(spark):
    root = data_dir("sf0.001")
    cfg = spark.read.parquet(f"{root}/recipient_config.parquet").select(*COLS)
    got = history.recipient_history(cfg, spark.createDataFrame([], schemas.RECIPIENT_REQUESTS)).collect()
    assert_same_rows([tuple(r) for r in got], [(*r, None, None) for r in cfg.collect()])


def test_alternating_bulk_changes_are_not_paired_with_rows_before_the_result(spark):
    root = data_dir("sf0.001")
    cfg = spark.read.parquet(f"{root}/recipient_config.parquet").select(*COLS)
    empty = dict.fromkeys(schemas.columns("recipient_requests"))
    feed = [{**empty, "request_seq": i, "action": "bulk_toggle", "is_active": i % 2 == 0, "requested_at": datetime(2026, 7, 1)}
            for i in range(1, 31)]
    req = spark.createDataFrame([tuple(q.values()) for q in feed], schemas.RECIPIENT_REQUESTS)
    assert history.stretches(cfg, req, history.bulk_changes(req)).count() == cfg.count()
    assert history.recipient_history(cfg, req).count() == 30 * cfg.count() + cfg.where("is_active").count()
