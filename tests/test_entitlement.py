"""Deliveries judged by past settings, against a model that applies the requests in force at each delivery."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from reportburst.operators import entitlement
from reportburst.operators.ranking import running
from reportburst.sources import schemas
from tests.conftest import assert_same_rows
from tests.test_recipients import _random_feed, sequential_model

START = datetime(2026, 7, 1)


def model(log: list[dict], config: list[dict], requests: list[dict]) -> list[tuple]:
    requests = sorted(requests, key=lambda q: q["request_seq"])
    since = [max(q["requested_at"] for q in requests[:i + 1]) for i in range(len(requests))]
    states, out = {}, []
    for d in log:
        if d["status"] != "SUCCESS" or not since or d["delivered_at"] < since[0]:
            continue
        n = sum(t <= d["delivered_at"] for t in since)
        if n not in states:
            states[n] = sequential_model(config, requests[:n])
        own = [r for r in states[n] if r["recipient_id"] == d["recipient_id"]]
        wanted = (d["email"], d["report_type"], d["region_filter"])
        if any(r["is_active"] and (r["email"], r["report_type"], r["filter_value"]) == wanted for r in own):
            continue
        reason = "absent" if not own else "settings" if any(r["is_active"] for r in own) else "inactive"
        out.append((d["delivery_id"], d["recipient_id"], *wanted, d["delivered_at"], reason))
    return out


def test_random_feeds_match_model(spark):
    # made-up recipients: two equal rows, two that share an id, and one without filter value
    a = (1, "A", "a@x", "C", "R", "portfolio_summary", "region", "R1", None, "PDF", True, None)
    config = [a, a, (2, "B", "b@x", "C", "R", "portfolio_summary", None, None, "[]", "CSV", True, None),
              (2, "B2", "b2@x", "C", "R", "collection_report", "region", "R2", "[]", "CSV", True, None),
              (4, "D", "d@x", "C", "R", "portfolio_summary", "region", "R1", None, "PDF", False, None)]
    config = spark.createDataFrame(config, schemas.RECIPIENT_CONFIG)
    rng = random.Random(3)
    requests = spark.createDataFrame(_random_feed(rng, [1, 2, 4], 60, START), schemas.RECIPIENT_REQUESTS) \
        .withColumn("requested_at", F.expr("requested_at + make_dt_interval(0, cast(pmod(hash(request_seq), 5) as int))"))
    feed = [r.asDict() for r in requests.collect()]
    times = [q["requested_at"] for q in feed]
    known = [r.asDict() for r in config.collect()] + sequential_model([r.asDict() for r in config.collect()], feed)
    log = []
    for i in range(300):
        r = rng.choice(known)
        at = rng.choice(times) + timedelta(seconds=rng.choice([-3600, -1, 0, 0, 1, 7200]))
        log.append((f"D{i // 2}", rng.choice([r["recipient_id"], 99]), "x", r["email"], r["report_type"], r["filter_value"], "PDF",
                    1, 1, rng.choice(["SUCCESS", "SUCCESS", "SUCCESS", "FAILED"]), None, at, 1))
    log = spark.createDataFrame(log + log[:5], schemas.DELIVERY_AUDIT_LOG)
    got = entitlement.wrongful_deliveries(log, config, requests).collect()
    assert {r.reason for r in got} >= {"absent", "settings"}
    assert_same_rows([tuple(r) for r in got], model([r.asDict() for r in log.collect()], [r.asDict() for r in config.collect()], feed))
    assert entitlement.wrongful_deliveries(log, config, requests.limit(0)).count() == 0


def test_running_sums_of_a_hot_group_span_tasks(spark):
    rows = [(None if i % 3 else i % 7, i // 2, i % 5 - 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, at int, n int")
    sums = running(df, {"total": "n"}, [F.col("at").asc()], ["g"]).collect()
    assert len(sums) == len(rows)
    for g, at, _, total in random.Random(1).sample([tuple(r) for r in sums], 100):
        assert total == sum(n for h, t, n in rows if h == g and t <= at)
    most = running(df, {"most": "n"}, [F.col("at").asc()], how="max").collect()
    assert all(r.most == max(n for _, t, n in rows if t <= r.at) for r in most[::97])
