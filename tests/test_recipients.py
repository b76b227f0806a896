"""Recipient maintenance against a sequential, request-by-request Python model."""

from __future__ import annotations

import json
from reportburst.plans import jobs
from reportburst.sources import schemas
from tests.conftest import data_dir

COLS = schemas.columns("recipient_config")
REQUIRED = ["recipient_name", "email", "company", "region", "report_type", "format"]
FIELDS = ["recipient_name", "email", "company", "region", "report_type", "format", "is_active", "filters",
          "filter_column", "filter_value"]


def _norm_filters(filters, col, val):
    c = col if col is not None else "region"
    if filters not in (None, "", "[]"):
        out = filters
    elif c and val:
        out = json.dumps([{"column": c, "operator": "=", "value": val}])
    else:
        out = "[]"
    return out, (col if col else "region"), (val if val is not None else "")


def sequential_model(config: list[dict], requests: list[dict], not_found: list | None = None) -> list[dict]:
    """Apply requests one at a time, in request_seq order; toggles of ids without rows go to ``not_found``."""
    rows = [dict(r) for r in config]
    for q in sorted(requests, key=lambda q: q["request_seq"]):
        a, rid = q["action"], q["recipient_id"]
        if a == "create":
            if any(q[f] is None for f in REQUIRED):
                continue
            new_id = max([r["recipient_id"] for r in rows], default=0) + 1
            f, c, v = _norm_filters(q["filters"], q["filter_column"], q["filter_value"])
            rows.append({"recipient_id": new_id, **{k: q[k] for k in REQUIRED}, "filter_column": c,
                         "filter_value": v, "filters": f, "is_active": bool(q["is_active"]),
                         "updated_at": q["requested_at"]})
        elif a == "update":
            for r in rows:
                if r["recipient_id"] == rid:
                    for k in FIELDS:
                        if q[k] is not None:
                            r[k] = q[k]
        elif a == "delete":
            rows = [r for r in rows if r["recipient_id"] != rid]
        elif a == "toggle":
            if not_found is not None and not any(r["recipient_id"] == rid for r in rows):
                not_found.append(q["request_seq"])
            for r in rows:
                if r["recipient_id"] == rid:
                    r["is_active"] = not r["is_active"]
        elif a == "bulk_toggle" and q["is_active"] is not None:
            for r in rows:
                r["is_active"] = q["is_active"]
    return rows


def _key(r: dict):
    return tuple(repr(r[c]) for c in COLS)


def _random_feed(rng, start_ids: list[int], n: int, ts) -> list[tuple]:
    """A made-up request feed leaning on creates and on deletes of the highest ids, so that ids
    get reused often; ids are tracked loosely, unknown ids included on purpose."""
    ids = list(start_ids)
    out = []
    for seq in range(1, n + 1):
        kind = rng.choices(["create", "delete_top", "delete", "toggle", "update", "bulk"], [5, 4, 1, 4, 2, 1])[0]
        guess = max(ids, default=0)
        rid = rng.choice(ids + [guess + 1, 0]) if ids else rng.randint(0, 3)
        if kind == "create":
            name = None if rng.random() < 0.1 else f"r{seq}"
            flag = rng.choice([True, False, None])
            out.append((seq, "create", None, name, f"{seq}@x", "C", "R", "portfolio_summary", "PDF", flag,
                        None, None, rng.choice(["R1", "", None]), ts))
            ids.append(guess + 1)
        elif kind in ("delete_top", "delete"):
            target = guess if kind == "delete_top" else rid
            out.append((seq, "delete", target, None, None, None, None, None, None, None, None, None, None, ts))
            ids = [i for i in ids if i != target]
        elif kind == "toggle":
            out.append((seq, "toggle", rid, None, None, None, None, None, None, None, None, None, None, ts))
        elif kind == "update":
            out.append((seq, "update", rid, None, f"u{seq}@x", None, None, None, None, rng.choice([True, None]),
                        None, None, None, ts))
        else:
            out.append((seq, "bulk_toggle", None, None, None, None, None, None, None, rng.choice([True, False]),
                        None, None, None, ts))
    return out


def test_added_recipients_match_model(spark):
    root = data_dir("odd")
    added = jobs.add_recipients(spark, root).collect()
    cfg = spark.read.parquet(f"{root}/recipient_config.parquet").collect()
    creates = [r.asDict() for r in spark.read.parquet(f"{root}/recipient_requests.parquet").where("action = 'create'").collect()]
    model = sequential_model([r.asDict() for r in cfg], creates)[len(cfg):]
    assert sorted(_key(r.asDict()) for r in added) == sorted(_key(r) for r in model)


def _parse(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return []
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
        return []
    def s(x):
        return None if x is None else (x if isinstance(x, str) else json.dumps(x))
    return [(s(e.get("column")), s(e.get("operator")), s(e.get("value"))) for e in v]


def test_list_recipients_parses_like_python(spark):
    root = data_dir("odd")
    got = jobs.list_recipients(spark, root).select("filters", "filters_parsed").collect()
    for r in got:
        assert [tuple(x) for x in r.filters_parsed] == _parse(r.filters), r.filters
