"""Small hand-built inputs for the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from shopflow.schemas import CHANGE_ENTRY, COLLECTOR_POST, TEXT_LINE, TOPIC_MESSAGE

# 2024-01-01T00:00:00Z in epoch ms; test times are seconds after it.
T0 = 1_704_067_200_000
UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp((T0 + seconds * 1000) / 1000, UTC)


def messages(spark, values, topic="topic_event", broker_seconds=None):
    """Topic rows from JSON objects (dicts) or raw text; offsets are positions."""
    rows = []
    for i, v in enumerate(values):
        text = v if (v is None or isinstance(v, str)) else json.dumps(v)
        b = broker_seconds[i] if broker_seconds else 0
        rows.append((i, 0, topic, None, text, at(b)))
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def event(second, uid, kind="coupon", mid="m1", item=7):
    e = {"logType": "event", "mid": mid, "uid": uid, "eventId": kind, "itemId": item, "ts": T0 + second * 1000}
    return {k: v for k, v in e.items() if not (k == "uid" and v is None)}


def launch(second, mid="m1", uid="u1", **extra):
    d = {"logType": "startup", "mid": mid, "uid": uid, "os": "ios", "appId": "shop", "area": "north",
         "channel": "web", "version": "1.0", "ts": T0 + second * 1000}
    d.update(extra)
    return d


def posts(spark, bodies, received_second=0):
    return spark.createDataFrame([(i, at(received_second), b) for i, b in enumerate(bodies)], COLLECTOR_POST)


def lines(spark, texts, seconds=None):
    return spark.createDataFrame([(i, at(seconds[i] if seconds else 0), t) for i, t in enumerate(texts)], TEXT_LINE)


def image(values: dict):
    return [{"name": k, "value": "" if v is None else str(v), "is_null": v is None} for k, v in values.items()]


def entries(spark, rows):
    """Change entries from (entry_id, log_pos, table, entry_type, event_type, [(before, after), ...])."""
    out = []
    for entry_id, pos, table, etype, event_type, changed in rows:
        rws = None if changed is None else [
            {"before": image(b) if b else [], "after": image(a) if a else []} for b, a in changed]
        out.append((entry_id, "bin.000001", pos, at(entry_id), "shopdb", table, etype, event_type, rws))
    return spark.createDataFrame(out, CHANGE_ENTRY)
