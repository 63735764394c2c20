"""Queries whose result has no exact SQL form, checked on the tables against
Python ground truth: JSON round trips and estimates within their bounds."""

import collections
import json
import os
from decimal import Decimal

import pytest

from shopflow.plans import activity, collector, orders, streams, tokens


def _root(data_dir, folder):
    return os.path.join(data_dir, folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stamped_values_parse_back(spark, data_dir, folder):
    root = _root(data_dir, folder)
    posts = {r.post_id: r for r in spark.read.parquet(f"{root}/collector_posts.parquet").collect()}
    stamped = collector.stamp_logs(spark, root).collect()
    accepted = set()
    for pid, p in posts.items():
        try:
            obj = json.loads(p.body.strip(" \t\n\r")) if p.body is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            accepted.add(pid)
    assert {r.post_id for r in stamped} == accepted
    for r in stamped:
        expected = json.loads(posts[r.post_id].body.strip(" \t\n\r"))
        expected["ts"] = r.ts
        assert json.loads(r.value) == expected
        assert r.ts == int(posts[r.post_id].received_at.timestamp() * 1000)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collector_job_routes_and_archives(spark, data_dir, folder):
    root = _root(data_dir, folder)
    routed = {r.post_id: r for r in streams.log_collector_ingest(spark, root).collect()}
    stamped = {r.post_id: r.value for r in collector.stamp_logs(spark, root).collect()}
    by_text = {r.post_id: r.topic for r in collector.route_logs(spark, root).collect()}
    assert set(routed) == set(stamped)
    for pid, r in routed.items():
        assert r.topic == by_text[pid] and json.loads(r.value) == json.loads(stamped[pid])
    archive = streams.sink_daily_archive(spark, root).collect()
    assert collections.Counter((a.log_date, json.dumps(json.loads(a.line), sort_keys=True)) for a in archive) == \
        collections.Counter((r.log_date, json.dumps(json.loads(r.value), sort_keys=True)) for r in routed.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_messages_fields(spark, data_dir, folder):
    root = _root(data_dir, folder)
    snapshot = {r.id: r for r in spark.read.parquet(f"{root}/order_info.parquet").collect()}
    msgs = orders.order_messages(spark, root).collect()
    assert len(msgs) == len(snapshot)
    for m in msgs:
        v, o = json.loads(m.value), snapshot[m.id]
        assert m.topic == "canal" and v["id"] == o.id
        assert set(v) == {k for k, x in o.asDict().items() if x is not None}
        assert Decimal(v["total_amount"]) == o.total_amount and len(v["total_amount"].split(".")[1]) == 2
        if o.create_time is not None:
            assert v["create_time"] == int(o.create_time.timestamp() * 1000)
    published = orders.sink_topic(spark, root).collect()
    assert collections.Counter((p.topic, p.value) for p in published) == \
        collections.Counter((m.topic, m.value) for m in msgs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_within_bounds(spark, data_dir, folder):
    root = _root(data_dir, folder)
    exact_dev = collections.Counter(r.log_date for r in activity.daily_devices(spark, root).collect())
    exact_usr = collections.Counter(r.log_date for r in activity.daily_users(spark, root).collect())
    for r in activity.approx_daily_devices(spark, root).collect():
        assert abs(r.devices_est - exact_dev[r.log_date]) <= 0.05 * exact_dev[r.log_date]
    for r in activity.approx_daily_users(spark, root).collect():
        assert abs(r.users_est - exact_usr[r.log_date]) <= 0.05 * exact_usr[r.log_date]
    counts = {r.word: r["count"] for r in tokens.word_count(spark, root).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_count for r in tokens.approx_top_tokens(spark, root).collect()}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in got and abs(got[w] - c) <= 0.02 * c
        if c < 0.005 * n:
            assert w not in got
    hours = activity.dau_hour_map(spark, root).first().hours
    assert hours == {r.log_hour: r.dau for r in activity.dau_hourly(spark, root).collect()}
