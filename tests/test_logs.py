"""Parsing, rejects, day and hour, first launches and distinct sets."""

import json

from pyspark.sql import functions as F

from shopflow.functions import split_keep_inner, utc_date_text, utc_hour_text
from shopflow.operators import activity, ingest, parse, reports
from tests.builders import T0, launch, lines, messages, posts


def test_reject_reasons(spark):
    values = [None, "{oops", "[1, 2]", '"text"', json.dumps({"MID": "m", "ts": 1}),
              json.dumps({"mid": "m", "ts": "17"}), json.dumps({"mid": "m"}), json.dumps({"mid": None, "ts": 1}),
              json.dumps({"mid": "m", "ts": 1.5}), json.dumps({"mid": "m", "ts": 5})]
    msgs = messages(spark, values, topic="topic_start")
    got = {r.kafka_offset: r.reason for r in parse.rejected_messages(msgs).collect()}
    assert got == {0: "null_value", 1: "not_object", 2: "not_object", 3: "not_object", 4: "no_mid",
                   5: "no_ts", 6: "no_ts", 7: "no_mid", 8: "no_ts"}
    assert [r.kafka_offset for r in parse.startup_table(msgs).collect()] == [9]


def test_text_fields_exact(spark):
    # Numbers become their decimal text; case, blanks and unknown fields are kept or ignored as sent.
    msgs = messages(spark, [{"mid": " M​1 ", "ts": T0, "pageId": 29, "itemId": "07", "eventId": "Coupon",
                             "extra": {"x": 1}}])
    r = parse.event_table(msgs).first()
    assert (r.mid, r.page_id, r.item_id, r.event_id, r.log_date, r.log_hour) == \
        (" M​1 ", "29", "07", "Coupon", "2024-01-01", "00")


def test_day_hour_boundaries(spark):
    df = spark.createDataFrame([(1772495999999,), (1772496000000,), (-1,)], "ts long")
    got = [(r.d, r.h) for r in df.select(utc_date_text("ts").alias("d"), utc_hour_text("ts").alias("h")).collect()]
    assert got == [("2026-03-02", "23"), ("2026-03-03", "00"), ("1969-12-31", "23")]


def test_first_launch_rules(spark):
    values = [launch(20), launch(10, uid="u9"), launch(10, uid=None), launch(10, uid="u2"),
              launch(86399, mid="m2"), launch(86401, mid="m2")]
    rows = {(r.log_date, r.mid): r for r in activity.first_launch(
        parse.startup_table(messages(spark, values, "topic_start"))).collect()}
    assert rows[("2024-01-01", "m1")].uid == "u2" and rows[("2024-01-01", "m1")].ts == T0 + 10_000
    assert rows[("2024-01-01", "m2")].log_hour == "23" and rows[("2024-01-02", "m2")].log_hour == "00"
    assert len(rows) == 3


def test_first_launch_idempotent_and_copy_proof(spark):
    msgs = messages(spark, [launch(30), launch(5, uid="x"), launch(5, uid="a")], "topic_start")
    once = activity.first_launch(parse.startup_table(msgs, unique=False))
    twice = activity.first_launch(parse.startup_table(msgs.unionByName(msgs), unique=False))
    again = activity.first_launch(once)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(again.collect())


def test_daily_sets(spark):
    msgs = messages(spark, [launch(1, mid="aa"), launch(2, mid="aa"), launch(3, mid="cc", uid=None)], "topic_start")
    rows = parse.startup_table(msgs)
    assert sorted(r.mid for r in activity.daily_devices(rows).collect()) == ["aa", "cc"]
    assert [r.uid for r in activity.daily_users(rows).collect()] == ["u1"]


def test_reports_on_empty_and_edge_days(spark):
    daily = activity.first_launch(parse.startup_table(messages(spark, [launch(10)], "topic_start")))
    assert reports.dau_total(daily, "2030-01-01").first().dau == 0
    assert reports.dau_hourly(daily, "2030-01-01").count() == 0
    assert reports.dau_hour_map(daily, "2030-01-01").first().hours == {}
    assert reports.dau_hour_map(daily, "2024-01-01").first().hours == {"00": 1}
    assert reports.previous_day("2024-03-01") == "2024-02-29"
    assert reports.report_day_over_day(daily, "2024-01-01", "other").count() == 0
    for bad in ["2024-13-01", "2024-1-01", "yesterday", "2024-02-30"]:
        try:
            reports.dau_total(daily, bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_java_style_split(spark):
    df = lines(spark, ["a,,b,,", ",a", ",,", "", "x"])
    got = [r.t for r in df.select(split_keep_inner(F.col("line"), ",").alias("t")).orderBy("line_id").collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""], ["x"]]
    two = lines(spark, ["a   ", "  a", "a  b"])
    got = [r.t for r in two.select(split_keep_inner(F.col("line"), "  ").alias("t")).orderBy("line_id").collect()]
    assert got == [["a", " "], ["", "a"], ["a", "b"]]


def test_stamp_keeps_fields_and_types(spark):
    bodies = ['{"a":1,"ts":3,"n":null,"s":"xé","o":{"z":[1,2.5]},"b":true}', " {\"k\":\"v\"}\n",
              None, "", "   ", "{oops", "[1]", "log=%7B%7D"]
    df = posts(spark, bodies, received_second=0.009)
    out = {r.post_id: r for r in ingest.stamp(ingest.accepted_posts(df)).collect()}
    assert set(out) == {0, 1}
    assert json.loads(out[0].value) == {"a": 1, "ts": T0 + 9, "n": None, "s": "xé", "o": {"z": [1, 2.5]},
                                        "b": True}
    assert json.loads(out[1].value) == {"k": "v", "ts": T0 + 9}
    reasons = {r.post_id: r.reason for r in ingest.rejected_posts(df).collect()}
    assert reasons == {2: "null_body", 3: "blank_body", 4: "blank_body", 5: "not_object", 6: "not_object",
                       7: "not_object"}


def test_routing_rules(spark):
    df = posts(spark, [json.dumps(launch(1, channel="eventbrite")), json.dumps({"logType": "event"}),
                       json.dumps({"logType": "EVENT"}), json.dumps({"logType": "Event"})])
    acc = ingest.accepted_posts(df)
    by_text = {r.post_id: r.t for r in acc.select("post_id", ingest.topic_by_text(F.col("body")).alias("t")).collect()}
    by_type = {r.post_id: r.t for r in acc.select("post_id", ingest.topic_by_type(F.col("obj")).alias("t")).collect()}
    assert by_text == {0: "topic_event", 1: "topic_event", 2: "topic_start", 3: "topic_start"}
    assert by_type == {0: "topic_start", 1: "topic_event", 2: "topic_start", 3: "topic_start"}


def test_unseen_launches(spark):
    values = [launch(1), launch(2), launch(3, mid="m2"), launch(4, mid="m2"), launch(5, mid="m3")]
    msgs = messages(spark, values, "topic_start", broker_seconds=[1, 100, 101, 102, 103])
    rows = parse.startup_table(msgs.withColumn("broker_ms", F.unix_millis("broker_time")),
                               keep=["kafka_partition", "kafka_offset", "broker_ms"])
    got = sorted(r.kafka_offset for r in activity.unseen_launches(rows, T0 + 50_000).collect())
    assert got == [2, 3, 4]
