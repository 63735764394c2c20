"""Queries over a few made-up rows, whose results are written out by hand."""

import pytest

from shopflow.operators.parse import startup_table
from shopflow.plans import activity, logs, orders, streams
from shopflow.sinks import seen_devices
from shopflow.sources import scan_text
from shopflow.streaming import cdc as cdc_jobs
from shopflow.streaming import tokens as token_jobs
from shopflow.streaming.common import DRAIN, run_all
from tests.builders import entries, event, launch, lines, messages

DAY, NEXT_DAY, WEEK_LATER = "2024-01-01", "2024-01-02", "2024-01-08"
HOUR, A_DAY = 3600, 86_400

LAUNCHES = [launch(10, "a", "u1"), launch(5, "a", "u2"), launch(HOUR + 1, "b", None), launch(A_DAY + 2 * HOUR, "a"), launch(A_DAY + 1, "c"),
            launch(7 * A_DAY, "b"), '{"mid": "cut off']
EVENTS = [event(20, "u1", "clickItem", "a"), event(21, "u1", "clickItem", "a"), event(30, "u1", "coupon", "d"), event(A_DAY, "u1", "addCart", "a"),
          event(A_DAY, "u1", "Coupon", "a"), event(A_DAY, "u1", "addFavor", "a"), None]
ORDER = {"id": 1, "user_id": None}
CHANGES = [(1, 10, "order_info", "ROWDATA", "INSERT", [(None, ORDER), (None, {"id": 2})]), (2, 10, "order_info", "ROWDATA", "INSERT", [(None, {"id": 9})]),
           (3, 20, "order_info", "ROWDATA", "UPDATE", [(ORDER, ORDER)]), (4, 30, "user_info", "ROWDATA", "INSERT", [(None, {"id": 3})]),
           (5, 40, None, "TRANSACTIONEND", None, None), (6, 50, "order_info", "ROWDATA", "INSERT", [])]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    # The second launch reaches the broker a minute after the others; every message arrives twice.
    launches = messages(spark, LAUNCHES, "topic_start", [1, 60, 1, 1, 70, 80, 90])
    tables = {"startup_msgs": launches.union(launches), "event_msgs": messages(spark, EVENTS).union(messages(spark, EVENTS)), "change_entries": entries(spark, CHANGES),
              "line_feed": lines(spark, ["b,a", "", "a", "a", "  "]),
              "order_info": spark.createDataFrame([(0, "x", 1), (1, None, 2), (2, "y", 3)], "id bigint, consignee string, total int")}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_topic_messages(spark, root):
    values = rows(logs.source_topic_values(spark, root))
    assert len(values) == 14 and values[-1] == (0, 6, '{"mid": "cut off') and values[-2] == values[-1]
    pairs = rows(logs.source_topic_pairs(spark, root))
    assert len(pairs) == 14 and pairs.count((None, None)) == 2
    unique = logs.dedupe_replayed_messages(spark, root).select("topic", "kafka_offset")
    assert rows(unique) == [(topic, i) for topic in ("topic_event", "topic_start") for i in range(7)]


def test_daily_series_and_new_devices(spark, root):
    assert rows(activity.dau_daily_series(spark, root)) == [(DAY, 2), (NEXT_DAY, 2), (WEEK_LATER, 1)]
    assert rows(activity.dau_hourly_series(spark, root)) == [(DAY, "00", 1), (DAY, "01", 1), (NEXT_DAY, "00", 1), (NEXT_DAY, "02", 1), (WEEK_LATER, "00", 1)]
    assert rows(activity.new_devices_daily(spark, root)) == [(DAY, 2), (NEXT_DAY, 1)]
    assert [rows(activity.new_devices(spark, root, day)) for day in (DAY, NEXT_DAY, WEEK_LATER)] == [[(2,)], [(1,)], [(0,)]]
    assert rows(activity.dau_retention(spark, root)) == [(DAY, 2, 1, 1), (NEXT_DAY, 1, 0, 0)]


def test_reports(spark, root):
    assert rows(activity.report_totals(spark, root, NEXT_DAY)) == [("dau", "新增日活", 2), ("new_mid", "新增设备", 1)]
    preview = activity.sink_preview(spark, root, 3).select("log_date", "mid", "uid", "log_hour")
    assert rows(preview) == [(DAY, "a", "u2", "00"), (DAY, "b", None, "01"), (NEXT_DAY, "a", "u1", "02")]
    # Launched, clicked, carted, couponed; kinds must match in case.
    assert rows(activity.event_funnel_daily(spark, root)) == [(DAY, 2, 1, 0, 1), (NEXT_DAY, 2, 0, 1, 0), (WEEK_LATER, 1, 0, 0, 0)]


@pytest.mark.parametrize("query", [activity.unseen_launches, activity.unseen_launches_job])
def test_launches_not_seen_before(spark, root, query):
    found = query(spark, root, "2024-01-01T00:00:30Z").select("kafka_offset", "mid", "log_date")
    assert rows(found) == [(4, "c", NEXT_DAY), (5, "b", WEEK_LATER)]


def test_seen_devices_are_not_shuffled(spark, root, scratch):
    launches = startup_table(spark.read.parquet(f"{root}/startup_msgs.parquet"), unique=False)
    for day in (DAY, NEXT_DAY, NEXT_DAY):
        seen_devices.add_seen(launches.where(launches.log_date == day), "seen_for_plan", f"{scratch}/seen", buckets=8)
    left = seen_devices.unseen(spark, launches, "seen_for_plan")
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert {r.log_date for r in left.collect()} == {WEEK_LATER}
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_orders_and_their_change_log(spark, root):
    assert rows(orders.row_count(spark, root)) == [(2,)]
    headers = orders.source_change_feed(spark, root).select("entry_id", "log_pos", "table_name", "event_type", "n_rows")
    assert rows(headers) == [(1, 10, "order_info", "INSERT", 2), (2, 10, "order_info", "INSERT", 1), (3, 20, "order_info", "UPDATE", 1),
                             (4, 30, "user_info", "INSERT", 1), (5, 40, None, None, 0), (6, 50, "order_info", "INSERT", 0)]
    log = "bin.000001"
    assert rows(streams.order_cdc_capture_job(spark, root)) == [(log, 10, 0, 0, "id", "1", False), (log, 10, 0, 1, "user_id", "", True), (log, 10, 1, 0, "id", "2", False)]


def test_change_capture_goes_on_after_a_restart(spark, scratch):
    for batch in (CHANGES[:1], CHANGES[1:2], [(7, 60, "order_info", "ROWDATA", "INSERT", [(None, {"id": 4})])]):
        entries(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        run_all(cdc_jobs.capture_job(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck", trigger=DRAIN))
    assert rows(cdc_jobs.read_pairs(spark, f"{scratch}/out").select("log_pos", "name", "value")) == [(10, "id", "1"), (10, "id", "2"), (10, "user_id", ""), (60, "id", "4")]


def test_lines(spark, root, scratch):
    assert rows(streams.source_line_stream(spark, root)) == [("  ",), ("",), ("a",), ("a",), ("b,a",)]
    for text in ("x", "x", ""):
        lines(spark, [text]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_all(token_jobs.line_copy_job(spark, token_jobs.landed_lines(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", DRAIN))
    assert rows(spark.read.parquet(f"{scratch}/out")) == [("",), ("x",), ("x",)]
    spark.createDataFrame([("one\r",), ("",), (" two",)], "value string").coalesce(1).write.text(f"{scratch}/text")
    assert rows(scan_text(spark, f"{scratch}/text")) == [(" two",), ("",), ("one\r",)]
