"""Streaming jobs over small landed files: micro-batch rules, restarts and replays."""

import json
import random

import pandas as pd
import pyarrow as pa
import pytest
from shopflow.operators.parse import event_table
from shopflow.schemas import DAU_COLUMNS, TOPIC_MESSAGE
from shopflow.sinks import dau_table
from shopflow.streaming import alerts as alert_jobs
from shopflow.streaming import cdc as cdc_jobs
from shopflow.streaming import collector as collector_jobs
from shopflow.streaming import dau as dau_jobs
from shopflow.streaming import sales as sales_jobs
from shopflow.streaming import tokens as token_jobs
from shopflow.streaming import visits as visit_jobs
from shopflow.streaming.common import DRAIN, STATE_PROVIDER, packed, run_all, unpacked
from tests.builders import T0, at, entries, event, launch, lines, messages, posts


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def launches_at(spark, specs, start_offset=0):
    """specs: (ts seconds, broker seconds, uid)."""
    rows = [(start_offset + i, 0, "topic_start", None, json.dumps(launch(ts, uid=uid)), at(b))
            for i, (ts, b, uid) in enumerate(specs)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_dau_first_interval_wins_and_replay_adds_nothing(spark, scratch):
    src, table = f"{scratch}/in", f"{scratch}/table"
    # Interval 1 holds ts 20 and 10; interval 2 holds an earlier ts 5, which must not change the row.
    land(launches_at(spark, [(20, 1, "a"), (10, 2, "b")]), src)
    run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/ck", DRAIN, max_files_per_trigger=1))
    land(launches_at(spark, [(5, 7, "c"), (86410, 8, "d")], start_offset=10), src)
    run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/ck", DRAIN, max_files_per_trigger=1))
    first = sorted((r.log_date, r.ts - T0, r.uid) for r in dau_table.read_table(spark, table).collect())
    assert first == [("2024-01-01", 10_000, "b"), ("2024-01-02", 86_410_000, "d")]
    run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/ck2", DRAIN))
    again = sorted((r.log_date, r.ts - T0, r.uid) for r in dau_table.read_table(spark, table).collect())
    assert again == first


def stored_keys(spark, table):
    return sorted((str(r.log_date), r.mid) for r in spark.read.parquet(table).collect())


def test_daily_table_under_any_cut_order_and_replay(spark, scratch):
    """One interval split over two files, files out of order, a launch dated in
    the far future, and a full replay: the first interval's launch stays."""
    src, table = f"{scratch}/in", f"{scratch}/table"
    far = 50 * 365 * 86_400
    for i, specs in enumerate([[(30, 7, "late interval"), (far, 1, "wrong clock")], [(20, 1, "a")], [(10, 2, "b"), (86_410, 3, "next day")]]):
        land(launches_at(spark, specs, start_offset=10 * i), src)
        run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/ck", DRAIN, max_files_per_trigger=1))
    expected = ["b", "next day", "wrong clock"]
    assert sorted(r.uid for r in dau_table.read_table(spark, table).collect()) == expected
    run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/replay", DRAIN))
    dau_table.compact(spark, table)
    assert sorted(r.uid for r in dau_table.read_table(spark, table).collect()) == expected
    assert len(stored_keys(spark, table)) == len(set(stored_keys(spark, table))) == 3


def test_batches_are_reduced_to_first_launches():
    """By interval, time and the other fields with nulls last; of equal launches the first stays. A null day is a day of its own."""
    def row(log_hour, mid="a", log_date="1", ts=2, first_interval=5, uid=None, os=None):
        fields = dict.fromkeys(DAU_COLUMNS) | {"mid": mid, "uid": uid, "os": os, "ts": ts, "log_date": log_date, "log_hour": log_hour}
        return fields | {"first_interval": first_interval}

    rows = [row("no uid"), row("later uid", uid="y"), row("kept", uid="x", os="i"), row("equal", uid="x", os="i"), row("no os", uid="x"),
            row("next interval", ts=1, first_interval=10), row("no interval", ts=0, first_interval=None), row("later", ts=3),
            row("null day", log_date=None), row("null day again", log_date=None), row("other device", mid="b", first_interval=None)]
    text = [(name, pa.string()) for name in DAU_COLUMNS if name != "ts"]
    batches = pa.Table.from_pylist(rows, pa.schema([*text, ("ts", pa.int64()), ("first_interval", pa.int64())])).to_batches()
    found = pa.Table.from_batches(dau_jobs.reduced([*batches, batches[0].slice(0, 0), batches[0].slice(0, 2)]))
    assert sorted(found["log_hour"].to_pylist()) == ["kept", "later uid", "null day", "other device"]


def test_lost_checkpoint_starts_from_the_table(spark, scratch):
    """A new checkpoint stores no key twice, ties and null fields included, and a late launch still counts.
    The session's own state store doesn't matter."""
    src, table, provider = f"{scratch}/in", f"{scratch}/table", spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        land(launches_at(spark, [(20, 7, None), (20, 7, "b"), (20, 7, "a"), (30, 7, "a"), (86_410, 8, None)]), src)
        run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/ck", DRAIN))
        land(launches_at(spark, [(40, 12, "c"), (2 * 86_400, 13, "next")], start_offset=10), src)
        run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/new", DRAIN, max_files_per_trigger=1))
        assert [day for day, _ in stored_keys(spark, table)] == ["2024-01-01", "2024-01-02", "2024-01-03"]
        land(launches_at(spark, [(50, 1, "late")], start_offset=20), src)
        run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/new", DRAIN))
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
    assert [r.uid for r in dau_table.read_table(spark, table).orderBy("log_date").collect()] == ["late", None, "next"]
    assert len(stored_keys(spark, table)) == 4


def test_backfill_into_a_streamed_table(spark, scratch):
    src, table = f"{scratch}/in", f"{scratch}/table"
    land(launches_at(spark, [(20, 1, "a"), (86_410, 2, "b")]), src)
    run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/ck", DRAIN))
    dau_table.backfill(dau_jobs.startup_table(launches_at(spark, [(5, 90, "earliest")]), unique=False), table)
    land(launches_at(spark, [(7, 3, "c")], start_offset=10), src)
    run_all(dau_jobs.dau_upsert_job(spark, src, table, f"{scratch}/ck", DRAIN))
    assert sorted(r.uid for r in dau_table.read_table(spark, table).collect()) == ["b", "earliest"]


def test_unseen_and_daily_devices_keep_late_and_split_launches(spark, scratch):
    src = f"{scratch}/in"
    for i, specs in enumerate([[(10 * 86_400, 7, "x")], [(20, 1, "a")], [(30, 8, "later"), (40, 2, "b")]]):
        land(launches_at(spark, specs, start_offset=10 * i), src)
        run_all(dau_jobs.unseen_job(spark, src, f"{scratch}/unseen", f"{scratch}/ck1", DRAIN),
                dau_jobs.daily_devices_job(spark, src, f"{scratch}/days", f"{scratch}/ck2", DRAIN))
    assert sorted(r.uid for r in dau_jobs.read_unseen(spark, f"{scratch}/unseen").collect()) == ["a", "b", "x"]
    assert sorted(r.log_date for r in spark.read.parquet(f"{scratch}/days").collect()) == ["2024-01-01", "2024-01-11"]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_unseen_passes_whole_first_interval(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(launches_at(spark, [(20, 1, "a"), (10, 2, "b")]), src)
    land(launches_at(spark, [(40, 7, "c")], start_offset=10), src)
    run_all(dau_jobs.unseen_job(spark, src, out, f"{scratch}/ck", DRAIN, max_files_per_trigger=1))
    assert sorted(r.ts - T0 for r in dau_jobs.read_unseen(spark, out).collect()) == [10_000, 20_000]


def test_converging_takes_late_smaller_launch(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(launches_at(spark, [(20, 1, "a"), (10, 2, "b")]), src)
    land(launches_at(spark, [(5, 7, "c")], start_offset=10), src)
    run_all(dau_jobs.converging_job(spark, src, out, f"{scratch}/ck", DRAIN, max_files_per_trigger=1))
    rows = dau_table.read_table(spark, out).collect()
    assert [(r.ts - T0, r.uid) for r in rows] == [(5_000, "c")]


def later_message(spark, second, offset):
    """An empty message, made up to move the broker's clock on."""
    return spark.createDataFrame([(offset, 0, "topic_event", None, None, at(second))], TOPIC_MESSAGE)


def test_events_reach_the_state_packed():
    """However many events a bucket and block have, they are one row, or one for each `pack_bytes` that a task holds."""
    n = 1000
    rows = pa.table({"bucket": [i % 2 for i in range(n)], "block": [i // 2 % 3 for i in range(n)], "mid": [f"m{i}" for i in range(n)],
                     "kafka_partition": [0] * n, "kafka_offset": range(n), "ts": range(n), "uid": [None] * n, "item_id": ["7"] * n,
                     "is_coupon": [True] * n, "suppresses": [False] * n, "arrived": range(n)})
    for pack_bytes, packs in ((1 << 20, 1), (1, 10)):
        found = pa.Table.from_batches(alert_jobs.packed_events(rows.to_batches(100), pack_bytes)).to_pylist()
        assert len(found) == 6 * packs
        for bucket, block in {(r["bucket"], r["block"]) for r in found}:
            own = [r for r in found if (r["bucket"], r["block"]) == (bucket, block)]
            expected = [i for i in range(n) if i % 2 == bucket and i // 2 % 3 == block]
            assert sorted(unpacked((r["events"],) for r in own)["kafka_offset"].to_pylist()) == expected
            assert max(r["arrived"] for r in own) == expected[-1]


def test_running_count_continues_after_restart(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(lines(spark, ["a,b,a"]), src)
    run_all(token_jobs.running_count_job(spark, token_jobs.landed_lines(spark, src, 1), out, ck, ",", DRAIN))
    assert {r.word: r["count"] for r in token_jobs.latest_totals(spark, out).collect()} == {"a": 2, "b": 1}
    land(lines(spark, ["b,c"]), src)
    run_all(token_jobs.running_count_job(spark, token_jobs.landed_lines(spark, src, 1), out, ck, ",", DRAIN))
    assert {r.word: r["count"] for r in token_jobs.latest_totals(spark, out).collect()} == {"a": 2, "b": 2, "c": 1}


def test_running_count_keeps_few_folders(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    expected = {"all": 0}
    for first in (0, 7):  # the second round starts again from the checkpoint
        for i in range(first, first + 7):
            land(lines(spark, [f"all,w{i}"]), src)
            expected |= {"all": i + 1, f"w{i}": 1}
        run_all(token_jobs.running_count_job(spark, token_jobs.landed_lines(spark, src, 1), out, ck, ",", DRAIN, fold_every=2))
        assert {r.word: r["count"] for r in token_jobs.latest_totals(spark, out).collect()} == expected
    folders = spark.read.parquet(out).groupBy("slot").count().collect()
    assert len(folders) == 6 and max(r["count"] for r in folders if r.slot < 4) == 2


def test_output_is_not_mixed_with_another_checkpoint(spark, scratch):
    """A lost checkpoint must not count anything twice."""
    land(lines(spark, ["a b"]), f"{scratch}/lines")
    land(entries(spark, [(1, 10, "order_info", "ROWDATA", "INSERT", [(None, {"id": 1, "create_time": "2024-01-01 00:00:00", "total_amount": 5})])]), f"{scratch}/log")
    land(launches_at(spark, [(10, 1, "a")]), f"{scratch}/start")
    text = token_jobs.landed_lines(spark, f"{scratch}/lines")
    jobs = {"total": lambda out, ck: token_jobs.running_count_job(spark, text, out, ck, " ", DRAIN),
            "interval": lambda out, ck: token_jobs.batch_count_job(spark, text, out, ck, trigger=DRAIN),
            "sales": lambda out, ck: sales_jobs.sales_job(spark, f"{scratch}/log", out, ck, trigger=DRAIN),
            "capture": lambda out, ck: cdc_jobs.capture_job(spark, f"{scratch}/log", out, ck, trigger=DRAIN),
            "visits": lambda out, ck: visit_jobs.visit_table_job(spark, f"{scratch}/start", f"{scratch}/start", out, ck, DRAIN)}
    for name, job in jobs.items():
        for _ in range(2):
            run_all(job(f"{scratch}/{name}", f"{scratch}/ck-{name}"))
        with pytest.raises(ValueError):
            job(f"{scratch}/{name}", f"{scratch}/ck2-{name}")
    assert sales_jobs.read_hours(spark, f"{scratch}/sales").first().n_orders == 1


def test_capture_goes_on_after_a_position(spark, scratch):
    """Without its checkpoint, a job continues with new output where the old one stopped."""
    def inserts(*positions):
        return entries(spark, [(100 + pos, pos, "order_info", "ROWDATA", "INSERT", [(None, {"id": pos})]) for pos in positions])

    src, old, new = f"{scratch}/log", f"{scratch}/old", f"{scratch}/new"
    land(inserts(5, 10), src)
    run_all(cdc_jobs.capture_job(spark, src, old, f"{scratch}/ck1", trigger=DRAIN))
    assert cdc_jobs.last_position(spark, old) == ("bin.000001", 10)
    land(inserts(10, 11, 300), src)  # 10 is delivered again
    run_all(cdc_jobs.capture_job(spark, src, new, f"{scratch}/ck2", trigger=DRAIN, after=cdc_jobs.last_position(spark, old)))
    assert sorted(r.log_pos for r in cdc_jobs.read_pairs(spark, new).collect()) == [11, 300]


def test_batch_count_per_interval(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(lines(spark, ["a b a", "b c", "zz"], seconds=[1, 6, 100000]), src)
    run_all(token_jobs.batch_count_job(spark, token_jobs.landed_lines(spark, src), out, f"{scratch}/ck",
                                       trigger=DRAIN))
    got = sorted((int(r.batch_start.timestamp()) * 1000 - T0, r.word, r["count"])
                 for r in token_jobs.interval_counts(spark, out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (5000, "b", 1), (5000, "c", 1), (100_000_000, "zz", 1)]
    land(lines(spark, ["b"], seconds=[7]), src)  # read long after its interval
    run_all(token_jobs.batch_count_job(spark, token_jobs.landed_lines(spark, src), out, f"{scratch}/ck", trigger=DRAIN))
    assert {(r.word, r["count"]) for r in token_jobs.interval_counts(spark, out).collect()} >= {("b", 2), ("b", 1)}


def test_collector_restart_writes_no_post_twice(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(posts(spark, [json.dumps({"logType": "event", "ts": 1}), "{bad"]), src)
    run_all(*collector_jobs.collector_job(spark, src, out, DRAIN))
    run_all(*collector_jobs.collector_job(spark, src, out, DRAIN))
    land(posts(spark, [json.dumps(launch(1))]).selectExpr("post_id + 10 AS post_id", "received_at", "body"), src)
    run_all(*collector_jobs.collector_job(spark, src, out, DRAIN))
    routed = collector_jobs.read_routed(spark, out).collect()
    assert sorted((r.post_id, r.topic) for r in routed) == [(0, "topic_event"), (10, "topic_start")]
    archive = collector_jobs.read_archive(spark, f"{out}/archive").collect()
    assert len(archive) == 2 and {r.log_date for r in archive} == {"2024-01-01"}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_backfill_replaces_only_days_in_input(spark, scratch):
    from shopflow.operators.parse import startup_table
    table = f"{scratch}/dau"
    day1 = messages(spark, [launch(10, uid="a"), launch(86_410, uid="b")], "topic_start")
    dau_table.backfill(startup_table(day1, unique=False), table)
    rerun = messages(spark, [launch(5, uid="c")], "topic_start")
    dau_table.backfill(startup_table(rerun, unique=False), table)
    dau_table.backfill(startup_table(rerun, unique=False), table)
    rows = sorted((r.log_date, r.uid) for r in dau_table.read_table(spark, table).collect())
    assert rows == [("2024-01-01", "c"), ("2024-01-02", "b")]


def test_console_preview_runs(spark, scratch):
    from shopflow.sinks.preview import console_preview
    src = f"{scratch}/in"
    land(lines(spark, ["a", "b"]), src)
    q = console_preview(token_jobs.landed_lines(spark, src), 1, f"{scratch}/ck", DRAIN)
    run_all(q)
    assert q.lastProgress["numInputRows"] == 2


def test_whole_jobs_set_rejects_aside(spark, scratch):
    from shopflow.streaming.quarantine import read_rejected
    src = f"{scratch}/in"
    good = launches_at(spark, [(10, 1, "a")])
    # Made-up malformed messages for the test.
    bad = messages(spark, ["{oops", None, '{"mid":"m","ts":"5"}'], "topic_start", broker_seconds=[1, 1, 1]) \
        .selectExpr("kafka_offset + 50 AS kafka_offset", "kafka_partition", "topic", "msg_key", "value", "broker_time")
    land(good.unionByName(bad).unionByName(bad), src)
    run_all(*dau_jobs.daily_table_job(spark, src, f"{scratch}/dau", DRAIN))
    rej = sorted((r.kafka_offset, r.reason) for r in read_rejected(spark, f"{scratch}/dau/rejected").collect())
    assert rej == [(50, "not_object"), (51, "null_value"), (52, "no_ts")]
    assert dau_table.read_table(spark, f"{scratch}/dau/table").count() == 1
    run_all(*alert_jobs.alert_job(spark, src, f"{scratch}/alerts", DRAIN))
    assert read_rejected(spark, f"{scratch}/alerts/rejected").count() == 3


def test_backfill_sets_rejects_aside(spark, scratch, data_dir):
    import os
    src = os.path.join(data_dir, "odd", "startup_msgs.parquet")
    dau_table.backfill_from_topic(spark, src, f"{scratch}/t", f"{scratch}/r")
    dau_table.backfill_from_topic(spark, src, f"{scratch}/t", f"{scratch}/r")
    rejected = spark.read.parquet(f"{scratch}/r")
    assert rejected.count() == rejected.select("kafka_partition", "kafka_offset").distinct().count() > 0
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {
        "null_value", "not_object", "no_mid", "no_ts"}


def test_packed_rows_come_back_in_order():
    parts = [pd.DataFrame({"mid": ["a", None], "ts": [2, 1]}), pd.DataFrame({"mid": [None], "ts": [3]})]
    rows = unpacked(packed(part) for part in parts)
    assert rows.to_pylist() == [{"mid": "a", "ts": 2}, {"mid": None, "ts": 1}, {"mid": None, "ts": 3}]
    assert unpacked([]) is None


def test_visit_shares_follow_the_number_of_rows(spark):
    rows, usual = spark.range(10).withColumnRenamed("id", "mid"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert visit_jobs.in_shares(rows, 10, "mid") is rows
    assert visit_jobs.in_shares(rows, (usual + 5) * visit_jobs.SHARE, "mid").rdd.getNumPartitions() == usual + 5
