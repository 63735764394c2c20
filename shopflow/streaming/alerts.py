"""Continuous coupon-abuse alerts.

Each device's time is cut into blocks that span two window lengths; a block holds every
window that starts in its first half. A block's events are kept as keyed state, those of
a bucket of devices together. They are packed before they reach the state, as Spark hands
the input of keyed state to Python row by row.

A block's alerts are stored once: when the broker's clock, the latest time at which any
message arrived, has passed the block's end by `wait_ms`. An event that comes later still
counts: it sets another timer, and whatever it changes is stored as a correction, so an
event's own clock can neither close a window early nor keep one open.

Work follows the events that arrive; no micro-batch reads earlier ones. State
and output continue from the checkpoint after a restart, without loss or repetition.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shopflow.functions import align_down
from shopflow.operators.alerts import COUPON, SLIDE_MS, WINDOW_MS, check_sizes, kind_flags, window_blocks
from shopflow.operators.parse import event_table
from shopflow.sources.topics import message_stream
from shopflow.streaming.common import FIVE_SECONDS, file_sink, packed, rocksdb_state, unpacked
from shopflow.streaming.quarantine import quarantine_job

WAIT_MS = 60_000
BUCKETS = 200
PACK_BYTES = 64 << 20  # of events that a task holds to pack them
ALERT_SCHEMA = "mid string, uids array<string>, item_ids array<string>, events array<string>, window_start bigint, ts bigint"
OUTPUT_SCHEMA = f"{ALERT_SCHEMA}, closed_at bigint, withdrawn boolean, change string"
_EVENT_COLUMNS = ["mid", "kafka_partition", "kafka_offset", "ts", "uid", "item_id", "is_coupon", "suppresses"]


def alerting_windows(events: Iterable[tuple], block: int, window_ms: int, slide_ms: int, min_accounts: int) -> dict[int, tuple]:
    """(uids, item_ids, number of coupons) by start, for the alerting windows of a device's block.

    `events` are rows of the state; copies of a message count once.
    """
    events = sorted(set(events), key=lambda e: e[3])
    if len({uid for _, _, _, _, uid, *_ in events}) < min_accounts:
        return {}
    found, uids, items = {}, Counter(), Counter()
    coupons = suppressing = first = last = 0
    for start in range(block, block + window_ms, slide_ms):
        while last < len(events) and events[last][3] < start + window_ms:
            _, _, _, _, uid, item, is_coupon, suppresses = events[last]
            coupons, suppressing, last = coupons + is_coupon, suppressing + suppresses, last + 1
            uids[uid], items[item] = uids[uid] + is_coupon, items[item] + is_coupon
        while first < last and events[first][3] < start:
            _, _, _, _, uid, item, is_coupon, suppresses = events[first]
            coupons, suppressing, first = coupons - is_coupon, suppressing - suppresses, first + 1
            uids[uid], items[item] = uids[uid] - is_coupon, items[item] - is_coupon
        if coupons >= min_accounts and not suppressing:
            own = sorted(uid for uid, n in uids.items() if n and uid is not None)
            if len(own) >= min_accounts:
                found[start] = own, sorted(item for item, n in items.items() if n and item is not None), coupons
    return found


def packed_events(batches: Iterable[pa.RecordBatch], pack_bytes: int = PACK_BYTES) -> Iterator[pa.RecordBatch]:
    """One row for the events of each bucket and block, with the latest arrival.

    A task packs anew whenever it holds `pack_bytes`, so a key can have several rows."""
    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
        if size >= pack_bytes:
            yield _packs(waiting)
            waiting, size = [], 0
    if waiting:
        yield _packs(waiting)


def _packs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).sort_by([("bucket", "ascending"), ("block", "ascending")]).combine_chunks()
    bucket, block, arrived = (rows[column].to_numpy() for column in ("bucket", "block", "arrived"))
    first = np.flatnonzero(np.r_[True, (np.diff(bucket) != 0) | (np.diff(block) != 0)])
    events = rows.select(_EVENT_COLUMNS)
    packs = [packed(events.slice(start, end - start))[0] for start, end in zip(first, np.r_[first[1:], len(rows)])]
    return pa.RecordBatch.from_pydict({"bucket": bucket[first], "block": block[first], "events": pa.array(packs, pa.binary()),
                                       "arrived": np.maximum.reduceat(arrived, first)})


class BlockAlerts(StatefulProcessor):
    """Keeps the packed events of a bucket of devices in a block, and gives the alerts when a timer expires."""

    def __init__(self, window_ms: int, slide_ms: int, min_accounts: int, wait_ms: int) -> None:
        self.window_ms, self.slide_ms, self.min_accounts, self.wait_ms = window_ms, slide_ms, min_accounts, wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", "packed binary")
        self.settled = handle.getValueState("settled", "n_events bigint")  # events at the last time the alerts were given

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        end, due = int(key[1]) + 2 * self.window_ms, timerValues.getCurrentWatermarkInMs() + 1
        for part in rows:
            self.events.appendList([(events,) for events in part["events"]])
            # An event dated in the future doesn't hold its block open longer than a timely one.
            latest = int(part["arrived"].max())
            due = max(due, max(latest, min(end, latest + 2 * self.window_ms)) + self.wait_ms)
        self.handle.registerTimer(due)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        events = unpacked(self.events.get())
        before = int(self.settled.get()[0]) if self.settled.exists() else 0
        if before == len(events):
            return
        self.settled.update((len(events),))
        touched = events.append_column("known", pa.array(np.arange(len(events)) < before))
        touched = touched.filter(pc.is_in(touched["mid"], pc.unique(events["mid"][before:])))
        # Only devices with enough accounts in the block can have alerts, now or before.
        accounts = touched.group_by("mid", use_threads=False).aggregate([("uid", "count_distinct")])
        enough = accounts.filter(pc.greater_equal(accounts["uid_count_distinct"], self.min_accounts))["mid"]
        touched = touched.filter(pc.is_in(touched["mid"], enough))
        known, every = defaultdict(list), defaultdict(list)
        for *event, is_known in zip(*(column.to_pylist() for column in touched.columns)):
            every[event[0]].append(tuple(event))
            if is_known:
                known[event[0]].append(tuple(event))
        closed_at, found = expiredTimerInfo.getExpiryTimeInMs(), []
        for mid in every:
            old, new = (alerting_windows(own[mid], int(key[1]), self.window_ms, self.slide_ms, self.min_accounts) for own in (known, every))
            for start in sorted(start for start in old.keys() | new.keys() if old.get(start) != new.get(start)):
                uids, items, coupons = new.get(start) or old[start]
                found.append((mid, uids, items, [COUPON] * coupons, start, start + self.window_ms,
                              closed_at, start not in new, "correction" if before else "alert"))
        if found:
            yield pd.DataFrame(found, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])


def coupon_alert_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                     trigger: dict | None = None, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                     min_accounts: int = 3, suppress_kinds: list[str] | None = None, wait_ms: int = WAIT_MS,
                     buckets: int = BUCKETS, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Event topic -> alert table at `out`, in folders for alerts and for corrections.
    Window, slide, account threshold and the wait for late events are parameters.
    `buckets` of devices share the work on a block; a checkpoint keeps its number."""
    check_sizes(window_ms, slide_ms)
    messages = message_stream(spark, source, max_files_per_trigger).withWatermark("broker_time", "0 seconds")
    is_coupon, suppresses = kind_flags(COUPON, suppress_kinds)
    # The timers follow the watermark, but `arrived` carries none, so no event is dropped for being late.
    events = (event_table(messages, keep=["kafka_partition", "kafka_offset", "broker_time"], unique=False)
              .select(F.pmod(F.xxhash64("mid"), F.lit(buckets)).alias("bucket"), align_down(F.col("ts"), window_ms).alias("block"), "mid", "kafka_partition", "kafka_offset", "ts",
                      F.when(is_coupon, F.col("uid")).alias("uid"), F.when(is_coupon, F.col("item_id")).alias("item_id"),
                      is_coupon.alias("is_coupon"), suppresses.alias("suppresses"), F.unix_millis("broker_time").alias("arrived")))
    packs = (events.repartition("bucket", "block").mapInArrow(packed_events, "bucket bigint, block bigint, events binary, arrived bigint")
             .withColumn("block", F.explode(window_blocks(F.col("block"), window_ms))))
    changes = packs.groupBy("bucket", "block").transformWithStateInPandas(
        BlockAlerts(window_ms, slide_ms, min_accounts, wait_ms), OUTPUT_SCHEMA, "Append", "EventTime")
    with rocksdb_state(spark):
        return file_sink(changes, out, checkpoint, trigger or FIVE_SECONDS, partition_by=["change"])


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    """Everything stored by `coupon_alert_job`: each alert once, and later corrections of alerts."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts of closed windows, with corrections applied."""
    latest = Window.partitionBy("mid", "window_start").orderBy(F.desc("closed_at"))
    columns = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
    return (read_changes(spark, out).withColumn("version", F.row_number().over(latest))
            .where("version = 1 AND NOT withdrawn").select(*columns))


def alert_job(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
              max_files_per_trigger: int | None = None, **params) -> list[StreamingQuery]:
    """The whole streaming alert job: alerts at `out`/alerts and rejected
    event messages at `out`/rejected, each with its checkpoint under
    `out`/_checkpoints. `params` go to `coupon_alert_job` (window, slide,
    account threshold)."""
    ck = f"{out}/_checkpoints"
    return [coupon_alert_job(spark, source, f"{out}/alerts", f"{ck}/alerts", trigger,
                             max_files_per_trigger=max_files_per_trigger, **params),
            quarantine_job(spark, source, f"{out}/rejected", f"{ck}/rejected", trigger,
                           max_files_per_trigger=max_files_per_trigger)]
