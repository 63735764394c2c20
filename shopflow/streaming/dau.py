"""Streaming daily active devices.

Micro-batches are the 5-second intervals of broker append time: the jobs
compute each launch's interval from `broker_time`, so the result does not
depend on how Spark cuts its micro-batches, on the order of files, or on
replays. No job drops late launches, and none trusts a launch's own clock: a
timestamp in the far future affects its own day only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shopflow.functions import align_down
from shopflow.operators.activity import TIE_BREAKERS, first_launch
from shopflow.operators.parse import startup_table
from shopflow.schemas import DAU_COLUMNS, DAU_TABLE
from shopflow.sinks import dau_table
from shopflow.sources.topics import message_stream
from shopflow.streaming.common import FIVE_SECONDS, file_sink, packed, path_exists, rocksdb_state, unpacked
from shopflow.streaming.quarantine import quarantine_job

INTERVAL_MS = 5_000
# What is remembered of a stored launch: its device, and its place in the order of the day.
FIRST_LAUNCH = ["mid", "first_interval", "ts", *TIE_BREAKERS]
BUCKETS = 10_000
UNSEEN = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                       *DAU_TABLE.fields, T.StructField("interval", T.LongType())])


def launch_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed launches of the launch topic, with broker interval."""
    msgs = message_stream(spark, source, max_files_per_trigger)
    msgs = msgs.withColumn("interval", align_down(F.unix_millis("broker_time"), INTERVAL_MS))
    return startup_table(msgs, keep=["kafka_partition", "kafka_offset", "interval"], unique=False)


def _firsts(launches: pa.Table) -> pa.Array:
    """Places in `launches` of each device and day's first launch; of equal ones, the one that comes first."""
    # The sort is stable and puts nulls last.
    order = pc.sort_indices(launches, sort_keys=[(c, "ascending") for c in ["first_interval", "ts", *TIE_BREAKERS]])
    keys = launches.select(["log_date", "mid"]).take(order).append_column("rank", pa.array(range(len(order)), pa.int64()))
    ranks = keys.group_by(["log_date", "mid"], use_threads=False).aggregate([("rank", "min")])["rank_min"]
    return order.take(ranks.combine_chunks())


def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first launch of each device and day in every batch."""
    for batch in batches:
        yield batch.take(_firsts(pa.Table.from_batches([batch])))


class FirstLaunches(StatefulProcessor):
    """Passes a launch if it precedes all earlier ones of its device and day.

    The devices of a bucket share one list, which a micro-batch reads and extends once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.firsts = handle.getListState("firsts", "packed binary")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        self.firsts.appendList([packed(initialState[FIRST_LAUNCH])])

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        launches = pa.Table.from_pandas(pd.concat(rows, ignore_index=True), preserve_index=False)
        known, n_known = unpacked(self.firsts.get()), 0
        if known is not None:
            n_known = len(known)
            known = known.append_column("log_date", pa.array([key[0]] * n_known, pa.string()))
            launches = pa.concat_tables([known, launches], promote_options="permissive")  # a known launch wins over an equal one
        firsts = _firsts(launches)
        launches = launches.take(firsts.filter(pc.greater_equal(firsts, n_known)))
        if len(launches):
            self.firsts.appendList([packed(launches.select(FIRST_LAUNCH))])
            yield launches.select(dau_table.STORED.fieldNames()).to_pandas()


def dau_upsert_job(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, since: str | None = None,
                   buckets: int = BUCKETS) -> StreamingQuery:
    """Launch topic -> first launch per (log_date, mid) from the first interval
    holding it -> the daily table.

    The stored launch of each key is keyed state, so a key is written again only
    when a launch of an earlier interval arrives late; the table's reader then
    takes the first. A new checkpoint starts from the rows of the table, from day
    `since` on if given, and a replay of the topic adds nothing to them.

    A day's devices are dealt over `buckets`, and a micro-batch reads those that it
    touches: take about a tenth of the devices for a live topic, and few for a
    history that is read in large batches. A checkpoint keeps its number."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dau_table.append(batch, table)

    launches = launch_stream(spark, source, max_files_per_trigger).withColumnRenamed("interval", "first_interval")
    firsts = launches.select(dau_table.STORED.fieldNames()).mapInArrow(reduced, dau_table.STORED)  # before any shuffle
    stored = dau_table.stored_rows(spark, table, since) if path_exists(spark, table) else spark.createDataFrame([], dau_table.STORED)
    bucket = F.pmod(F.xxhash64("mid"), F.lit(buckets))
    known = stored.select("log_date", bucket.alias("bucket"), *FIRST_LAUNCH)
    new = firsts.withColumn("bucket", bucket).groupBy("log_date", "bucket").transformWithStateInPandas(
        FirstLaunches(), dau_table.STORED, "Append", "None", initialState=known.groupBy("log_date", "bucket"))
    with rocksdb_state(spark):
        return (new.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or FIVE_SECONDS)).start())


def unseen_job(spark: SparkSession, source: str, table: str, checkpoint: str,
               trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each launch whose (log_date, mid) fell in no earlier interval.

    Launches of intervals later than the key's first stored one are dropped.
    Should an earlier interval arrive afterwards, its launches are stored too,
    and `read_unseen` leaves out those that they supersede."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("kafka_partition", "kafka_offset", *DAU_COLUMNS, "interval")
        keys = ["log_date", "mid"]
        known = batch.groupBy(*keys).agg(F.min("interval").alias("first"))
        if path_exists(spark, table):
            stored = spark.read.schema(UNSEEN).parquet(table).select(*keys, F.col("interval").alias("first"))
            # Partition pruning limits the read to the days of the batch.
            known = known.unionByName(stored.join(known.select(*keys), keys, "left_semi")).groupBy(*keys).agg(F.min("first").alias("first"))
        (rows.join(known, keys).where("interval = first").drop("first").distinct()
         .write.mode("append").partitionBy("log_date").parquet(table))

    return (launch_stream(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or FIVE_SECONDS)).start())


def read_unseen(spark: SparkSession, table: str) -> DataFrame:
    """The launches passed by `unseen_job`, each message once."""
    stored = spark.read.schema(UNSEEN).parquet(table)
    first = stored.groupBy("log_date", "mid").agg(F.min("interval").alias("first"))
    return (stored.join(first, ["log_date", "mid"]).where("interval = first")
            .select("kafka_partition", "kafka_offset", *DAU_COLUMNS).distinct())


def converging_job(spark: SparkSession, source: str, table: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the smallest launch seen so far per (log_date, mid), however late it arrives.

    Each micro-batch appends its smallest launch of every key; the current row of
    a key is the smallest one stored, and `dau_table.compact` removes the others."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dau_table.append(first_launch(batch).withColumn("first_interval", F.lit(0).cast("long")), table)

    return (launch_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or FIVE_SECONDS)).start())


def daily_devices_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each (log_date, mid) once, when first seen, across restarts.

    The state store keeps every pair it has emitted, as the output does."""
    launches = launch_stream(spark, source, max_files_per_trigger)
    return file_sink(launches.select("log_date", "mid").dropDuplicates(), out, checkpoint, trigger or FIVE_SECONDS)


def daily_table_job(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> list[StreamingQuery]:
    """The whole streaming DAU job: the daily table at `out`/table and the
    rejected launch messages at `out`/rejected, each with its checkpoint
    under `out`/_checkpoints."""
    ck = f"{out}/_checkpoints"
    return [dau_upsert_job(spark, source, f"{out}/table", f"{ck}/table", trigger,
                           max_files_per_trigger=max_files_per_trigger, buckets=buckets),
            quarantine_job(spark, source, f"{out}/rejected", f"{ck}/rejected", trigger,
                           max_files_per_trigger=max_files_per_trigger)]
