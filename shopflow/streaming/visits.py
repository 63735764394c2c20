"""Continuous visits from the launch and event topics.

A micro-batch stores its records and computes the hours of devices that they
touch anew, as those hours' latest version. Late records thereby lengthen or
join visits, and copies or a repeated micro-batch change nothing."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import visits
from shopflow.operators.parse import event_table, startup_table
from shopflow.sources.topics import message_stream
from shopflow.streaming.common import batch_sink
from shopflow.streaming.quarantine import quarantine_job

RECORDS = "is_launch boolean, kafka_partition int, kafka_offset bigint, mid string, uid string, ts bigint, day string"
SHARE = 500_000  # rows of one task
PARTS = ("mid string, hour bigint, part_start bigint, uid string, part_end bigint, n_launches bigint, n_events bigint, "
         "version bigint")


def in_shares(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """`rows` dealt by `keys` so that a task's share, and thus its memory, doesn't grow with `size`, the number of rows."""
    shares = ceil(size / SHARE)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(shares, *keys) if shares > usual else rows


def visit_table_job(spark: SparkSession, launches: str, events: str, out: str, checkpoint: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None, gap_ms: int = visits.GAP_MS) -> StreamingQuery:
    """Both topics -> records at `out`/records, by micro-batch and day, and parts of visits at `out`/parts."""
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def records(source: str, parse, is_launch: bool) -> DataFrame:
        rows = parse(message_stream(spark, source, max_files_per_trigger), unique=False)
        # Timestamps outside the range of dates have no day.
        return rows.select(F.lit(is_launch).alias("is_launch"), "*", F.coalesce("log_date", F.lit("none")).alias("day")).select(columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A folder for each micro-batch gives its records back without parsing them again.
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{out}/records/batch={batch_id}")
        new = spark.read.schema(RECORDS).parquet(f"{out}/records/batch={batch_id}")
        days = [row.day for row in new.select("day").distinct().collect()]
        stored = spark.read.schema(RECORDS).parquet(f"{out}/records").select(columns).where(F.col("day").isin(days))
        size = stored.count()
        stored = in_shares(stored.withColumn("hour", visits.record_hour()), size, "mid", "hour")
        touched = in_shares(new.select("mid", visits.record_hour().alias("hour")), size, "mid", "hour").distinct()
        known = stored.join(touched, ["mid", "hour"], "left_semi").distinct()
        visits.hourly_parts(known, gap_ms).write.mode("overwrite").parquet(f"{out}/parts/version={batch_id}")

    both = records(launches, startup_table, True).unionByName(records(events, event_table, False))
    return batch_sink(both, write_batch, out, checkpoint, trigger)


def read_visits(spark: SparkSession, out: str, gap_ms: int = visits.GAP_MS) -> DataFrame:
    """The current visits, from the latest version of each device's hours."""
    parts = spark.read.schema(PARTS).parquet(f"{out}/parts")
    parts = in_shares(parts, parts.count(), "mid")
    latest = parts.groupBy("mid", "hour").agg(F.max("version").alias("version"))
    return visits.visits(parts.join(latest, ["mid", "hour", "version"], "left_semi"), gap_ms)


def visit_job(spark: SparkSession, launches: str, events: str, out: str, trigger: dict | None = None,
              max_files_per_trigger: int | None = None, gap_ms: int = visits.GAP_MS) -> list[StreamingQuery]:
    """The whole visit job: visits at `out`/visits and the rejected messages of
    each topic at `out`/rejected. `launches` and `events` are landed topics or
    Kafka topics (see `sources.topics.message_stream`)."""
    ck = f"{out}/_checkpoints"
    rejects = [quarantine_job(spark, source, f"{out}/rejected/{name}", f"{ck}/rejected-{name}", trigger, max_files_per_trigger)
               for name, source in (("launches", launches), ("events", events))]
    return [visit_table_job(spark, launches, events, f"{out}/visits", f"{ck}/visits", trigger, max_files_per_trigger, gap_ms), *rejects]
