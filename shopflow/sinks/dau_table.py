"""The daily active device table: Parquet, partitioned by log_date.

Streaming jobs, backfills and reports share it. A stored row is a device's first
launch of a day as one writer saw it, with the broker interval it came in. The
row of a key is the one with the smallest (interval, ts, tie-breakers), so
appending is safe in any order and any number of times: a replay adds equal rows
and a late batch can only restore what the first interval held. Backfilled rows
precede all others. `compact` reduces the files to one row for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import nulls_last_key
from shopflow.operators.activity import TIE_BREAKERS, first_launch
from shopflow.operators.parse import rejected_messages, startup_table
from shopflow.schemas import DAU_COLUMNS, DAU_TABLE
from shopflow.session import run_folder

STORED = T.StructType([*DAU_TABLE.fields, T.StructField("first_interval", T.LongType())])
BACKFILLED = -1


def first_by_interval(launches: DataFrame, interval: str = "first_interval") -> DataFrame:
    """One row per (log_date, mid): the first launch of the smallest interval."""
    best = F.min(F.struct(F.col(interval), F.col("ts"), *nulls_last_key(*TIE_BREAKERS), F.col("log_hour"))).alias("b")
    return (launches.groupBy("log_date", "mid").agg(best)
            .select("mid", *[F.col(f"b.{c}").alias(c) for c in TIE_BREAKERS], F.col("b.ts").alias("ts"), "log_date",
                    F.col("b.log_hour").alias("log_hour"), F.col(f"b.{interval}").alias("first_interval")))


def append(rows: DataFrame, table: str) -> None:
    """Add first launches to the table; `rows` has the columns of STORED."""
    rows.select(STORED.fieldNames()).write.mode("append").partitionBy("log_date").parquet(table)


def _replace_days(rows: DataFrame, table: str) -> None:
    # Rebalancing gives a large day several tasks and files, and small days few.
    (rows.select(STORED.fieldNames()).hint("rebalance", "log_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(table))


def backfill(launches: DataFrame, table: str) -> None:
    """Rebuild the days present in `launches`: each of those log_date
    partitions is replaced by the day's first launches (dynamic partition
    overwrite); other days are left untouched. Rerunning on the same input
    rewrites the same rows, so the table ends up identical."""
    _replace_days(first_launch(launches).withColumn("first_interval", F.lit(BACKFILLED).cast("long")), table)


def backfill_from_topic(spark: SparkSession, messages_path: str, table: str, rejects: str | None = None) -> None:
    """Batch job: parse the landed launch topic and rebuild the days it
    covers; with `rejects`, the messages that give no launch row are written
    there with their reason (replaced on rerun)."""
    msgs = spark.read.parquet(messages_path).select("topic", "kafka_partition", "kafka_offset", "value")
    backfill(startup_table(msgs, unique=False), table)
    if rejects:
        rejected_messages(msgs).write.mode("overwrite").parquet(rejects)


def stored_rows(spark: SparkSession, table: str, since: str | None = None) -> DataFrame:
    """One row per (log_date, mid) with its interval, from day `since` on if given."""
    rows = spark.read.schema(STORED).parquet(table)
    return first_by_interval(rows.where(F.col("log_date") >= F.lit(since)) if since else rows)


def compact(spark: SparkSession, table: str, since: str | None = None) -> None:
    """Store each key of the table once, from day `since` on if given.

    No other job may write to these days meanwhile. The new rows are written to
    the shared checkpoint folder first, so a run that stops halfway can be repeated."""
    staged = run_folder(spark, "compact")
    stored_rows(spark, table, since).write.parquet(staged)
    _replace_days(spark.read.schema(STORED).parquet(staged), table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The daily table, one row per (log_date, mid); a filter on log_date reads only those days."""
    return stored_rows(spark, table).select(*DAU_COLUMNS)
