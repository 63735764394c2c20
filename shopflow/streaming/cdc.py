"""Streaming order change capture: publish the after-image columns of every
newly inserted order row.

Entries arrive in log order. An entry repeating an earlier (log_file,
log_pos) is a redelivery and is ignored, even when its content differs.
Each micro-batch keeps the first delivery of each position in the batch,
drops positions published by earlier batches, and writes both its column
pairs and its positions into folders named by the batch id. A replayed
batch therefore recomputes the same rows and overwrites the same folders:
a restart resumes after the last committed entry with no loss or repeat.
The position log is partitioned by log_file, and a batch only reads the
binlog files it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.cdc import ORDER_TABLE, after_columns, first_deliveries, kept_inserts
from shopflow.schemas import CHANGE_ENTRY
from shopflow.sources.landing import stream_path
from shopflow.streaming.common import batch_sink, path_exists

COLUMN_PAIRS = ("log_file string, log_pos bigint, row_index int, col_index int, name string, "
                "value string, is_null boolean")
POSITIONS = "log_pos bigint, batch_id bigint, log_file string"


def new_entries_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                    store: Callable[[DataFrame, int], None], trigger: dict | None = None,
                    max_files_per_trigger: int | None = None, after: tuple[str, int] | None = None) -> StreamingQuery:
    """Pass each change entry to `store` once, with its batch id. `store` must
    overwrite what it wrote for the same id. `out`/positions logs the entries passed.

    With `after`, a (log_file, log_pos), only later entries are read: a job that lost its
    checkpoint goes on with new output after the `last_position` of the old one."""
    entries = stream_path(spark, source, CHANGE_ENTRY, max_files_per_trigger)
    if after:
        log_file, log_pos = map(F.lit, after)
        entries = entries.where((F.col("log_file") > log_file) | ((F.col("log_file") == log_file) & (F.col("log_pos") > log_pos)))
    seen_dir = f"{out}/positions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(batch).persist()
        try:
            # The binlog files one micro-batch touches: a handful of names, used to prune the read.
            files = [r[0] for r in firsts.select("log_file").distinct().collect()]
            if not files:
                return
            fresh = firsts
            if path_exists(spark, seen_dir):
                earlier = (spark.read.schema(POSITIONS).parquet(seen_dir)
                           .where(F.col("log_file").isin(files) & (F.col("batch_id") < F.lit(batch_id)))
                           .select("log_file", "log_pos"))
                fresh = firsts.join(earlier, ["log_file", "log_pos"], "left_anti")
            store(fresh, batch_id)
            (fresh.select("log_pos", F.lit(batch_id).cast("bigint").alias("batch_id"), "log_file")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", "log_file").parquet(seen_dir))
        finally:
            firsts.unpersist()

    return batch_sink(entries, write_batch, seen_dir, checkpoint, trigger)


def last_position(spark: SparkSession, out: str) -> tuple[str, int] | None:
    """(log_file, log_pos) of the latest entry that the job with output `out` has passed; None if there is none."""
    last = spark.read.schema(POSITIONS).parquet(f"{out}/positions").agg(F.max(F.struct("log_file", "log_pos")).alias("last")).first().last
    return last and tuple(last)


def capture_job(spark: SparkSession, source: str, out: str, checkpoint: str, table: str = ORDER_TABLE,
                trigger: dict | None = None, max_files_per_trigger: int | None = None,
                after: tuple[str, int] | None = None) -> StreamingQuery:
    """Change entries -> (log_file, log_pos, row_index, col_index, name,
    value, is_null) of each inserted row of `table`, at `out`/pairs."""
    def store(fresh: DataFrame, batch_id: int) -> None:
        pairs = after_columns(kept_inserts(fresh, table), ["log_file", "log_pos"])
        pairs.write.mode("overwrite").parquet(f"{out}/pairs/batch_id={batch_id}")

    return new_entries_job(spark, source, out, checkpoint, store, trigger, max_files_per_trigger, after)


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    """The column pairs written by `capture_job`."""
    return spark.read.parquet(f"{out}/pairs").select(*[c.split()[0] for c in COLUMN_PAIRS.split(", ")])
