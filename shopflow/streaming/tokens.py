"""Streaming token counts and line copies over a line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import split_keep_inner
from shopflow.schemas import TEXT_LINE
from shopflow.sources.landing import stream_path
from shopflow.streaming.common import FIVE_SECONDS, batch_sink, file_sink


def landed_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line stream from a landed line table (line_id, arrived_at, line)."""
    return stream_path(spark, source, TEXT_LINE, max_files_per_trigger)


def running_count_job(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                      separator: str = ",", trigger: dict | None = None, fold_every: int = 100) -> StreamingQuery:
    """Running total per token; keys never expire.

    A micro-batch stores only the totals that it changed. After every `fold_every`
    batches their totals are folded into one table. Folders are used in turn, and one
    is written again only when a fold holds its totals, so there are never more than
    2 * `fold_every` + 2. Totals only grow: `latest_totals` takes each token's largest,
    whatever a repeated batch wrote before. Keep `fold_every` for as long as `out` is used."""
    counts = (lines.select(F.explode(split_keep_inner(F.col("line"), separator)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cycle, step = divmod(batch_id, fold_every)
        slots = [f"{out}/slot={cycle % 2 * fold_every + i}" for i in range(fold_every)]
        batch.write.mode("overwrite").parquet(slots[step])
        if step == fold_every - 1:
            folds = [f"{out}/slot={2 * fold_every + i}" for i in range(2)]
            earlier = [folds[1 - cycle % 2]] if cycle else []
            _largest_totals(spark, *slots, *earlier).write.mode("overwrite").parquet(folds[cycle % 2])

    return batch_sink(counts, write_batch, out, checkpoint, trigger, "update")


def _largest_totals(spark: SparkSession, *folders: str) -> DataFrame:
    # A folder that is being written again while it is read holds nothing that others lack.
    stored = spark.read.schema("word string, count bigint").option("ignoreMissingFiles", "true").parquet(*folders)
    return stored.groupBy("word").agg(F.max("count").alias("count"))


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals written by `running_count_job`."""
    return _largest_totals(spark, out)


def batch_count_job(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                    interval: str = "5 seconds", separator: str = " ", trigger: dict | None = None) -> StreamingQuery:
    """Token counts per arrival interval; counts never carry over between
    intervals. A micro-batch stores the counts of its own lines in a folder named
    by its id, which a repeated batch rewrites; `interval_counts` adds them up,
    so a line counts however late it is read."""
    tokens = lines.select(F.window("arrived_at", interval)["start"].alias("batch_start"),
                          F.explode(split_keep_inner(F.col("line"), separator)).alias("word"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("batch_start", "word").agg(F.count("*").alias("count"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    return batch_sink(tokens, write_batch, out, checkpoint, trigger)


def interval_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts per (batch_start, word) written by `batch_count_job`."""
    stored = spark.read.schema("batch_start timestamp, word string, count bigint").parquet(out)
    return stored.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def line_copy_job(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Copies each streamed line once into a table (column value)."""
    return file_sink(lines.select(F.col("line").alias("value")), out, checkpoint, trigger or FIVE_SECONDS)
