"""Visits: a device's launches and events without a pause above a given gap.

Records are first joined within each device's hours, then the results across
hours. The second step sorts a row per hour, pause and account instead of all of
a device's records, so a device that never pauses is still spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 1_800_000


def _begins(start: Column, last_end: Column, gap_ms: int) -> Column:
    """`start` where a visit begins, else null. Times too far apart to subtract are far enough."""
    return F.when(F.coalesce(F.try_subtract(start, last_end) > gap_ms, F.lit(True)), start)


def record_hour() -> Column:
    return F.expr(f"ts div {3_600_000}")


def hourly_parts(records: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Parts of visits from records (mid, uid, ts, is_launch): per (mid, hour,
    part_start, uid) the last ts and the numbers of launches and events."""
    in_hour = Window.partitionBy("mid", "hour").orderBy("ts")
    marked = (records.withColumn("hour", record_hour())
              .withColumn("begins", _begins(F.col("ts"), F.lag("ts").over(in_hour), gap_ms))
              .withColumn("part_start", F.max("begins").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))))
    return marked.groupBy("mid", "hour", "part_start", "uid").agg(
        F.max("ts").alias("part_end"), F.count_if("is_launch").alias("n_launches"), F.count_if(~F.col("is_launch")).alias("n_events"))


def visits(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per visit from the parts of all hours."""
    in_order = Window.partitionBy("mid").orderBy("part_start")
    last_end = F.max("part_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = (parts.withColumn("begins", _begins(F.col("part_start"), last_end, gap_ms))
              .withColumn("visit_start", F.max("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return marked.groupBy("mid", "visit_start").agg(
        F.max("part_end").alias("visit_end"), F.sum("n_launches").alias("n_launches"), F.sum("n_events").alias("n_events"),
        F.count_distinct("uid").alias("n_uids"))
