"""Daily activity: first launches, distinct devices and accounts, new devices.

Every per-key choice here is an aggregate (min of a struct, distinct), which
Spark computes partially before the shuffle. A device that launches very
often is therefore reduced to one row per map task before it is shuffled, so
hot devices do not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import nulls_last_key
from shopflow.schemas import DAU_COLUMNS

# Tie-breakers after ts when picking a device's first launch of a day.
TIE_BREAKERS = ["uid", "app_id", "area", "os", "channel", "log_type", "version"]


def first_launch(launches: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the launch with the smallest ts, ties
    broken by the other fields ascending with nulls last."""
    best = F.min(F.struct(F.col("ts"), *nulls_last_key(*TIE_BREAKERS), F.col("log_hour"))).alias("b")
    return (launches.groupBy("log_date", "mid").agg(best)
            .select("mid", *[F.col(f"b.{c}").alias(c) for c in TIE_BREAKERS],
                    F.col("b.ts").alias("ts"), "log_date", F.col("b.log_hour").alias("log_hour")))


def daily_devices(launches: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs."""
    return launches.select("log_date", "mid").distinct()


def daily_users(launches: DataFrame) -> DataFrame:
    """Distinct (log_date, uid) pairs of signed-in launches."""
    return launches.where(F.col("uid").isNotNull()).select("log_date", "uid").distinct()


def first_dates(launches: DataFrame, until: str | None = None) -> DataFrame:
    """Each device's first log_date. With `until`, only launches on or before
    it are read, which is enough to decide whether a device is new on `until`."""
    if until is not None:
        launches = launches.where(F.col("log_date") <= F.lit(until))
    return launches.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices_daily(launches: DataFrame) -> DataFrame:
    """Number of devices first seen on each date."""
    return (first_dates(launches).groupBy(F.col("first_date").alias("log_date"))
            .agg(F.count(F.lit(1)).alias("new_mid")))


def new_devices(launches: DataFrame, day: str) -> DataFrame:
    """One row: devices whose first launch falls on `day` (0 when none)."""
    return (first_dates(launches, until=day).where(F.col("first_date") == F.lit(day))
            .agg(F.count(F.lit(1)).alias("new_mid")))


def unseen_launches(launches: DataFrame, cutoff_ms: int, time_col: str = "broker_ms") -> DataFrame:
    """Launches at or after the cut-off whose (log_date, mid) was not seen
    before it. The seen set is a distinct key set joined with a left anti
    join; Spark broadcasts it only when its measured size allows."""
    seen = launches.where(F.col(time_col) < F.lit(cutoff_ms)).select("log_date", "mid").distinct()
    return (launches.where(F.col(time_col) >= F.lit(cutoff_ms))
            .join(seen, ["log_date", "mid"], "left_anti")
            .select("kafka_partition", "kafka_offset", "mid", "log_date", "ts"))


def dau_columns(df: DataFrame) -> DataFrame:
    """The 11 columns of the daily active device table, in order."""
    return df.select(*DAU_COLUMNS)


def retention(launches: DataFrame, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per cohort date (devices' first launch date): the cohort size and, for
    each offset k, how many of its devices launch again k days later.

    Daily device pairs are joined to first dates on mid; a device has one
    first date and at most one pair per day, so a very active device adds
    one row per active day, not per launch."""
    days = daily_devices(launches)
    first = first_dates(launches)
    gap = F.datediff(F.to_date("log_date"), F.to_date("first_date"))
    joined = days.join(first, "mid").select("first_date", "mid", gap.alias("gap"))
    return (joined.groupBy("first_date")
            .agg(F.count(F.when(F.col("gap") == 0, True)).alias("new_devices"),
                 *[F.count(F.when(F.col("gap") == k, True)).alias(f"returned_d{k}") for k in offsets]))


def event_funnel(launches: DataFrame, events: DataFrame,
                 stages: tuple[tuple[str, str], ...] = (("clicked", "clickItem"), ("carted", "addCart"),
                                                      ("couponed", "coupon"))) -> DataFrame:
    """Per day: distinct devices that launched, and that had an event of each
    stage's kind (exact, case-sensitive). Pairs are made distinct first, so
    the final per-day counts are plain sums over small rows."""
    kinds = {kind: name for name, kind in stages}
    launched = launches.select("log_date", "mid", F.lit("launched").alias("stage"))
    staged = events.where(F.col("event_id").isin(list(kinds))).select(
        "log_date", "mid",
        F.element_at(F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv]), F.col("event_id")).alias("stage"))
    pairs = launched.unionByName(staged).distinct()
    names = ["launched"] + [name for name, _ in stages]
    return pairs.groupBy("log_date").agg(
        *[F.count(F.when(F.col("stage") == n, True)).alias(n) for n in names])
