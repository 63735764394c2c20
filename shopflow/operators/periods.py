"""Active devices and returning accounts over any days, from small daily summaries.

Devices get numbers of their own, so a day's devices are a set of bitmaps: exact,
and united by OR. Accounts are kept as theta sketches, which can be intersected. Neither
needs the launches once a day is summarised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 16  # 2**16 hashes in a day's sketch: half a megabyte, and errors of about 0.2 % of both days' accounts


def device_sets(days: DataFrame, numbers: DataFrame) -> DataFrame:
    """(log_date, bucket, devices): bitmaps of the devices in `days` (log_date, mid), by their `numbers` (mid, number)."""
    numbered = days.join(numbers, "mid")
    return (numbered.groupBy("log_date", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("devices")))


def _devices(sets: DataFrame, *period: str) -> DataFrame:
    united = sets.groupBy(*period, "bucket").agg(F.bitmap_or_agg("devices").alias("devices"))
    return united.groupBy(*period).agg(F.coalesce(F.sum(F.bitmap_count("devices")), F.lit(0)).alias("devices"))


def active_periods(sets: DataFrame) -> DataFrame:
    """(period, period_start, devices) of every day, week from Monday, and month with a stored day."""
    day = F.col("log_date").cast("date")
    starts = [F.struct(F.lit(unit).alias("period"), F.trunc(day, unit).cast("string").alias("period_start")) for unit in ("week", "month")]
    days = F.struct(F.lit("day").alias("period"), F.col("log_date").alias("period_start"))
    return _devices(sets.select("bucket", "devices", F.inline(F.array(days, *starts))), "period", "period_start")


def active_between(sets: DataFrame, first: str, last: str) -> DataFrame:
    """One row: the devices active on any day from `first` to `last`, both included."""
    if dt.date.fromisoformat(first) > dt.date.fromisoformat(last):
        raise ValueError("the first date is after the last")
    return _devices(sets.where(F.col("log_date").between(first, last))).select(F.lit("range").alias("period"), F.lit(first).alias("period_start"), "devices")


def account_sketches(users: DataFrame) -> DataFrame:
    """(log_date, accounts): a sketch of each day's accounts in `users` (log_date, uid)."""
    return users.groupBy("log_date").agg(F.theta_sketch_agg("uid", SKETCH_BITS).alias("accounts"))


def returning_users(sketches: DataFrame) -> DataFrame:
    """(first_date, second_date, users_est) for every pair of days: estimated accounts active on both."""
    first = sketches.select(F.col("log_date").alias("first_date"), F.col("accounts").alias("first_accounts"))
    second = sketches.select(F.col("log_date").alias("second_date"), F.col("accounts").alias("second_accounts"))
    both = F.theta_sketch_estimate(F.theta_intersection("first_accounts", "second_accounts")).cast("double")
    return first.join(second, F.col("first_date") < F.col("second_date")).select("first_date", "second_date", both.alias("users_est"))
