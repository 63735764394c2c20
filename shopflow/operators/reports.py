"""Reports over the daily active device table (one row per log_date and mid).

Each report filters on `log_date` first, so on a table partitioned by
`log_date` only the requested days are read."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def check_day(day: str) -> str:
    """Validate a `yyyy-MM-dd` date, raising ValueError for anything else."""
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"date must be yyyy-MM-dd, got {day!r}")
    dt.date.fromisoformat(day)
    return day


def previous_day(day: str) -> str:
    """The calendar day before `day` (leap days count)."""
    return (dt.date.fromisoformat(check_day(day)) - dt.timedelta(days=1)).isoformat()


def day_rows(daily: DataFrame, day: str) -> DataFrame:
    """All rows of one day."""
    return daily.where(F.col("log_date") == F.lit(check_day(day)))


def dau_total(daily: DataFrame, day: str) -> DataFrame:
    """One row: the day's number of daily active devices (0 when none)."""
    return day_rows(daily, day).agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly(daily: DataFrame, day: str) -> DataFrame:
    """The day's devices by hour of first launch; empty hours absent."""
    return day_rows(daily, day).groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def dau_hour_map(daily: DataFrame, day: str) -> DataFrame:
    """One row: map from hour to the day's first-launch count ({} when none)."""
    hourly = dau_hourly(daily, day)
    return hourly.agg(F.map_from_entries(F.collect_list(F.struct("log_hour", "dau"))).alias("hours"))


def dau_daily_series(daily: DataFrame) -> DataFrame:
    """Daily active devices of every date with data."""
    return daily.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly_series(daily: DataFrame) -> DataFrame:
    """First-launch counts by date and hour, for the whole history."""
    return daily.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def report_totals(daily: DataFrame, new_devices_row: DataFrame, day: str) -> DataFrame:
    """Two labelled rows: ('dau', 新增日活, count) and ('new_mid', 新增设备, count)."""
    dau = dau_total(daily, day).select(F.lit("dau").alias("id"), F.lit("新增日活").alias("name"),
                                       F.col("dau").cast("bigint").alias("value"))
    new = new_devices_row.select(F.lit("new_mid").alias("id"), F.lit("新增设备").alias("name"),
                                 F.col("new_mid").cast("bigint").alias("value"))
    return dau.unionByName(new)


def report_day_over_day(daily: DataFrame, day: str, report_id: str = "dau") -> DataFrame:
    """Hourly first-launch counts of `day` ('today') and the day before
    ('yesterday'), from one scan of both days. Unknown ids give no rows."""
    yesterday = previous_day(day)
    both = daily.where(F.col("log_date").isin(day, yesterday))
    if report_id != "dau":
        both = both.where(F.lit(False))
    period = F.when(F.col("log_date") == F.lit(day), F.lit("today")).otherwise(F.lit("yesterday"))
    return (both.groupBy(period.alias("period"), "log_hour")
            .agg(F.count(F.lit(1)).alias("dau")))


def preview(daily: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` rows by (log_date, mid): a repeatable preview. Spark keeps
    only the top `n` per task before merging, so this never sorts the table."""
    return daily.orderBy("log_date", "mid").limit(n)


def approx_daily_distinct(launches: DataFrame, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct `column` values per day with HyperLogLog++
    (relative standard deviation `rsd`); copies of a value add nothing."""
    rows = launches.where(F.col(column).isNotNull())
    return rows.groupBy("log_date").agg(F.approx_count_distinct(column, rsd).cast("double").alias(out))


def activity_report(daily: DataFrame, day: str | None = None) -> DataFrame:
    """Dashboard figures of every date in the daily table, or of `day` alone.

    log_date; dau, its devices; new_mid, those without a row on an earlier date;
    today and yesterday, devices by hour of their first launch that day and the
    day before (empty if that day has no rows). A given date without rows has
    counts of zero. Rows without a date are left out."""
    daily = daily.where(F.col("log_date").isNotNull())
    no_hours = F.create_map().cast("map<string,bigint>")
    recent = daily if day is None else daily.where(F.col("log_date").isin(previous_day(day), day))
    hours = (recent.groupBy("log_date", "log_hour").count().groupBy("log_date")
             .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("log_hour", "count")))).alias("hours"), F.sum("count").alias("dau")))
    first = (daily if day is None else daily.where(F.col("log_date") <= F.lit(day))).groupBy("mid").agg(F.min("log_date").alias("log_date"))
    new = first.groupBy("log_date").agg(F.count("*").alias("new_mid"))
    before = hours.select(F.date_add(F.to_date("log_date"), 1).cast("string").alias("log_date"), F.col("hours").alias("yesterday"))
    dates = hours.select("log_date") if day is None else daily.sparkSession.createDataFrame([(day,)], "log_date string")
    return (dates.join(hours, "log_date", "left").join(new, "log_date", "left").join(before, "log_date", "left")
            .select("log_date", F.coalesce("dau", F.lit(0)).alias("dau"), F.coalesce("new_mid", F.lit(0)).alias("new_mid"),
                    F.coalesce("hours", no_hours).alias("today"), F.coalesce("yesterday", no_hours).alias("yesterday")))
