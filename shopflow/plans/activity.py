"""Daily active devices: the daily table, distinct sets, series and reports.

The daily table holds each device's first launch of each UTC day. The
date-parameterised reports filter on log_date; Catalyst pushes that filter
below the first-launch aggregate, so only that day's launches are grouped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import activity, periods, reports
from shopflow.plans.logs import EVENT_TABLE_SQL, LAUNCHES_WITH_BROKER_SQL, STARTUP_TABLE_SQL, event_rows, launch_rows
from shopflow.session import run_folder, stored
from shopflow.sinks import dau_table, device_days, seen_devices
from shopflow.sources.landing import landed_path

DEFAULT_DAY = "2026-03-03"
DEFAULT_CUTOFF = "2026-03-09T00:00:00Z"


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    """First launch per (log_date, mid). Replayed copies need no removal
    here: a copy can never change which launch comes first."""
    return activity.first_launch(launch_rows(spark, root, unique=False))


def first_launch(spark: SparkSession, root: str) -> DataFrame:
    """The daily active device table: each device's first launch of each UTC day."""
    return daily_table(spark, root)


def daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (log_date, mid) pairs of valid launches."""
    return activity.daily_devices(launch_rows(spark, root, unique=False))


def daily_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (log_date, uid) pairs of signed-in launches."""
    return activity.daily_users(launch_rows(spark, root, unique=False))


def dau_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices for every date with launches."""
    return reports.dau_daily_series(daily_devices(spark, root))


def dau_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """First-launch counts by date and UTC hour for the whole history."""
    return reports.dau_hourly_series(daily_table(spark, root))


def new_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    """Number of devices first seen on each date."""
    return activity.new_devices_daily(launch_rows(spark, root, unique=False))


def new_devices(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One row: devices whose first launch ever falls on `day`."""
    return activity.new_devices(launch_rows(spark, root, unique=False), reports.check_day(day))


def dau_total(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One row: daily active devices of `day` (0 when none)."""
    return reports.dau_total(daily_table(spark, root), day)


def dau_hourly(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices of `day` by hour of first launch."""
    return reports.dau_hourly(daily_table(spark, root), day)


def dau_hour_map(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One row: map from hour to first-launch count on `day` ({} when none)."""
    return reports.dau_hour_map(daily_table(spark, root), day)


def scan_dau_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All daily-table rows of `day`."""
    return reports.day_rows(daily_table(spark, root), day)


def report_totals(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Headline rows for `day`: daily active devices and new devices."""
    return reports.report_totals(daily_table(spark, root), new_devices(spark, root, day), day)


def report_day_over_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, report_id: str = "dau") -> DataFrame:
    """Hourly first-launch counts of `day` and of the day before."""
    return reports.report_day_over_day(daily_table(spark, root), day, report_id)


def sink_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first `n` daily-table rows by (log_date, mid), the same on every run."""
    return reports.preview(daily_table(spark, root), n)


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct devices per day."""
    return reports.approx_daily_distinct(launch_rows(spark, root, unique=False), "mid", "devices_est")


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct signed-in accounts per day."""
    return reports.approx_daily_distinct(launch_rows(spark, root, unique=False), "uid", "users_est")


def dau_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort date: new devices and how many launch again 1 and 7 days later."""
    return activity.retention(launch_rows(spark, root, unique=False))


def event_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: devices that launched, clicked, added to cart and took a coupon."""
    return activity.event_funnel(launch_rows(spark, root, unique=False), event_rows(spark, root, unique=False))


def cutoff_ms(cutoff: str) -> int:
    """Epoch ms of an ISO-8601 instant such as 2026-03-09T00:00:00Z."""
    return int(dt.datetime.fromisoformat(cutoff.replace("Z", "+00:00")).timestamp() * 1000)


def unseen_launches(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Launches at or after `cutoff` of (log_date, mid) keys not seen before it."""
    launches = launch_rows(spark, root, unique=True, with_broker_time=True)
    return activity.unseen_launches(launches, cutoff_ms(cutoff))


def unseen_launches_job(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, buckets: int = 200) -> DataFrame:
    """The same launches, compared with a stored table of the keys seen before `cutoff`."""
    launches = launch_rows(spark, root, unique=False, with_broker_time=True)
    path = run_folder(spark, "seen_devices")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    seen_devices.add_seen(launches.where(F.col("broker_ms") < cutoff_ms(cutoff)), table, path, buckets)
    later = launch_rows(spark, root, unique=True, with_broker_time=True).where(F.col("broker_ms") >= cutoff_ms(cutoff))
    return seen_devices.unseen(spark, later, table).select("kafka_partition", "kafka_offset", "mid", "log_date", "ts")


# ---- the same results in DuckDB SQL --------------------------------------------

_TIES = "ts, uid NULLS LAST, app_id NULLS LAST, area NULLS LAST, os NULLS LAST, channel NULLS LAST, " \
        "log_type NULLS LAST, version NULLS LAST"
_DAU_COLS = "mid, uid, app_id, area, os, channel, log_type, version, ts, log_date, log_hour"

# First launch per device and day.
FIRST_LAUNCH_SQL = f"""
SELECT {_DAU_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY {_TIES}) AS rn
  FROM ({STARTUP_TABLE_SQL})) WHERE rn = 1"""

DAILY_DEVICES_SQL = f"SELECT DISTINCT log_date, mid FROM ({STARTUP_TABLE_SQL})"
DAILY_USERS_SQL = f"SELECT DISTINCT log_date, uid FROM ({STARTUP_TABLE_SQL}) WHERE uid IS NOT NULL"
DAU_DAILY_SERIES_SQL = f"SELECT log_date, count(*) AS dau FROM ({FIRST_LAUNCH_SQL}) GROUP BY log_date"
DAU_HOURLY_SERIES_SQL = f"SELECT log_date, log_hour, count(*) AS dau FROM ({FIRST_LAUNCH_SQL}) GROUP BY ALL"
NEW_DEVICES_DAILY_SQL = f"""
SELECT first_date AS log_date, count(*) AS new_mid
FROM (SELECT mid, min(log_date) AS first_date FROM ({STARTUP_TABLE_SQL}) GROUP BY mid) GROUP BY first_date"""


def _for_day(sql: str, day: str = DEFAULT_DAY) -> str:
    return sql.replace("{day}", day)


NEW_DEVICES_SQL = _for_day(f"""
SELECT count(*) AS new_mid
FROM (SELECT mid, min(log_date) AS first_date FROM ({STARTUP_TABLE_SQL}) GROUP BY mid)
WHERE first_date = '{{day}}'""")
DAU_TOTAL_SQL = _for_day(f"SELECT count(*) AS dau FROM ({FIRST_LAUNCH_SQL}) WHERE log_date = '{{day}}'")
DAU_HOURLY_SQL = _for_day(
    f"SELECT log_hour, count(*) AS dau FROM ({FIRST_LAUNCH_SQL}) WHERE log_date = '{{day}}' GROUP BY log_hour")
SCAN_DAU_DAY_SQL = _for_day(f"SELECT * FROM ({FIRST_LAUNCH_SQL}) WHERE log_date = '{{day}}'")
REPORT_TOTALS_SQL = f"""
SELECT 'dau' AS id, '新增日活' AS name, dau AS value FROM ({DAU_TOTAL_SQL})
UNION ALL
SELECT 'new_mid', '新增设备', new_mid FROM ({NEW_DEVICES_SQL})"""
REPORT_DAY_OVER_DAY_SQL = _for_day(f"""
SELECT CASE WHEN log_date = '{{day}}' THEN 'today' ELSE 'yesterday' END AS period, log_hour, count(*) AS dau
FROM ({FIRST_LAUNCH_SQL})
WHERE log_date IN ('{{day}}', strftime(DATE '{{day}}' - INTERVAL 1 DAY, '%Y-%m-%d'))
GROUP BY ALL""")
SINK_PREVIEW_SQL = f"SELECT * FROM ({FIRST_LAUNCH_SQL}) ORDER BY log_date, mid LIMIT 10"
UNSEEN_LAUNCHES_SQL = f"""
WITH l AS ({LAUNCHES_WITH_BROKER_SQL}),
seen AS (SELECT DISTINCT log_date, mid FROM l WHERE broker_ms < epoch_ms(TIMESTAMPTZ '2026-03-09 00:00:00+00'))
SELECT kafka_partition, kafka_offset, mid, log_date, ts FROM l
WHERE broker_ms >= epoch_ms(TIMESTAMPTZ '2026-03-09 00:00:00+00')
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = l.log_date AND s.mid = l.mid)"""


def dau_batch_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Runs the backfill job into a fresh table and reads the table back."""
    out = run_folder(spark, "dau_backfill")
    table = f"{out}/table"
    dau_table.backfill_from_topic(spark, landed_path(root, "startup_msgs"), table, f"{out}/rejected")
    return dau_table.read_table(spark, table)


def report_from_table(spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
    """The activity report of a stored daily table, written by a stream or a backfill."""
    return reports.activity_report(dau_table.read_table(spark, table), day)


def activity_report_job(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Builds the daily table from the launch topic, then reports from that table alone."""
    table = f"{run_folder(spark, 'activity_report')}/table"
    dau_table.backfill_from_topic(spark, landed_path(root, "startup_msgs"), table)
    return report_from_table(spark, table, day)


# Cohort size and devices launching again 1 and 7 days after their first date.
DAU_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT log_date, mid FROM ({STARTUP_TABLE_SQL})),
f AS (SELECT mid, min(log_date) AS first_date FROM d GROUP BY mid),
j AS (SELECT f.first_date, CAST(d.log_date AS DATE) - CAST(f.first_date AS DATE) AS gap FROM d JOIN f USING (mid))
SELECT first_date, count(*) FILTER (WHERE gap = 0) AS new_devices,
       count(*) FILTER (WHERE gap = 1) AS returned_d1, count(*) FILTER (WHERE gap = 7) AS returned_d7
FROM j GROUP BY first_date"""
# Distinct devices per day that launched, clicked an item, added to cart and took a coupon.
EVENT_FUNNEL_DAILY_SQL = f"""
WITH p AS (
  SELECT DISTINCT log_date, mid, 'launched' AS stage FROM ({STARTUP_TABLE_SQL})
  UNION
  SELECT DISTINCT log_date, mid, CASE event_id WHEN 'clickItem' THEN 'clicked' WHEN 'addCart' THEN 'carted'
                                     ELSE 'couponed' END
  FROM ({EVENT_TABLE_SQL}) WHERE event_id IN ('clickItem', 'addCart', 'coupon'))
SELECT log_date, count(*) FILTER (WHERE stage = 'launched') AS launched,
       count(*) FILTER (WHERE stage = 'clicked') AS clicked, count(*) FILTER (WHERE stage = 'carted') AS carted,
       count(*) FILTER (WHERE stage = 'couponed') AS couponed
FROM p GROUP BY log_date"""


def active_periods_job(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Active devices by day, week and month, or from `first` to `last`, counted from stored daily sets of devices."""
    table = run_folder(spark, "device_days")
    device_days.load_days(daily_devices(spark, root), table)
    sets = device_days.read_days(spark, table)
    return periods.active_between(sets, first, last) if first or last else periods.active_periods(sets)


def approx_returning_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated accounts active on both of any two days, from a stored sketch of each day's accounts."""
    return periods.returning_users(stored(periods.account_sketches(daily_users(spark, root)), "account_sketches"))


# Distinct devices by day, week from Monday and month.
ACTIVE_PERIODS_SQL = f"""
SELECT period, strftime(date_trunc(period, CAST(log_date AS DATE)), '%Y-%m-%d') AS period_start, count(DISTINCT mid) AS devices
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM ({DAILY_DEVICES_SQL})) GROUP BY ALL"""

# Exact accounts active on both of two days, and on either.
RETURNING_USERS_SQL = f"""
WITH d AS ({DAILY_USERS_SQL}), n AS (SELECT log_date, count(*) AS n FROM d GROUP BY log_date)
SELECT a.log_date AS first_date, b.log_date AS second_date, coalesce(users, 0) AS users, a.n + b.n - coalesce(users, 0) AS either
FROM n a JOIN n b ON a.log_date < b.log_date
LEFT JOIN (SELECT x.log_date AS first_date, y.log_date AS second_date, count(*) AS users FROM d x JOIN d y USING (uid) GROUP BY ALL) u
  ON u.first_date = a.log_date AND u.second_date = b.log_date"""
