"""Coupon-abuse alerts over the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import alerts
from shopflow.operators.parse import unique_rows
from shopflow.plans.logs import CAMPAIGN_EVENTS_SQL, EVENT_TABLE_SQL, event_rows


def _events(spark: SparkSession, root: str) -> DataFrame:
    # Replayed copies are removed later, when few columns are left.
    return event_rows(spark, root, unique=False)


def sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Every (message, 5-minute window sliding by 5 seconds) pair of valid events."""
    return alerts.sliding_window(unique_rows(_events(spark, root), "mid", "ts"))


def coupon_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per device and window: coupon accounts and items, counts and the suppressed flag."""
    return alerts.coupon_profile(_events(spark, root))


def coupon_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Coupon-abuse alerts: windows with 3+ coupon accounts and no other activity."""
    return alerts.coupon_alerts(_events(spark, root))


def coupon_alerts_click_suppressed(spark: SparkSession, root: str) -> DataFrame:
    """Coupon alerts where only clickItem events suppress."""
    return alerts.coupon_alerts(_events(spark, root), suppress_kinds=["clickItem"])


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each device's runs of consecutive alert windows merged into incidents."""
    return alerts.alert_incidents(coupon_alerts(spark, root))


def coupon_alerts_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that took coupons on 3+ devices within 5 minutes, on the event
    topic's usual and campaign partitions."""
    # The table is part of a message's identity.
    parts = [event_rows(spark, root, unique=False, table=t).withColumn("kafka_partition", F.struct(F.lit(t), "kafka_partition"))
             for t in ("event_msgs", "campaign_msgs")]
    return alerts.alerts_by_account(parts[0].unionByName(parts[1]))


# ---- the same results in DuckDB SQL --------------------------------------------

_WINDOWED = f"""
SELECT e.*, unnest(range(ts - (ts % 5000) - 295000, ts - (ts % 5000) + 1, 5000)) AS window_start
FROM ({EVENT_TABLE_SQL}) e"""

# Every (message, window) pair.
SLIDING_WINDOW_SQL = f"""
SELECT kafka_partition, kafka_offset, mid, window_start, window_start + 300000 AS window_end FROM ({_WINDOWED})"""


def _profile_sql(suppress: str) -> str:
    return f"""
SELECT mid, window_start, window_start + 300000 AS window_end,
       coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon'))), []::VARCHAR[]) AS coupon_uids,
       coalesce(list_sort(list_distinct(list(item_id) FILTER (WHERE event_id = 'coupon'))), []::VARCHAR[]) AS coupon_items,
       count(*) AS n_events,
       count(*) FILTER (WHERE event_id = 'coupon') AS n_coupons,
       bool_or({suppress}) AS suppressed
FROM ({_WINDOWED}) GROUP BY mid, window_start"""


def _alerts_sql(profile: str) -> str:
    return f"""
SELECT mid, coupon_uids AS uids, coupon_items AS item_ids,
       list_transform(range(n_coupons), lambda x: 'coupon') AS events, window_start, window_end AS ts
FROM ({profile}) WHERE NOT suppressed AND len(coupon_uids) >= 3"""


# Device-window summaries; any non-coupon kind (null included) suppresses.
COUPON_PROFILE_SQL = _profile_sql("event_id IS DISTINCT FROM 'coupon'")
# Alerts: unsuppressed windows with three or more coupon accounts.
COUPON_ALERTS_SQL = _alerts_sql(COUPON_PROFILE_SQL)
# Alerts where only clickItem events suppress.
COUPON_ALERTS_CLICK_SUPPRESSED_SQL = _alerts_sql(_profile_sql("coalesce(event_id = 'clickItem', false)"))
# Runs of consecutive alert windows per device.
ALERT_INCIDENTS_SQL = f"""
SELECT mid, min(window_start) AS first_window_start, max(ts) AS last_window_end, count(*) AS n_windows,
       list_sort(list_distinct(flatten(list(uids)))) AS uids
FROM (SELECT *, window_start - 5000 * row_number() OVER (PARTITION BY mid ORDER BY window_start) AS island
      FROM ({COUPON_ALERTS_SQL}))
GROUP BY mid, island"""

# Windows in which an account took coupons on three or more devices.
COUPON_ALERTS_BY_ACCOUNT_SQL = f"""
SELECT uid, list_sort(list(DISTINCT mid)) AS mids,
       coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE item_id IS NOT NULL)), []::VARCHAR[]) AS item_ids,
       count(*) AS n_coupons, window_start, window_start + 300000 AS ts
FROM (SELECT *, unnest(range(ts - (ts % 5000) - 295000, ts - (ts % 5000) + 1, 5000)) AS window_start
      FROM (({EVENT_TABLE_SQL}) UNION ALL ({CAMPAIGN_EVENTS_SQL})) WHERE event_id = 'coupon' AND uid IS NOT NULL)
GROUP BY uid, window_start HAVING count(DISTINCT mid) >= 3"""
