"""Accounts across devices, coupons and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import accounts
from shopflow.plans.logs import EVENT_TABLE_SQL, event_rows, launch_rows
from shopflow.plans.orders import CDC_ORDER_MERGE_SQL, merged_orders


def account_rings(spark: SparkSession, root: str) -> DataFrame:
    """Rings of accounts linked through the devices they launched or used the app on."""
    launches, events = launch_rows(spark, root, unique=False), event_rows(spark, root, unique=False)
    return accounts.account_rings(launches.select("uid", "mid").unionByName(events.select("uid", "mid")))


def coupon_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with the coupon its account took last before ordering."""
    return accounts.coupon_orders(merged_orders(spark, root), event_rows(spark, root, unique=False))


# ---- the same result in DuckDB SQL ---------------------------------------------

# The last coupon of the order's account up to its creation.
COUPON_ORDER_ATTRIBUTION_SQL = f"""
WITH orders AS ({CDC_ORDER_MERGE_SQL}),
coupons AS (SELECT * FROM ({EVENT_TABLE_SQL}) WHERE event_id = 'coupon')
SELECT id, user_id, create_time, c.ts AS coupon_ts, c.mid AS coupon_mid, c.item_id AS coupon_item
FROM orders LEFT JOIN coupons c ON c.uid = 'uid_' || user_id AND c.ts <= epoch_ms(create_time)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.ts DESC NULLS LAST, c.kafka_partition, c.kafka_offset) = 1"""
