"""Accounts: rings that share devices, and the coupon behind each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import align_down
from shopflow.functions.timefmt import DAY_MS
from shopflow.operators.alerts import COUPON
from shopflow.operators.components import connected_components
from shopflow.session import stored


def account_rings(uses: DataFrame) -> DataFrame:
    """Per account (uid) of `uses` (uid, mid): its ring, named by the ring's
    smallest device, and the ring's numbers of accounts and devices.

    Accounts and devices are nodes of one graph, told apart by a first letter
    that sorts devices first. Rows without an account link nothing."""
    links = uses.where("uid IS NOT NULL").select(F.concat(F.lit("a"), "mid").alias("a"), F.concat(F.lit("b"), "uid").alias("b"))
    nodes = connected_components(links).select(
        F.col("node").startswith("b").alias("is_account"), F.substr("node", F.lit(2)).alias("name"),
        F.substr("component", F.lit(2)).alias("ring"))
    sizes = nodes.groupBy("ring").agg(F.count_if("is_account").alias("n_accounts"), F.count_if(~F.col("is_account")).alias("n_devices"))
    return nodes.where("is_account").join(sizes, "ring").select(F.col("name").alias("uid"), "ring", "n_accounts", "n_devices")


def coupon_orders(orders: DataFrame, events: DataFrame, coupon_kind: str = COUPON) -> DataFrame:
    """Each order with the last coupon its account took at or before create_time.

    Orders and coupons are sorted together by (account, day), so a busy account
    is spread over its days. An order without a coupon earlier that day takes
    the last one of the days before, found among one row per account and day."""
    coupon = F.struct("ts", (-F.col("kafka_partition")).alias("p"), (-F.col("kafka_offset")).alias("o"), "mid", "item_id")
    taken = (events.where((F.col("event_id") == coupon_kind) & F.col("uid").isNotNull())
             .select("uid", F.col("ts").alias("at"), coupon.alias("coupon")))
    placed = orders.select(F.concat(F.lit("uid_"), "user_id").alias("uid"), F.unix_millis("create_time").alias("at"),
                           F.struct("id", "user_id", "create_time").alias("order"))
    # Stored because it is read twice: parsing the events again would cost more.
    both = stored(taken.unionByName(placed.where("uid IS NOT NULL"), allowMissingColumns=True)
                  .withColumn("day", align_down(F.col("at"), DAY_MS)), "coupon-orders")
    so_far = Window.partitionBy("uid", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (both.groupBy("uid", "day").agg(F.max("coupon").alias("coupon"))
               .select("uid", "day", F.max("coupon").over(days_before).alias("earlier")))
    found = (both.withColumn("coupon", F.max("coupon").over(so_far)).where("order IS NOT NULL")
             .join(earlier, ["uid", "day"]).select("order", F.coalesce("coupon", "earlier").alias("coupon")))
    unknown = placed.where("uid IS NULL").select("order", F.lit(None).cast(found.schema["coupon"].dataType).alias("coupon"))
    return found.unionByName(unknown).select("order.*", F.col("coupon.ts").alias("coupon_ts"), F.col("coupon.mid").alias("coupon_mid"),
                                             F.col("coupon.item_id").alias("coupon_item"))
