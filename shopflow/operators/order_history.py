"""The orders table over time: every version of each order, and the orders in
each status at the end of each day.

Both take the snapshot as an order's first state and the change log's rows as
the next ones. An order's changes are sorted within Spark's windows, which spill
to disk, so no order's history has to fit in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import utc_date_text
from shopflow.operators.cdc import ORDER_TABLE, order_changes
from shopflow.schemas import ORDER_COLUMNS


def order_states(snapshot: DataFrame, entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """The changes of the log, preceded by the snapshot's orders with null `pos` and `execute_time`."""
    changes = order_changes(entries, table)
    loaded = snapshot.select(F.col("id").alias("op_id"), F.lit(None).cast(changes.schema["pos"].dataType).alias("pos"),
                             F.lit(None).cast("timestamp").alias("execute_time"),
                             F.struct(F.lit(False).alias("deleted"), *[n for n, _ in ORDER_COLUMNS]).alias("op"))
    return loaded.unionByName(changes)


def order_versions(snapshot: DataFrame, entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """One row per version of each order: its columns, `version` counted from 1,
    and the times of the entries that made it and ended it. `valid_from` is null
    for snapshot orders, `valid_to` for current versions."""
    in_order = Window.partitionBy("op_id").orderBy("pos")
    made = F.count(F.when(~F.col("op.deleted"), True)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    states = order_states(snapshot, entries, table).select(
        "op", made.cast("int").alias("version"), F.col("execute_time").alias("valid_from"),
        F.lead("execute_time").over(in_order).alias("valid_to"))
    return states.where(~F.col("op.deleted")).select(*[f"op.{n}" for n, _ in ORDER_COLUMNS], "version", "valid_from", "valid_to")


def orders_by_status_daily(snapshot: DataFrame, entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """Orders in each status at the end of each day on which the log has any entry.

    A state holds from its day until the first day that has a change further on
    in the log. Each state therefore adds one to its status on one day and takes
    it back on another, and running totals of these steps give the counts: the
    orders aren't repeated for every day."""
    day = F.to_date(utc_date_text(F.unix_millis("execute_time")))
    days = entries.select(day.alias("day")).distinct()
    first, last = days.select(F.min("day")).scalar(), days.select(F.max("day")).scalar()
    later = Window.partitionBy("op_id").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, -1)
    states = (order_states(snapshot, entries, table)
              .select("op_id", "pos", "op.deleted", "op.order_status", day.alias("day"))
              .select("deleted", "order_status", "day", F.min("day").over(later).alias("until"))
              .withColumn("day", F.coalesce("day", first))
              .where("NOT deleted AND (until IS NULL OR day < until)"))
    steps = (states.select("order_status", F.inline(F.array(F.struct("day", F.lit(1).alias("step")),
                                                            F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))))
             .where("day IS NOT NULL").groupBy("order_status", "day").agg(F.sum("step").alias("step")))
    by_day = Window.partitionBy("order_status").orderBy("day")
    levels = steps.select("order_status", "day", F.sum("step").over(by_day).alias("n_orders"),
                          F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"))
    return (levels.where("n_orders > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "order_status", "n_orders")
            .join(days, "day", "left_semi")
            .select(F.col("day").cast("string").alias("log_date"), "order_status", "n_orders"))
