"""New orders for the live dashboard.

Each order inserted into the database is published once as a JSON message, and
counted in the hour it was created. A micro-batch stores its own messages and
hourly sums in folders named by its id, which a repeated batch overwrites;
the current totals are the sums over all batches, so any cut gives the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import utc_date_text, utc_hour_text
from shopflow.operators.cdc import ORDER_TABLE, inserted_orders, order_messages
from shopflow.streaming.cdc import new_entries_job

HOURS = "log_date string, log_hour string, n_orders bigint, amount decimal(26,2)"


def sales_job(spark: SparkSession, source: str, out: str, checkpoint: str, table: str = ORDER_TABLE, topic: str = "canal",
              trigger: dict | None = None, max_files_per_trigger: int | None = None,
              after: tuple[str, int] | None = None) -> StreamingQuery:
    """Change entries -> messages of new rows of `table` at `out`/published
    (read them with `sinks.topics.read_published`) and hourly sums at `out`/hours."""
    def store(fresh: DataFrame, batch_id: int) -> None:
        orders = inserted_orders(fresh, table)
        (order_messages(orders, topic).select("value", "topic").write.mode("overwrite").partitionBy("topic")
         .parquet(f"{out}/published/batch_id={batch_id}"))
        created = F.unix_millis("create_time")
        amount = F.coalesce("total_amount", F.lit(0).cast("decimal(16,2)"))
        (orders.groupBy(utc_date_text(created).alias("log_date"), utc_hour_text(created).alias("log_hour"))
         .agg(F.count("*").alias("n_orders"), F.sum(amount).alias("amount"))
         .write.mode("overwrite").parquet(f"{out}/hours/batch_id={batch_id}"))

    return new_entries_job(spark, source, out, checkpoint, store, trigger, max_files_per_trigger, after)


def read_hours(spark: SparkSession, out: str) -> DataFrame:
    """New orders and their total amount by hour, as of the last micro-batch."""
    return (spark.read.schema(HOURS).parquet(f"{out}/hours").groupBy("log_date", "log_hour")
            .agg(F.sum("n_orders").alias("n_orders"), F.sum("amount").cast("decimal(26,2)").alias("amount")))
