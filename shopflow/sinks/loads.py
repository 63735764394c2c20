"""Tables that a batch job stores anew each time.

Every run adds a whole load and readers take the latest, so they never meet a
half-written table. Old loads stay until the table's owner removes them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_load(rows: DataFrame, table: str) -> None:
    """Store `rows` as the latest load of `table`."""
    rows.withColumn("load", F.lit(time.time_ns())).write.mode("append").partitionBy("load").parquet(table)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the latest load of `table`."""
    loads = spark.read.parquet(table)
    return loads.where(F.col("load") == loads.select(F.max("load")).scalar()).drop("load")
