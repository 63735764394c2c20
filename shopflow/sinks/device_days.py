"""Stored daily sets of devices: `<table>/numbers` gives every device a number once, `<table>/days` has a day's bitmaps.

A day that is loaded again replaces its own set only. One load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.periods import device_sets
from shopflow.streaming.common import path_exists

NUMBERS = "mid string, number bigint"
SETS = "bucket bigint, devices binary, log_date string"


def load_days(days: DataFrame, table: str) -> None:
    """Store the sets of the days in `days`, distinct (log_date, mid)."""
    spark = days.sparkSession
    new, after = days.select("mid").distinct(), 0
    if path_exists(spark, f"{table}/numbers"):
        known = spark.read.schema(NUMBERS).parquet(f"{table}/numbers")
        new, after = new.join(known, "mid", "left_anti"), known.agg(F.max("number") + 1).first()[0] or 0
    # Numbers are unique, and without gaps within each task, so few bitmaps hold all of them.
    new.select("mid", (F.monotonically_increasing_id() + F.lit(after)).alias("number")).write.mode("append").parquet(f"{table}/numbers")
    (device_sets(days, spark.read.schema(NUMBERS).parquet(f"{table}/numbers")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(f"{table}/days"))


def read_days(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SETS).parquet(f"{table}/days")
