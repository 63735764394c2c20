"""Device days seen so far, as a bucketed table.

The table is stored in the order in which joins need it. New launches are
compared with it by moving the launches alone, however long the history is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEY = ["log_date", "mid"]


def add_seen(launches: DataFrame, table: str, path: str, buckets: int = 200) -> None:
    """Add the (log_date, mid) of `launches` to the catalog's `table`, whose files lie at `path`.

    Keys may be added again, as after a failed run. `buckets` must stay the same for a table."""
    (launches.select(*KEY).distinct().repartition(buckets, *KEY).write.mode("append").format("parquet")
     .bucketBy(buckets, *KEY).option("path", path).saveAsTable(table))


def unseen(spark: SparkSession, launches: DataFrame, table: str) -> DataFrame:
    """Rows of `launches` whose (log_date, mid) isn't in `table`."""
    # Without the hint, a small history would be sent to every task instead.
    return launches.join(spark.table(table).hint("merge"), KEY, "left_anti")
