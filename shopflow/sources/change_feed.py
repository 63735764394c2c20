"""Row-change entries of the order database, as landed from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(rows_col: str = "rows"):
    """Number of changed rows of an entry; 0 when `rows` is null or empty."""
    return F.when(F.col(rows_col).isNull(), F.lit(0)).otherwise(F.size(rows_col)).cast("int")


def change_headers(entries: DataFrame) -> DataFrame:
    """Header fields of every landed entry with its row count; nothing filtered."""
    return entries.select("entry_id", "log_file", "log_pos", "execute_time", "table_name",
                          "entry_type", "event_type", row_count().alias("n_rows"))
