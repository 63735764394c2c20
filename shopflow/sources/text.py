"""Text line sources: files read line by line, and directories of lines read
as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """One row per line of the text file(s) at `path`, column `value`.

    The separator is pinned to newline so a carriage return inside a line
    stays part of it."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def line_stream(spark: SparkSession, path: str, fmt: str = "text", column: str = "line",
                schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of lines landing under `path`, as column `value`.

    `fmt` "text" reads plain text files; "parquet" reads landed line tables and
    takes the line from `column` (its `schema` is required)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return reader.option("lineSep", "\n").text(path)
    return reader.schema(schema).format(fmt).load(path).select(F.col(column).alias("value"))
