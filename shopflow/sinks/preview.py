"""Previews: a repeatable first-n view of a table, and the first n rows of
every micro-batch of a stream printed to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def console_preview(stream: DataFrame, n: int = 10, checkpoint: str | None = None,
                    trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Print the first `n` rows of each micro-batch (the console sink shows a
    sample for watching a job, not a stored result)."""
    writer = stream.writeStream.format("console").option("numRows", str(n)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.outputMode(mode).trigger(**(trigger or {"processingTime": "5 seconds"})).start()
