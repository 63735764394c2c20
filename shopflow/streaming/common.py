"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

FIVE_SECONDS = {"processingTime": "5 seconds"}
DRAIN = {"availableNow": True}
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which `transformWithState` needs.

    A stream copies the session's settings when it starts, so the session's own are restored at once."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def packed(rows: pd.DataFrame | pa.Table) -> tuple[bytes]:
    """Many rows as one element of a keyed state, so that reading and writing them takes one call."""
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pandas(rows, preserve_index=False)
    table, out = table.replace_schema_metadata(), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)) as writer:
        writer.write_table(table)
    return (out.getvalue().to_pybytes(),)


def unpacked(elements: Iterable[tuple[bytes]]) -> pa.Table | None:
    """The rows of all `packed` elements in order, None without any."""
    alone = pa.ipc.IpcReadOptions(use_threads=False)  # a task has one core, and the tables are small
    tables = [pa.ipc.open_stream(bytes(data), options=alone).read_all() for data, in elements]
    return pa.concat_tables(tables, promote_options="permissive") if tables else None


def run_all(*queries: StreamingQuery) -> None:
    """Wait for finite runs (availableNow) to finish; re-raises failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def batch_sink(df: DataFrame, write_batch: Callable[[DataFrame, int], None], out: str, checkpoint: str,
               trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Start a job that stores each micro-batch under `out` by its batch id, with `write_batch`.

    The ids belong to the checkpoint. Without it they would start again and mix
    with the stored ones, so output without its checkpoint is refused."""
    if path_exists(df.sparkSession, out) and not path_exists(df.sparkSession, f"{checkpoint}/metadata"):
        raise ValueError(f"{out} holds output of another checkpoint than {checkpoint}: use that one, or start with new output")
    return (df.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or FIVE_SECONDS)).start())


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
              fmt: str = "parquet", partition_by: list[str] | None = None,
              mode: str = "append") -> StreamingQuery:
    """Start an exactly-once file sink: a replayed micro-batch is recognised in
    the sink's commit log and not written twice."""
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or DRAIN)).start(path)
