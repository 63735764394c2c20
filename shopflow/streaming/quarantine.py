"""Setting rejected topic messages aside, as a stream.

Messages that give no typed row (null or non-object value, no mid, no
integer ts) are written with their reason to a Parquet table. Copies are
dropped after the valid messages are gone, so the state store holds the ids of
rejected messages only; it keeps them, so none is lost or repeated however late it comes."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.parse import rejected_messages
from shopflow.sources.topics import message_stream
from shopflow.streaming.common import FIVE_SECONDS, file_sink

REJECTED = "topic string, kafka_partition int, kafka_offset bigint, value string, reason string"


def quarantine_job(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rejected messages of the topic at `source`, each once, with the reason."""
    msgs = message_stream(spark, source, max_files_per_trigger)
    rejected = rejected_messages(msgs, unique=False).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    return file_sink(rejected, out, checkpoint, trigger or FIVE_SECONDS)


def read_rejected(spark: SparkSession, out: str):
    """The rejected messages written by `quarantine_job`."""
    return spark.read.schema(REJECTED).parquet(out).select(*[c.split()[0] for c in REJECTED.split(", ")])
