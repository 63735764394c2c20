"""Publishing text messages to topics.

With `bootstrap_servers`, rows go to Kafka (unkeyed, topic per row). Without
a broker, a topic is a folder of Parquet files per topic under `path`, which
keeps any text (newlines included) intact and reads back with the topic name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PUBLISHED = "value string, topic string"


def publish(messages: DataFrame, path: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Publish (topic, value) rows once each, without a key."""
    rows = messages.select(F.col("topic").cast("string"), F.col("value").cast("string"))
    if bootstrap_servers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        return
    rows.write.mode("append").partitionBy("topic").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """(topic, value) of every message published under `path`."""
    return spark.read.schema(PUBLISHED).parquet(path).select("topic", "value")


def publish_stream(messages: DataFrame, checkpoint: str, path: str | None = None, bootstrap_servers: str | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of (topic, value) rows: to topic folders under `path`,
    each once, or to Kafka, where a restart may repeat the messages of its last micro-batch."""
    rows = messages.select(F.col("topic").cast("string"), F.col("value").cast("string"))
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if bootstrap_servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).start()
    return writer.format("parquet").partitionBy("topic").start(path)
