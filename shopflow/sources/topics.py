"""Message topics as landed from the broker.

A message is identified by (topic, kafka_partition, kafka_offset). Consumer
replays land the same message again (equal in every column); producer retries
are new messages with a new offset and are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import TOPIC_MESSAGE
from shopflow.sources.landing import stream_path

KAFKA = "kafka://"
MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]


def topic_values(messages: DataFrame) -> DataFrame:
    """Each landed row's position and value text, unparsed and unfiltered."""
    return messages.select("kafka_partition", "kafka_offset", F.col("value").cast("string").alias("value"))


def topic_pairs(messages: DataFrame) -> DataFrame:
    """Each landed row's key and value text, unparsed and unfiltered."""
    return messages.select(F.col("msg_key").cast("string").alias("msg_key"),
                           F.col("value").cast("string").alias("value"))


def unique_messages(*topics: DataFrame) -> DataFrame:
    """One row per distinct message of the given topics, all columns unchanged.

    Copies of a message are equal in every column, so dropping duplicates on
    the identity keeps exactly one of them. The shuffle is keyed on the message
    identity, which is unique per message and therefore never skewed."""
    union = topics[0]
    for more in topics[1:]:
        union = union.unionByName(more)
    cols = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "broker_time"]
    return union.select(*cols).dropDuplicates(MESSAGE_ID)


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a topic's messages. `source` is the path of the landed topic or
    `kafka://host:port[,host:port...]/topic`, which is read from its start."""
    if source.startswith(KAFKA):
        return kafka_messages(spark.readStream.format("kafka").options(**kafka_options(source)).load())
    return stream_path(spark, source, TOPIC_MESSAGE, max_files_per_trigger)


def kafka_options(source: str) -> dict[str, str]:
    """Reader options for a `kafka://servers/topic` source."""
    servers, _, topic = source.removeprefix(KAFKA).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, not {source}")
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}


def kafka_messages(records: DataFrame) -> DataFrame:
    """Records of Spark's Kafka reader in the columns of a landed topic."""
    return records.select(F.col("offset").alias("kafka_offset"), F.col("partition").alias("kafka_partition"), "topic",
                          F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("broker_time"))
