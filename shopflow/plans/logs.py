"""Topic messages: raw reads, replay removal, typed launches and events, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import parse
from shopflow.sources import read_landed, topic_pairs, topic_values, unique_messages

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "value"]


def launch_rows(spark: SparkSession, root: str, unique: bool = True, with_broker_time: bool = False) -> DataFrame:
    """Typed launches of the launch topic (see operators.parse)."""
    cols = MESSAGE_COLUMNS + (["broker_time"] if with_broker_time else [])
    msgs = read_landed(spark, root, "startup_msgs", cols)
    keep = ["kafka_partition", "kafka_offset"]
    if with_broker_time:
        msgs = msgs.withColumn("broker_ms", F.unix_millis("broker_time"))
        keep.append("broker_ms")
    return parse.startup_table(msgs, keep=keep, unique=unique)


def event_rows(spark: SparkSession, root: str, unique: bool = True, table: str = "event_msgs") -> DataFrame:
    """Typed events of the event topic (see operators.parse)."""
    return parse.event_table(read_landed(spark, root, table, MESSAGE_COLUMNS), unique=unique)


def startup_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed launch rows, one per message, replays removed."""
    return launch_rows(spark, root)


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed event rows, one per message, replays removed."""
    return event_rows(spark, root)


def quarantine_bad_logs(spark: SparkSession, root: str) -> DataFrame:
    """Messages of both topics that give no typed row, with the reason."""
    cols = ["topic", "kafka_partition", "kafka_offset", "value"]
    return parse.rejected_messages(read_landed(spark, root, "startup_msgs", cols),
                                   read_landed(spark, root, "event_msgs", cols))


def with_day_hour(spark: SparkSession, root: str) -> DataFrame:
    # Copies give identical narrow rows, so one distinct over the union replaces one per topic.
    """UTC day and hour of every typed launch and event."""
    return parse.day_hour_rows(launch_rows(spark, root, unique=False), event_rows(spark, root, unique=False)).distinct()


def dedupe_replayed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each message of both topics once, unchanged."""
    return unique_messages(read_landed(spark, root, "startup_msgs"), read_landed(spark, root, "event_msgs"))


def source_topic_values(spark: SparkSession, root: str) -> DataFrame:
    """The launch topic as landed: position and value text."""
    return topic_values(read_landed(spark, root, "startup_msgs"))


def source_topic_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The event topic as landed: key and value text."""
    return topic_pairs(read_landed(spark, root, "event_msgs"))


# ---- the same results in DuckDB SQL --------------------------------------------

def _parsed_sql(table: str, fields: list[tuple[str, str]], extra: str = "") -> str:
    """DuckDB query of the valid, distinct typed rows of a topic table."""
    cols = ",\n       ".join(f"j->>'$.{src}' AS {dst}" for dst, src in fields)
    return f"""
SELECT DISTINCT kafka_partition, kafka_offset{extra},
       {cols},
       CAST(j->>'$.ts' AS BIGINT) AS ts,
       strftime(epoch_ms(CAST(j->>'$.ts' AS BIGINT)), '%Y-%m-%d') AS log_date,
       strftime(epoch_ms(CAST(j->>'$.ts' AS BIGINT)), '%H') AS log_hour
FROM (SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
      FROM {table}) m
WHERE j IS NOT NULL AND j->>'$.mid' IS NOT NULL
  AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(j->>'$.ts' AS BIGINT) IS NOT NULL"""


# Valid launches, one row per message.
STARTUP_TABLE_SQL = _parsed_sql("startup_msgs", parse.LAUNCH_FIELDS)
# Valid launches with the broker append time in epoch ms.
LAUNCHES_WITH_BROKER_SQL = _parsed_sql("startup_msgs", parse.LAUNCH_FIELDS, ", epoch_ms(broker_time) AS broker_ms")
# Valid events, one row per message.
EVENT_TABLE_SQL = _parsed_sql("event_msgs", parse.EVENT_FIELDS)
# Valid events of the campaign partitions.
CAMPAIGN_EVENTS_SQL = _parsed_sql("campaign_msgs", parse.EVENT_FIELDS)

# Rejected messages of both topics with the first failing check.
QUARANTINE_BAD_LOGS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM startup_msgs
  UNION ALL
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM event_msgs),
p AS (SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j FROM m),
r AS (
  SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL THEN 'not_object'
              WHEN j->>'$.mid' IS NULL THEN 'no_mid'
              WHEN coalesce(json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT')
                            OR TRY_CAST(j->>'$.ts' AS BIGINT) IS NULL, TRUE) THEN 'no_ts' END AS reason
  FROM p)
SELECT * FROM r WHERE reason IS NOT NULL"""

# Day and hour of every valid launch and event.
WITH_DAY_HOUR_SQL = f"""
SELECT 'topic_start' AS topic, kafka_partition, kafka_offset, ts, log_date, log_hour FROM ({STARTUP_TABLE_SQL})
UNION ALL
SELECT 'topic_event' AS topic, kafka_partition, kafka_offset, ts, log_date, log_hour FROM ({EVENT_TABLE_SQL})"""

# Distinct messages of both topics.
DEDUPE_REPLAYED_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, broker_time FROM startup_msgs
UNION
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, broker_time FROM event_msgs"""

# Raw launch topic rows.
SOURCE_TOPIC_VALUES_SQL = "SELECT kafka_partition, kafka_offset, value FROM startup_msgs"
# Raw event topic key/value pairs.
SOURCE_TOPIC_PAIRS_SQL = "SELECT msg_key, value FROM event_msgs"
