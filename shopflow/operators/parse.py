"""Typed launch and event rows from raw topic messages, and the rejects.

A message gives a row when its value is one JSON object (field names are
case-sensitive) with a non-null `mid` and an integer `ts` in epoch ms; quoted
numbers are rejected. Text fields are kept exactly as sent. `log_date` and
`log_hour` are always derived from `ts` in UTC, never taken from the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json_bigint, json_is_integer, json_text, with_json_object
from shopflow.functions import utc_date_text, utc_hour_text

# (output column, JSON field) of a launch log, in table order.
LAUNCH_FIELDS = [("mid", "mid"), ("uid", "uid"), ("app_id", "appId"), ("area", "area"),
                 ("os", "os"), ("channel", "channel"), ("log_type", "logType"),
                 ("version", "version")]
# (output column, JSON field) of an event log, in table order. `eventId` is the event's kind.
EVENT_FIELDS = [("mid", "mid"), ("uid", "uid"), ("app_id", "appId"), ("area", "area"),
                ("os", "os"), ("log_type", "logType"), ("event_id", "eventId"),
                ("page_id", "pageId"), ("next_page_id", "nextPageId"), ("item_id", "itemId")]

MESSAGE_POSITION = ["kafka_partition", "kafka_offset"]


def reject_reason(value: Column, obj: Column) -> Column:
    """First failing check of a message, or null when it is valid."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(obj.isNull(), F.lit("not_object"))
            .when(json_text(obj, "mid").isNull(), F.lit("no_mid"))
            .when(~json_is_integer(obj, "ts"), F.lit("no_ts")))


def parse_logs(messages: DataFrame, fields: list[tuple[str, str]], keep: list[str] | None = None,
               unique: bool = True) -> DataFrame:
    """Valid logs of `messages` as typed rows: `keep` columns, the text
    `fields`, `ts`, `log_date` and `log_hour`.

    With `unique`, replayed copies of a message count once. Copies are equal
    in every column, so a plain ``distinct`` on the parsed row removes them;
    it plans as a hash aggregate on narrow typed rows (the raw value text is
    not shuffled). Callers whose result is insensitive to copies (first rows,
    distinct sets) pass ``unique=False`` and save the shuffle.
    """
    keep = list(MESSAGE_POSITION if keep is None else keep)
    staged = with_json_object(messages, "value", "_obj", *keep)
    typed = staged.select(
        *keep,
        *[json_text(F.col("_obj"), src).alias(dst) for dst, src in fields],
        json_bigint(F.col("_obj"), "ts").alias("ts"),
    ).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    typed = typed.withColumn("log_date", utc_date_text("ts")).withColumn("log_hour", utc_hour_text("ts"))
    return typed.distinct() if unique else typed


def startup_table(messages: DataFrame, keep: list[str] | None = None, unique: bool = True) -> DataFrame:
    """Typed launch rows of the launch topic."""
    return parse_logs(messages, LAUNCH_FIELDS, keep, unique)


def event_table(messages: DataFrame, keep: list[str] | None = None, unique: bool = True) -> DataFrame:
    """Typed event rows of the event topic."""
    return parse_logs(messages, EVENT_FIELDS, keep, unique)


def unique_rows(logs: DataFrame, *columns: str) -> DataFrame:
    """Position and `columns` of each typed log, replayed copies once.

    As with ``distinct`` on whole rows, logs that differ in any field stay apart.
    The fields that aren't asked for are compared by one hash, so the shuffle
    doesn't carry them."""
    shown = [*MESSAGE_POSITION, *columns]
    others = [c for c in logs.columns if c not in (*shown, "log_date", "log_hour")]  # day and hour follow from ts
    # The hash skips nulls, so it also takes the fields' null flags.
    digest = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    return logs.select(*shown, digest.alias("_others")).distinct().drop("_others")


def rejected_messages(*topics: DataFrame, unique: bool = True) -> DataFrame:
    """Messages that give no typed row, with the reason; with `unique`, each
    message once (streams drop copies with a watermark instead)."""
    union = topics[0].select("topic", "kafka_partition", "kafka_offset", "value")
    for more in topics[1:]:
        union = union.unionByName(more.select("topic", "kafka_partition", "kafka_offset", "value"))
    staged = with_json_object(union, "value", "_obj", "topic", "kafka_partition", "kafka_offset", "value")
    reason = reject_reason(F.col("value"), F.col("_obj"))
    rejected = (staged.select("topic", "kafka_partition", "kafka_offset", "value", reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
    return rejected.distinct() if unique else rejected


def day_hour_rows(launches: DataFrame, events: DataFrame,
                  launch_topic: str = "topic_start", event_topic: str = "topic_event") -> DataFrame:
    """Day and hour of every typed launch and event, tagged with its topic."""
    cols = ["kafka_partition", "kafka_offset", "ts", "log_date", "log_hour"]
    return (launches.select(F.lit(launch_topic).alias("topic"), *cols)
            .unionByName(events.select(F.lit(event_topic).alias("topic"), *cols)))
