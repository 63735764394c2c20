"""The log collector's work on posted logs: accept, stamp, route, reject.

A post is accepted when its body, ignoring surrounding white space, is one
JSON object. The stamped value is that object with `ts` set to the server's
receive time in epoch ms; every other field keeps its value and JSON type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import epoch_ms, json_object, json_text, utc_date_text, with_json_object
from shopflow.functions.json_fields import JSON_WHITESPACE

START_TOPIC = "topic_start"
EVENT_TOPIC = "topic_event"


def post_reject_reason(body: Column) -> Column:
    """Why a post is rejected, or null when accepted."""
    return (F.when(body.isNull(), F.lit("null_body"))
            .when(F.btrim(body, F.lit(JSON_WHITESPACE)) == F.lit(""), F.lit("blank_body"))
            .when(json_object(body).isNull(), F.lit("not_object")))


def accepted_posts(posts: DataFrame) -> DataFrame:
    """Accepted posts with their parsed object in column `obj`."""
    staged = with_json_object(posts, "body", "obj", *posts.columns)
    return staged.where(F.col("obj").isNotNull())


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Rejected posts with post_id, body and reason."""
    return (posts.select("post_id", "received_at", "body", post_reject_reason(F.col("body")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def stamped_value(obj: Column, ts_ms: Column) -> Column:
    """JSON text of `obj` with field ts replaced by `ts_ms`."""
    fields = F.map_filter(obj.cast("map<string,variant>"), lambda k, v: k != F.lit("ts"))
    return F.to_json(F.map_concat(fields, F.create_map(F.lit("ts"), ts_ms.cast("variant"))))


def stamp(accepted: DataFrame) -> DataFrame:
    """Adds `ts` (receive time in epoch ms) and the stamped JSON `value`."""
    ts = epoch_ms("received_at")
    return accepted.withColumn("ts", ts).withColumn("value", stamped_value(F.col("obj"), ts))


def topic_by_text(body: Column, marker: str = "event", event_topic: str = EVENT_TOPIC,
                  start_topic: str = START_TOPIC) -> Column:
    """The collector's rule: the event topic when the text contains `marker`
    (case-sensitive, anywhere, so a channel name counts), else the launch topic."""
    return F.when(body.contains(marker), F.lit(event_topic)).otherwise(F.lit(start_topic))


def topic_by_type(obj: Column, event_topic: str = EVENT_TOPIC, start_topic: str = START_TOPIC) -> Column:
    """The event topic when the top-level logType is exactly 'event', else the launch topic."""
    return F.when(F.coalesce(json_text(obj, "logType") == F.lit("event"), F.lit(False)),
                  F.lit(event_topic)).otherwise(F.lit(start_topic))


def collector_output(posts: DataFrame, event_topic: str = EVENT_TOPIC, start_topic: str = START_TOPIC) -> DataFrame:
    """post_id, topic, log_date (UTC day of receipt) and stamped value of each accepted post."""
    stamped = stamp(accepted_posts(posts))
    return stamped.select("post_id", topic_by_text(F.col("body"), "event", event_topic, start_topic).alias("topic"),
                          utc_date_text("ts").alias("log_date"), "value")
