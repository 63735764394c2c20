"""The log collector as a streaming job.

From one stream of posts it runs four exactly-once file sinks, each with its
own checkpoint: the routed messages (post_id, topic, log_date, value), the
topic folders, the daily text archive and the quarantine of rejected posts.
Restarting from the checkpoints writes no post twice and loses none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.ingest import EVENT_TOPIC, START_TOPIC, collector_output, rejected_posts
from shopflow.schemas import COLLECTOR_POST
from shopflow.sinks.topics import publish_stream
from shopflow.sources.landing import stream_path
from shopflow.streaming.common import FIVE_SECONDS, file_sink

ROUTED = "post_id bigint, topic string, log_date string, value string"
ARCHIVE = "value string, log_date string"


def post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed collector posts, as a stream."""
    return stream_path(spark, source, COLLECTOR_POST, max_files_per_trigger)


def archive_job(posts: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each stamped value as one text line under log_date=<UTC day>."""
    lines = collector_output(posts).select("value", "log_date")
    return file_sink(lines, archive, checkpoint, trigger or FIVE_SECONDS, fmt="text", partition_by=["log_date"])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The daily archive as (log_date, line) rows."""
    return spark.read.schema(ARCHIVE).text(archive).select("log_date", F.col("value").alias("line"))


def collector_job(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                  event_topic: str = EVENT_TOPIC, start_topic: str = START_TOPIC,
                  max_files_per_trigger: int | None = None, bootstrap_servers: str | None = None) -> list[StreamingQuery]:
    """Start the collector's four sinks under `out` (routed/, topics/,
    archive/, quarantine/, with checkpoints in _checkpoints/). With
    `bootstrap_servers`, messages go to Kafka instead of topics/."""
    trigger = trigger or FIVE_SECONDS
    posts = post_stream(spark, source, max_files_per_trigger)
    routed = collector_output(posts, event_topic, start_topic)
    ck = f"{out}/_checkpoints"
    return [
        file_sink(routed, f"{out}/routed", f"{ck}/routed", trigger),
        publish_stream(routed.select("topic", "value"), f"{ck}/topics", f"{out}/topics", bootstrap_servers, trigger),
        archive_job(posts, f"{out}/archive", f"{ck}/archive", trigger),
        file_sink(rejected_posts(posts).select("post_id", "reason", "body"), f"{out}/quarantine",
                  f"{ck}/quarantine", trigger),
    ]


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """The routed messages written by `collector_job`."""
    return spark.read.schema(ROUTED).parquet(f"{out}/routed")
