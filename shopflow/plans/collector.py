"""The log collector's batch views: stamping and routing of posted logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import ingest
from shopflow.sources import read_landed


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return ingest.accepted_posts(read_landed(spark, root, "collector_posts"))


def stamp_logs(spark: SparkSession, root: str) -> DataFrame:
    """Accepted posts with ts set to the receive time, as JSON text."""
    return ingest.stamp(_accepted(spark, root)).select("post_id", "ts", "value")


def route_logs(spark: SparkSession, root: str) -> DataFrame:
    """Topic of each accepted post by the substring rule ('event' anywhere)."""
    return _accepted(spark, root).select("post_id", ingest.topic_by_text(F.col("body")).alias("topic"))


def route_logs_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Topic of each accepted post from its logType field."""
    return _accepted(spark, root).select("post_id", ingest.topic_by_type(F.col("obj")).alias("topic"))


def quarantined_posts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected posts with the reason, for auditing what the collector drops."""
    return ingest.rejected_posts(read_landed(spark, root, "collector_posts"))


# ---- the same results in DuckDB SQL --------------------------------------------

_ACCEPTED = """
SELECT post_id, received_at, body, j FROM (
  SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j
  FROM (SELECT *, regexp_replace(body, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g') AS t FROM collector_posts))
WHERE j IS NOT NULL"""

# Topic of each accepted post by the substring rule.
ROUTE_LOGS_SQL = f"""
SELECT post_id, CASE WHEN contains(body, 'event') THEN 'topic_event' ELSE 'topic_start' END AS topic
FROM ({_ACCEPTED})"""
# Topic of each accepted post by its logType field.
ROUTE_LOGS_BY_TYPE_SQL = f"""
SELECT post_id, CASE WHEN coalesce(j->>'$.logType' = 'event', false) THEN 'topic_event' ELSE 'topic_start' END AS topic
FROM ({_ACCEPTED})"""
# Rejected posts with the reason.
QUARANTINED_POSTS_SQL = """
SELECT post_id, received_at, body,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN regexp_replace(body, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g') = '' THEN 'blank_body'
            ELSE 'not_object' END AS reason
FROM collector_posts
WHERE post_id NOT IN (SELECT post_id FROM (""" + _ACCEPTED + """))"""
