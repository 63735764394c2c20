"""Streaming jobs run over the landed tables.

Each function starts the job on the landed input with a fresh checkpoint and
output folder (under the session's checkpoint folder), drains everything
available (trigger availableNow), and returns what the job wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.parse import LAUNCH_FIELDS
from shopflow.plans import activity, logs, orders, tokens
from shopflow.sinks import dau_table
from shopflow.sources.landing import landed_path
from shopflow.streaming import cdc as cdc_jobs
from shopflow.streaming import collector as collector_jobs
from shopflow.streaming import dau as dau_jobs
from shopflow.streaming import sales as sales_jobs
from shopflow.streaming import tokens as token_jobs
from shopflow.streaming import visits as visit_jobs
from shopflow.streaming.common import DRAIN, run_all
from shopflow.session import run_folder

HISTORY_BUCKETS = 64  # for each day; a landed history passes in few micro-batches


def _dau(spark: SparkSession, root: str, replays: int = 1) -> DataFrame:
    out = run_folder(spark, "dau")
    source = landed_path(root, "startup_msgs")
    for i in range(replays):
        run_all(dau_jobs.dau_upsert_job(spark, source, f"{out}/table", f"{out}/_checkpoint{i}", DRAIN, buckets=HISTORY_BUCKETS))
    dau_table.compact(spark, f"{out}/table")
    return dau_table.read_table(spark, f"{out}/table")


def stream_dau(spark: SparkSession, root: str) -> DataFrame:
    """Rows emitted by the streaming first-launch job (each key once)."""
    return _dau(spark, root)


def dau_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after the whole streaming job (table and quarantine) has read the topic."""
    out = run_folder(spark, "dau_job")
    run_all(*dau_jobs.daily_table_job(spark, landed_path(root, "startup_msgs"), out, DRAIN, buckets=HISTORY_BUCKETS))
    return dau_table.read_table(spark, f"{out}/table")


def sink_dau_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after the whole topic, then a full replay into the same table."""
    return _dau(spark, root, replays=2)


def stream_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Launches of each (log_date, mid)'s first broker interval, by the streaming filter."""
    out = run_folder(spark, "unseen")
    run_all(dau_jobs.unseen_job(spark, landed_path(root, "startup_msgs"), f"{out}/table", f"{out}/_checkpoint", DRAIN))
    return dau_jobs.read_unseen(spark, f"{out}/table")


def stream_dau_converging(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the streaming first launch that corrects late arrivals."""
    out = run_folder(spark, "converging")
    run_all(dau_jobs.converging_job(spark, landed_path(root, "startup_msgs"), f"{out}/table",
                                    f"{out}/_checkpoint", DRAIN))
    return dau_table.read_table(spark, f"{out}/table")


def stream_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Each (log_date, mid) emitted once by the streaming deduplication."""
    out = run_folder(spark, "daily_devices")
    run_all(dau_jobs.daily_devices_job(spark, landed_path(root, "startup_msgs"), f"{out}/table",
                                       f"{out}/_checkpoint", DRAIN))
    return spark.read.schema("log_date string, mid string").parquet(f"{out}/table")


def _running(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "running_count")
    lines = token_jobs.landed_lines(spark, landed_path(root, "line_feed"))
    run_all(token_jobs.running_count_job(spark, lines, f"{out}/totals", f"{out}/_checkpoint", ",", DRAIN))
    return token_jobs.latest_totals(spark, f"{out}/totals")


def stream_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of comma-separated tokens after the whole line stream."""
    return _running(spark, root)


def running_token_count_job(spark: SparkSession, root: str) -> DataFrame:
    """The running token count job's totals after the whole line stream."""
    return _running(spark, root)


def source_line_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every streamed line once, copied by a checkpointed stream."""
    out = run_folder(spark, "lines")
    lines = token_jobs.landed_lines(spark, landed_path(root, "line_feed"))
    run_all(token_jobs.line_copy_job(spark, lines, f"{out}/lines", f"{out}/_checkpoint", DRAIN))
    return spark.read.schema("value string").parquet(f"{out}/lines")


def order_cdc_capture_job(spark: SparkSession, root: str) -> DataFrame:
    """Column pairs of newly inserted orders, published by the capture stream."""
    out = run_folder(spark, "cdc_capture")
    run_all(cdc_jobs.capture_job(spark, landed_path(root, "change_entries"), out,
                                 f"{out}/_checkpoint", trigger=DRAIN))
    return cdc_jobs.read_pairs(spark, out)


def order_sales_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """New orders and their amounts by hour, after the whole change log."""
    out = run_folder(spark, "sales")
    run_all(sales_jobs.sales_job(spark, landed_path(root, "change_entries"), out, f"{out}/_checkpoint", trigger=DRAIN))
    return sales_jobs.read_hours(spark, out)


def visit_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every device after both topics have been read."""
    out = run_folder(spark, "visits")
    run_all(*visit_jobs.visit_job(spark, landed_path(root, "startup_msgs"), landed_path(root, "event_msgs"), out, DRAIN))
    return visit_jobs.read_visits(spark, f"{out}/visits")


def log_collector_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The collector job's routed messages: post_id, topic, log_date, value."""
    out = run_folder(spark, "collector")
    run_all(*collector_jobs.collector_job(spark, landed_path(root, "collector_posts"), out, DRAIN))
    return collector_jobs.read_routed(spark, out)


def sink_daily_archive(spark: SparkSession, root: str) -> DataFrame:
    """The daily text archive read back: one line per accepted post."""
    out = run_folder(spark, "archive")
    posts = collector_jobs.post_stream(spark, landed_path(root, "collector_posts"))
    run_all(collector_jobs.archive_job(posts, f"{out}/archive", f"{out}/_checkpoint", DRAIN))
    return collector_jobs.read_archive(spark, f"{out}/archive")


# ---- the same results in DuckDB SQL --------------------------------------------

_LAUNCHES_BY_INTERVAL = logs._parsed_sql(
    "startup_msgs", LAUNCH_FIELDS, ", (epoch_ms(broker_time) // 5000) * 5000 AS interval")

# First launch per key, from the first 5-second broker interval holding the key.
STREAM_DAU_SQL = f"""
SELECT {activity._DAU_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY interval, {activity._TIES}) AS rn
  FROM ({_LAUNCHES_BY_INTERVAL})) WHERE rn = 1"""
DAU_STREAM_JOB_SQL = STREAM_DAU_SQL
SINK_DAU_UPSERT_SQL = STREAM_DAU_SQL
# Launches of each key's first broker interval.
STREAM_UNSEEN_SQL = f"""
SELECT kafka_partition, kafka_offset, {activity._DAU_COLS} FROM (
  SELECT *, min(interval) OVER (PARTITION BY log_date, mid) AS first_interval FROM ({_LAUNCHES_BY_INTERVAL}))
WHERE interval = first_interval"""
STREAM_DAU_CONVERGING_SQL = activity.FIRST_LAUNCH_SQL
STREAM_DAILY_DEVICES_SQL = activity.DAILY_DEVICES_SQL
STREAM_RUNNING_COUNT_SQL = tokens.COMMA_TOKEN_COUNT_SQL
RUNNING_TOKEN_COUNT_JOB_SQL = tokens.COMMA_TOKEN_COUNT_SQL
SOURCE_LINE_STREAM_SQL = tokens.LINES_SQL
# Column pairs of order inserts, redelivered entries dropped.
ORDER_CDC_CAPTURE_JOB_SQL = f"""
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_file, log_pos ORDER BY entry_id) AS rn
                          FROM change_entries) WHERE rn = 1),
k AS (SELECT * FROM u WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT' AND len(rows) > 0),
r AS (SELECT log_file, log_pos, rows, unnest(range(len(rows))) AS row_index FROM k),
a AS (SELECT log_file, log_pos, row_index, rows[row_index + 1].after AS after FROM r),
c AS (SELECT log_file, log_pos, row_index, after, unnest(range(len(after))) AS col_index FROM a WHERE len(after) > 0)
SELECT log_file, log_pos, CAST(row_index AS INTEGER) AS row_index, CAST(col_index AS INTEGER) AS col_index,
       after[col_index + 1].name AS name, after[col_index + 1].value AS value, after[col_index + 1].is_null AS is_null
FROM c"""

# New orders by the UTC hour of their creation.
ORDER_SALES_STREAM_JOB_SQL = f"""{orders.OPS_SQL}
SELECT strftime(made, '%Y-%m-%d') AS log_date, strftime(made, '%H') AS log_hour, count(*) AS n_orders,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(26,2)) AS amount
FROM (SELECT try_strptime({orders._text_sql('after', 'create_time')}, '%Y-%m-%d %H:%M:%S') AS made,
             TRY_CAST({orders._text_sql('after', 'total_amount')} AS DECIMAL(16,2)) AS amount
      FROM ops WHERE event_type = 'INSERT')
GROUP BY ALL"""

# Runs of a device's launches and events with no pause above half an hour.
VISIT_STREAM_JOB_SQL = f"""
WITH records AS (SELECT mid, uid, ts, 1 AS launch FROM ({logs.STARTUP_TABLE_SQL})
                 UNION ALL SELECT mid, uid, ts, 0 FROM ({logs.EVENT_TABLE_SQL})),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000, true) AS is_first FROM records),
numbered AS (SELECT *, count(*) FILTER (WHERE is_first) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM marked)
SELECT mid, min(ts) AS visit_start, max(ts) AS visit_end, CAST(sum(launch) AS BIGINT) AS n_launches,
       CAST(sum(1 - launch) AS BIGINT) AS n_events, count(DISTINCT uid) AS n_uids
FROM numbered GROUP BY mid, visit"""
