"""Each query against its equivalent DuckDB SQL on the small and the odd tables
(nulls, repeated rows and repeated keys)."""

import os

import pytest

from shopflow.plans import accounts, activity, alerts, collector, logs, orders, streams, tokens
from tests.compare import canon, sql_rows

CASES = [
    (logs.source_topic_values, logs.SOURCE_TOPIC_VALUES_SQL),
    (logs.source_topic_pairs, logs.SOURCE_TOPIC_PAIRS_SQL),
    (logs.dedupe_replayed_messages, logs.DEDUPE_REPLAYED_MESSAGES_SQL),
    (logs.quarantine_bad_logs, logs.QUARANTINE_BAD_LOGS_SQL),
    (logs.startup_table, logs.STARTUP_TABLE_SQL),
    (logs.event_table, logs.EVENT_TABLE_SQL),
    (logs.with_day_hour, logs.WITH_DAY_HOUR_SQL),
    (activity.first_launch, activity.FIRST_LAUNCH_SQL),
    (activity.daily_devices, activity.DAILY_DEVICES_SQL),
    (activity.daily_users, activity.DAILY_USERS_SQL),
    (activity.dau_daily_series, activity.DAU_DAILY_SERIES_SQL),
    (activity.dau_hourly_series, activity.DAU_HOURLY_SERIES_SQL),
    (activity.new_devices_daily, activity.NEW_DEVICES_DAILY_SQL),
    (activity.new_devices, activity.NEW_DEVICES_SQL),
    (activity.dau_total, activity.DAU_TOTAL_SQL),
    (activity.dau_hourly, activity.DAU_HOURLY_SQL),
    (activity.scan_dau_day, activity.SCAN_DAU_DAY_SQL),
    (activity.report_totals, activity.REPORT_TOTALS_SQL),
    (activity.report_day_over_day, activity.REPORT_DAY_OVER_DAY_SQL),
    (activity.sink_preview, activity.SINK_PREVIEW_SQL),
    (activity.unseen_launches, activity.UNSEEN_LAUNCHES_SQL),
    (activity.unseen_launches_job, activity.UNSEEN_LAUNCHES_SQL),
    (activity.dau_batch_backfill, activity.FIRST_LAUNCH_SQL),
    (activity.dau_retention, activity.DAU_RETENTION_SQL),
    (activity.event_funnel_daily, activity.EVENT_FUNNEL_DAILY_SQL),
    (alerts.sliding_window, alerts.SLIDING_WINDOW_SQL),
    (alerts.coupon_profile, alerts.COUPON_PROFILE_SQL),
    (alerts.coupon_alerts, alerts.COUPON_ALERTS_SQL),
    (alerts.coupon_alerts_click_suppressed, alerts.COUPON_ALERTS_CLICK_SUPPRESSED_SQL),
    (alerts.alert_incidents, alerts.ALERT_INCIDENTS_SQL),
    (alerts.coupon_alerts_by_account, alerts.COUPON_ALERTS_BY_ACCOUNT_SQL),
    (accounts.coupon_order_attribution, accounts.COUPON_ORDER_ATTRIBUTION_SQL),
    (orders.order_status_daily, orders.ORDER_STATUS_DAILY_SQL),
    (orders.order_history_job, orders.ORDER_HISTORY_SQL),
    (streams.order_sales_stream_job, streams.ORDER_SALES_STREAM_JOB_SQL),
    (streams.visit_stream_job, streams.VISIT_STREAM_JOB_SQL),
    (orders.source_change_feed, orders.SOURCE_CHANGE_FEED_SQL),
    (orders.cdc_inserts, orders.CDC_INSERTS_SQL),
    (orders.cdc_columns, orders.CDC_COLUMNS_SQL),
    (orders.cdc_order_merge, orders.CDC_ORDER_MERGE_SQL),
    (orders.scan_jdbc, orders.SCAN_JDBC_SQL),
    (orders.row_count, orders.ROW_COUNT_SQL),
    (collector.route_logs, collector.ROUTE_LOGS_SQL),
    (collector.route_logs_by_type, collector.ROUTE_LOGS_BY_TYPE_SQL),
    (tokens.word_count, tokens.WORD_COUNT_SQL),
    (tokens.count_by_key, tokens.COUNT_BY_KEY_SQL),
    (tokens.top_tokens, tokens.TOP_TOKENS_SQL),
    (streams.stream_dau, streams.STREAM_DAU_SQL),
    (streams.sink_dau_upsert, streams.SINK_DAU_UPSERT_SQL),
    (streams.stream_unseen, streams.STREAM_UNSEEN_SQL),
    (streams.stream_dau_converging, streams.STREAM_DAU_CONVERGING_SQL),
    (streams.stream_daily_devices, streams.STREAM_DAILY_DEVICES_SQL),
    (streams.order_cdc_capture_job, streams.ORDER_CDC_CAPTURE_JOB_SQL),
    (streams.source_line_stream, streams.SOURCE_LINE_STREAM_SQL),
    (streams.stream_running_count, streams.STREAM_RUNNING_COUNT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert canon(query(spark, root).collect()) == sql_rows(root, sql)
