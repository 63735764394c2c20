"""Plan shape: batch queries stay in the JVM, read only needed columns, and
day reports prune partitions of the daily table."""

import os

import pytest

from shopflow.operators import reports
from shopflow.plans import activity, alerts, logs, orders, tokens
from shopflow.sinks import dau_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [logs.startup_table, logs.event_table, activity.first_launch,
                                   activity.dau_hourly, alerts.coupon_alerts, orders.cdc_columns,
                                   orders.merged_orders, tokens.word_count])
def test_no_python_in_batch_plans(spark, data_dir, query):
    plan = plan_of(query(spark, os.path.join(data_dir, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(logs.startup_table(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<kafka_offset:bigint,kafka_partition:int,value:string>" in plan


def test_day_report_prunes_partitions(spark, data_dir, scratch):
    table = f"{scratch}/dau"
    dau_table.backfill_from_topic(spark, os.path.join(data_dir, "sf0.001", "startup_msgs.parquet"), table)
    df = reports.dau_hourly(dau_table.read_table(spark, table), "2026-03-03")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2026-03-03" in plan
