"""The command line runs named queries and jobs with paths as arguments."""

import os
import subprocess
import sys

from shopflow.__main__ import batch_queries


def test_batch_query_names():
    names = batch_queries()
    assert {"first_launch", "coupon_alerts", "dau_hourly", "word_count", "cdc_columns"} <= set(names)


def test_cli_query_and_backfill(data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    run = [sys.executable, "-m", "shopflow"]
    subprocess.run(run + ["query", "dau_hourly", "--root", root, "--out", f"{scratch}/hourly", "--day", "2026-03-03"],
                   check=True, env=env, capture_output=True, timeout=600)
    subprocess.run(run + ["backfill", "--topic", f"{root}/startup_msgs.parquet", "--table", f"{scratch}/dau"],
                   check=True, env=env, capture_output=True, timeout=600)
    assert os.path.isdir(f"{scratch}/hourly") and os.path.isdir(f"{scratch}/dau")
