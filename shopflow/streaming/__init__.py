"""Whole Structured Streaming jobs. Every job takes its input path, output
path(s) and checkpoint folder as parameters, and returns the started
StreamingQuery objects; `run_all` waits for them."""

from shopflow.streaming.common import run_all

__all__ = ["run_all"]
