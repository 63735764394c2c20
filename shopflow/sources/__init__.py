"""Readers of the landed inputs, as batch or streaming DataFrames."""

from shopflow.sources.landing import landed_path, read_landed
from shopflow.sources.topics import topic_values, topic_pairs, unique_messages
from shopflow.sources.change_feed import change_headers
from shopflow.sources.text import scan_text, line_stream
from shopflow.sources.jdbc import bounded_query, read_jdbc_table

__all__ = ["landed_path", "read_landed", "topic_values", "topic_pairs",
           "unique_messages", "change_headers", "scan_text", "line_stream",
           "bounded_query", "read_jdbc_table"]
