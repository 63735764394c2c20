"""Token and line counts over the line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import text
from shopflow.sources import read_landed


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "line_feed", ["line"])


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token of lines split on two spaces."""
    return text.word_count(_lines(spark, root))


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct whole line."""
    return text.count_by_key(_lines(spark, root))


def top_tokens(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent two-space tokens, ranked."""
    return text.top_tokens(word_count(spark, root), k)


def approx_top_tokens(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Heavy-hitter tokens (at least `support` of all tokens) in bounded memory."""
    return text.approx_top_tokens(text.tokens(_lines(spark, root)), support)


# ---- the same results in DuckDB SQL --------------------------------------------

def split_sql(line: str, sep: str) -> str:
    """DuckDB list of tokens of `line` split on `sep`, trailing empty tokens dropped."""
    parts = f"string_split({line}, '{sep}')"
    pos = f"list_position(list_reverse(list_transform({parts}, lambda x: x <> '')), true)"
    return (f"CASE WHEN {line} = '' THEN [''] "
            f"ELSE {parts}[1:CASE WHEN {pos} IS NULL THEN 0 ELSE len({parts}) - {pos} + 1 END] END")


def _count_sql(sep: str) -> str:
    return f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({split_sql('line', sep)}) AS word FROM line_feed) GROUP BY word"""


# Tokens split on two spaces, counted.
WORD_COUNT_SQL = _count_sql("  ")
# Tokens split on commas, counted (the running totals after the whole feed).
COMMA_TOKEN_COUNT_SQL = _count_sql(",")
# Whole lines counted.
COUNT_BY_KEY_SQL = "SELECT line AS element, count(*) AS count FROM line_feed GROUP BY line"
# The 20 most frequent two-space tokens.
TOP_TOKENS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20"""
# Lines as they arrived.
LINES_SQL = "SELECT line AS value FROM line_feed"
# Single-space tokens counted per 5-second arrival interval.
BATCH_TOKEN_COUNT_SQL = f"""
SELECT to_timestamp((epoch_ms(arrived_at) // 5000) * 5) AS batch_start, word, count(*) AS count
FROM (SELECT arrived_at, unnest({split_sql('line', ' ')}) AS word FROM line_feed)
GROUP BY ALL"""
