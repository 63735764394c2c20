"""Token counts over text lines: batch word count, whole-line counts, top-k
and bounded-memory heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import split_keep_inner

TWO_SPACES = "  "


def tokens(lines: DataFrame, separator: str = TWO_SPACES, line_col: str = "line") -> DataFrame:
    """One row (`word`) per token of each line."""
    return lines.select(F.explode(split_keep_inner(F.col(line_col), separator)).alias("word"))


def word_count(lines: DataFrame, separator: str = TWO_SPACES, line_col: str = "line") -> DataFrame:
    """Occurrences of each distinct token. The count is partially aggregated
    in every task before the shuffle, so a very frequent token costs one row
    per task, not one per occurrence."""
    return tokens(lines, separator, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_by_key(elements: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences of each distinct element (compared exactly)."""
    return elements.groupBy(F.col(column).alias("element")).agg(F.count(F.lit(1)).alias("count"))


def top_tokens(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tokens, ties by word ascending, ranked 1..k.

    The limit keeps only k rows per task before merging, so ranking touches
    at most k rows."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's tokens, at most `capacity`
    counters, plus the partition's token total (row with word None).

    Each token's counter undercounts it by at most total / (capacity + 1)."""
    counters: dict[str, int] = {}
    total = 0
    for batch in batches:
        counts = batch["word"].value_counts(dropna=False)
        total += int(counts.sum())
        for word, n in counts.items():
            counters[word] = counters.get(word, 0) + int(n)
        if len(counters) > capacity:
            values = sorted(counters.values(), reverse=True)
            cut = values[capacity]
            counters = {w: c - cut for w, c in counters.items() if c > cut}
    words = list(counters) + [None]
    yield pd.DataFrame({"word": words, "count": list(counters.values()) + [total],
                        "is_total": [False] * len(counters) + [True]})


def approx_top_tokens(token_rows: DataFrame, support: float = 0.01, capacity: int = 1000) -> DataFrame:
    """Tokens whose count is at least `support` of all tokens, with their counts.

    Bounded memory: every task keeps a Misra-Gries summary of at most
    `capacity` counters. Summaries are merged by a grouped sum; a token with
    frequency >= support * N keeps a merged counter >= (support - 1/(capacity+1)) * N,
    and at most 1 / (support - 1/(capacity+1)) tokens can reach that, so the
    candidate list has a proven size bound and is broadcast for one exact
    counting pass. Reported counts are therefore exact."""
    if not 0 < support < 1 or capacity * support <= 1:
        raise ValueError("need 0 < support < 1 and capacity > 1 / support")
    summaries = token_rows.select(F.col("word").cast("string")).mapInPandas(
        lambda it: _misra_gries(it, capacity), "word string, count long, is_total boolean")
    total = summaries.where("is_total").agg(F.sum("count")).first()[0] or 0
    floor = (support - 1.0 / (capacity + 1)) * total
    candidates = (summaries.where(~F.col("is_total")).groupBy("word").agg(F.sum("count").alias("c"))
                  .where(F.col("c") >= F.lit(floor)).select("word"))
    exact = (token_rows.join(F.broadcast(candidates), "word", "left_semi")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return exact.where(F.col("n") >= F.lit(support * total)).select(
        "word", F.col("n").cast("double").alias("est_count"))
