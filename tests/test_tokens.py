"""Token counts, top tokens, the heavy-hitter sketch and distinct estimates."""

import collections
import random

from pyspark.sql import functions as F

from shopflow.operators import reports, text
from tests.builders import lines


def test_word_count_two_spaces(spark):
    df = lines(spark, ["aa  aa  bb  cc  aa  bb", "a b", "x,y", "", "  "])
    got = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert got == {"aa": 3, "bb": 2, "cc": 1, "a b": 1, "x,y": 1, "": 1}


def test_count_by_key_exact(spark):
    df = lines(spark, ["aa", "bb", "aa", "cc", "aa", "bb", "Aa", "aa "])
    got = {r.element: r["count"] for r in text.count_by_key(df).collect()}
    assert got == {"aa": 3, "bb": 2, "cc": 1, "Aa": 1, "aa ": 1}


def test_top_tokens_ties(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    got = [(r["rank"], r.word) for r in text.top_tokens(counts, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_heavy_hitters_against_exact_counts(spark):
    rng = random.Random(7)
    words = ["hot"] * 900 + ["warm"] * 150 + ["mild"] * 60 + [f"w{rng.randrange(3000)}" for _ in range(8000)]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    exact = collections.Counter(words)
    n = len(words)
    got = {r.word: r.est_count for r in text.approx_top_tokens(df, support=0.01, capacity=200).collect()}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got and abs(got[w] - c) <= 0.02 * c
        if c < 0.005 * n:
            assert w not in got


def test_distinct_estimates_within_five_percent(spark):
    rows = [("2024-01-01", f"m{i % 5000}") for i in range(20000)] + [("2024-01-02", "m1")] * 10
    df = spark.createDataFrame(rows, "log_date string, mid string")
    got = {r.log_date: r.devices_est for r in reports.approx_daily_distinct(df, "mid", "devices_est").collect()}
    assert abs(got["2024-01-01"] - 5000) <= 250 and abs(got["2024-01-02"] - 1) <= 0.05


def test_word_count_counts_sum_to_tokens(spark):
    df = lines(spark, ["a  b  a", "  c", "d  ", ""])
    counts = text.word_count(df)
    total = text.tokens(df).count()
    assert counts.agg(F.sum("count")).first()[0] == total == 7
