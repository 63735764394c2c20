"""URL filters: listed sites first, gradient-boosted trees on the address itself for all others.

A rule names a host and the start of a path; it fits that host and its subdomains,
and the longest fitting rule decides. Whatever no rule fits is judged by trees over
lexical features: length, depth, digits, entropy, parameters, and the share of
blocked addresses among labelled ones with the same host endings or first folder.
The trees learn from labelled URLs; the rules' own verdicts serve as labels if
there are no others.

Host endings and folders are counted in a fixed number of hash buckets, so the
statistics that every task needs have a bounded size however many sites there are.
Training reads a sample of `TRAIN_ROWS` labelled URLs at most; the statistics
count all of them.

Edge cases: a null URL and one without `://` have an empty host and path, fit no
rule and are judged like an empty address; with labels of one kind only, everything
else gets that verdict, and without labels all is allowed; repeated rows are judged
alike; an empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.storage import table
from shopflow.session import stored

#: (verdict, host and start of the path), for the query over web pages.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]

TRAIN_ROWS = 200_000
TRAIN_PARTS = 8
BUCKETS = 1 << 14
PRIOR_ROWS = 20  # imagined labelled URLs of average kind in every bucket
TREES, DEPTH = 20, 4
ENDINGS = 3  # host endings of one, two and three labels


def address(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL column."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def fitting_rule(rules: list[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    choice = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((F.col(host) == site) | F.col(host).endswith(f".{site}")) & F.col(path).startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


@F.pandas_udf(T.DoubleType())
def entropy(texts: pd.Series) -> pd.Series:
    """Bits of information in a byte of each text, by how often its bytes occur."""
    def of(text: str) -> float:
        counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8))
        shares = counts[counts > 0] / max(1, counts.sum())
        return float(-(shares * np.log2(shares)).sum())
    return texts.map(of)


def groups() -> list[Column]:
    """Hash buckets of the host endings and of the first folder."""
    keys = [F.substring_index("host", ".", -k) for k in range(1, ENDINGS + 1)] + [F.substring_index("path", "/", 2)]
    return [F.pmod(F.xxhash64(F.lit(level), key), F.lit(BUCKETS)) for level, key in enumerate(keys)]


def features(urls: DataFrame, shares: DataFrame, url: str = "url") -> DataFrame:
    """`urls` (with host and path) and a vector of `features`. `shares` has (bucket, n_labelled, share)."""
    text = F.coalesce(F.col(url), F.lit(""))
    count = lambda column, pattern: F.length(F.regexp_replace(column, f"[^{pattern}]", "")).cast("double")
    length = F.length(text).cast("double")
    own = [length, F.length("host").cast("double"), count(F.col("path"), "/"), count(text, "0-9") / F.greatest(length, F.lit(1.0)),
           entropy(text), count(text, "&="), count(F.col("host"), "-")]
    for k, bucket in enumerate(groups()):
        seen = F.broadcast(shares.select(F.col("bucket").alias(f"_bucket{k}"), F.col("n_labelled").alias(f"_n{k}"), F.col("share").alias(f"_share{k}")))
        urls = urls.withColumn(f"_at{k}", bucket).join(seen, F.col(f"_at{k}") == F.col(f"_bucket{k}"), "left")
        own += [F.coalesce(f"_share{k}", F.lit(-1.0)), F.log1p(F.coalesce(f"_n{k}", F.lit(0)).cast("double"))]
    return urls.withColumn("features", array_to_vector(F.array(*own)))


def trained(labelled: DataFrame, url: str = "url", blocked: str = "blocked", rows: int = TRAIN_ROWS) -> Callable[[DataFrame], DataFrame]:
    """Learn from labelled URLs. Returns a function that adds `host`, `path` and the verdict `guess` to a table's URLs."""
    host, path = address(url)
    labelled = labelled.select(F.col(url), F.col(blocked).cast("double").alias("label"), host.alias("host"), path.alias("path")).where("label IS NOT NULL")
    n, mean = labelled.agg(F.count("*"), F.avg("label")).first()
    if not n or mean in (0, 1):
        return lambda urls: urls.withColumns({"host": host, "path": path, "guess": F.lit("block" if mean == 1 else "allow")})
    counted = labelled.select("label", F.explode(F.array(*groups())).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n_labelled"), F.sum("label").alias("n_blocked"))
    shares = stored(counted.select("bucket", "n_labelled", ((F.col("n_blocked") + mean * PRIOR_ROWS) / (F.col("n_labelled") + PRIOR_ROWS)).alias("share")), "url-shares")
    sample = labelled if n <= rows else labelled.sample(rows / n, seed=1)
    learned = stored(features(sample, shares, url).select("features", "label").repartition(TRAIN_PARTS), "labelled-urls")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(learned)

    def guess(urls: DataFrame) -> DataFrame:
        known = urls.columns
        found = model.transform(features(urls.withColumns({"host": host, "path": path}), shares, url))
        return found.select(*known, "host", "path", F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("guess"))
    return guess


def verdicts(urls: DataFrame, key: str = "page_id", url: str = "url", rules: list[tuple[str, str]] = RULES,
             labelled: DataFrame | None = None) -> DataFrame:
    """(key, host, path, rule, verdict) of every row. `labelled` has (url, blocked); without it, the rules label the URLs they fit."""
    urls = urls.select(F.col(key), F.col(url).cast("string").alias("url"))
    if labelled is None:
        host, path = address("url")
        ruled = urls.select("url", host.alias("host"), path.alias("path")).withColumn("chosen", fitting_rule(rules))
        labelled = ruled.where("chosen IS NOT NULL").select("url", (F.col("chosen.verdict") == "block").alias("blocked"))
    found = trained(labelled)(urls).withColumn("chosen", fitting_rule(rules))
    return found.select(key, "host", "path", F.col("chosen.rule").alias("rule"), F.coalesce("chosen.verdict", "guess").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each web page, judged by its address alone."""
    return verdicts(table(spark, tables_dir, "pages"))
