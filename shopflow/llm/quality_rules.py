"""Quality filtering by weak supervision.

Each rule looks at a few counts of a whole text and votes to keep it, to reject
it, or abstains. Expectation-maximisation over all documents' votes estimates
how often each rule is right about good and about bad texts, without labels.
The verdict is the posterior probability of good quality, so one weak rule
cannot reject a text that the reliable rules vouch for.

Edge cases: a null or empty text has no words and fails the word minimum; rows
that repeat get the same verdict each; an empty table gives an empty result;
other columns of the input are not used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.storage import table
from shopflow.session import stored
from shopflow.llm.textblocks import IS_SPACE, Hashes, blocks, mixed, per_text, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
          "n_symbol_words", "n_stutters")

#: Rule: (measure, keep at or below, reject above); it abstains in between. Each kind of bad text is seen by two
#: rules at least: votes that no other rule ever supports can't be told from errors.
RULES = {
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.20, 0.30),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.20, 0.50),
    "stutters": ("try_divide(n_stutters, n_words)", 0.03, 0.15),
    "symbols": ("try_divide(n_symbols, word_chars)", 0.01, 0.04),
    "symbol_words": ("try_divide(n_symbol_words, n_words)", 0.03, 0.15),
    "capitals": ("try_divide(n_capitals, n_letters)", 0.15, 0.40),
    "word_length": ("abs(try_divide(word_chars, n_words) - 5.5)", 2.5, 5.0),
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CODE = np.arange(256)
_IS_CAPITAL = (_CODE >= 65) & (_CODE <= 90)
_IS_LETTER = _IS_CAPITAL | ((_CODE >= 97) & (_CODE <= 122))


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return shared, later


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The COUNTS of every text of a block."""
    hashes, n = Hashes(data), len(offsets) - 1
    starts, ends = words(data, offsets)
    first = np.searchsorted(starts, offsets)  # of each text's words
    owner = np.repeat(np.arange(n), np.diff(first))

    word, symbols = hashes.of(starts, ends), _IS_SYMBOL[data]
    stutter = np.zeros(len(starts), dtype=bool)
    stutter[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    symbols_before = np.append(0, np.cumsum(symbols))

    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    size = len(starts) - WINDOW_WORDS + 1
    if size > 0:
        window = np.zeros(size, dtype=np.uint64)
        for k in range(WINDOW_WORDS):
            window = window * np.uint64(0xBF58476D1CE4E5B9) + word[k:k + size]
        whole = np.flatnonzero(owner[:size] == owner[WINDOW_WORDS - 1:])
        shared, _ = _again(mixed(window[whole] + owner[whole].astype(np.uint64) * np.uint64(0x94D049BB133111EB)))
        np.add.at(covered, whole[shared], 1)
        np.add.at(covered, whole[shared] + WINDOW_WORDS, -1)

    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    border[1:][data == 10] = True
    line_starts = np.flatnonzero(border)
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[np.maximum(line_ends, 1) - 1] == 10) if len(data) else 0)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    _, later = _again(mixed(hashes.of(line_starts, line_ends) + line_owner.astype(np.uint64) * np.uint64(0x94D049BB133111EB)))

    return {
        "n_words": np.diff(first),
        "word_chars": per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(symbols, offsets),
        "n_dup_lines": np.bincount(line_owner[later], minlength=n),
        "n_repeat_words": per_text(np.cumsum(covered[:-1]) > 0, first),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_letters": per_text(_IS_LETTER[data], offsets),
        "n_capitals": per_text(_IS_CAPITAL[data], offsets),
        "n_symbol_words": per_text(symbols_before[ends] > symbols_before[starts], first),
        "n_stutters": per_text(stutter, first),
    }


def with_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The column `key` of every row, of any type, beside the COUNTS of its whole text."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            counts = text_counts(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("key"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                                             ["key", *COUNTS])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["key"], *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return rows.mapInArrow(count, schema).withColumnRenamed("key", key)


def votes(rules: dict = RULES) -> list[Column]:
    """One column for each rule: 1 to keep, -1 to reject, 0 to abstain (also where the measure is undefined)."""
    return [F.when(F.expr(measure) <= keep, 1).when(F.expr(measure) > reject, -1).otherwise(0).alias(f"vote_{name}")
            for name, (measure, keep, reject) in rules.items()]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 1000) -> tuple[float, np.ndarray]:
    """Prior log-odds of a good text, and each rule's log-odds for a vote to keep and to reject.

    `patterns` has a row for each distinct combination of votes, `counts` how
    many documents cast it. Bad texts are bad in different ways, so it starts from
    rules that seldom reject a good text and that each find a third of the bad ones.
    """
    keep, reject = (patterns == 1).astype(float), (patterns == -1).astype(float)
    prior, right_good, right_bad = 0.7, np.full(patterns.shape[1], 0.99), np.full(patterns.shape[1], 0.33)
    for _ in range(steps):
        for_keep, for_reject = np.log(right_good / (1 - right_bad)), np.log((1 - right_good) / right_bad)
        odds = np.log(prior / (1 - prior)) + keep @ for_keep + reject @ for_reject
        good = counts / (1 + np.exp(-odds))
        bad = counts - good
        # One imagined vote of each kind keeps every estimate inside (0, 1).
        prior = (good.sum() + 1) / (counts.sum() + 2)
        right_good = (good @ keep + 4) / (good @ (keep + reject) + 5)
        right_bad = (bad @ reject + 4) / (bad @ (keep + reject) + 5)
    return float(np.log(prior / (1 - prior))), np.stack([np.log(right_good / (1 - right_bad)),
                                                         np.log((1 - right_good) / right_bad)])


def log_odds(counted: DataFrame, rules: dict = RULES) -> Column:
    """Log-odds of good quality, as an expression of the COUNTS, with weights fitted to a stored table of them.

    Only the tally of distinct vote combinations, at most three to the power of
    the number of rules, comes to the driver.
    """
    cast = votes(rules)
    tally = counted.groupBy(*cast).count().collect()
    if not tally:
        return F.lit(0.0)
    prior, weights = fit_votes(np.array([r[:-1] for r in tally]), np.array([r[-1] for r in tally], dtype=float))
    odds = F.lit(prior)
    for vote, for_keep, for_reject in zip(cast, *weights.tolist()):
        odds = odds + F.when(vote == 1, for_keep).when(vote == -1, for_reject).otherwise(0.0)
    return odds


def judged(counted: DataFrame, odds: Column, threshold: float = 0.5) -> DataFrame:
    """Add `base_failed`, `quality` (posterior probability) and `kept` to a table of counts."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    scored = counted.withColumns({"base_failed": base_failed, "quality": 1 / (1 + F.exp(-odds))})
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that the rules' posterior keeps, with their columns as they are."""
    odds = log_odds(stored(with_counts(docs.select(F.lit(0).alias("key"), text), "key", text), "quality-counts"))
    rows = with_counts(docs.select(F.struct("*").alias("row"), text), "row", text)
    return judged(rows, odds).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    counted = stored(with_counts(table(spark, tables_dir, "documents")), "quality-counts")
    return judged(counted, log_odds(counted)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept", "quality")
