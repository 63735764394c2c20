import re
from collections import Counter

import numpy as np
import pytest

from shopflow.llm.quality_rules import fit_votes, good_documents, judged, log_odds, quality_verdicts, with_counts
from shopflow.session import stored

# Made-up texts for the tests.
TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h a b c d e f g h", "x y\nx y\n\nx y \nz\n", "é# ü$ 　|\n| é#\r\nend",
         "the same " * 40, " ".join(f"w{i % 13}" for i in range(200)), "tail\x0bof\x0cwords", "\n".join(["line one", "line two"] * 30),
         " ".join(f"word{i}" for i in range(30_000))]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r[0]: tuple(r[1:6]) for r in with_counts(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def test_estimation_recovers_the_rules_accuracies():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.7
    accuracy = [0.95, 0.9, 0.8, 0.7, 0.6]
    votes = np.stack([np.where(rng.random(len(good)) < 0.3, 0, np.where(rng.random(len(good)) < a, 1, -1) * np.where(good, 1, -1))
                      for a in accuracy], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, weights = fit_votes(patterns, counts.astype(float))
    assert abs(1 / (1 + np.exp(-prior)) - 0.7) < 0.05
    assert list(weights[0]) == sorted(weights[0], reverse=True)


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").selectExpr("doc_id", "quality = 1 AS good")
    rows = quality_verdicts(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("n_words >= 20").collect()
    wrong = [r.doc_id for r in rows if r.kept != r.good]
    assert len(rows) > 3000 and len(wrong) < 0.01 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_tables_and_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counted = stored(with_counts(docs), "test")
    got = judged(counted, log_odds(counted)).collect()
    assert [(r.doc_id, r.base_failed, r.kept) for r in got] == [(i, True, False) for i, _ in rows]
    assert good_documents(docs).count() == 0
