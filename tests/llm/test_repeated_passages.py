import random

import numpy as np

from shopflow.llm import repeated_passages
from shopflow.llm.repeated_passages import UNKNOWN, Claims, dealt, without_repeats


def plain_result(docs, length=100):
    """Look every string of `length` bytes up in those that start earlier."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        removed = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                removed[i:i + length] = True
            seen.add(data[i:i + length])
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        out[doc] = (len(data), int(removed.sum()), int((np.diff(np.append(0, removed.astype(int))) == 1).sum()), kept)
    return out


def made_up_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 19, 20, 21, 22, 40, 300)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 400, "ab" * 300, "xyz " * 500]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(3)]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            parts.insert(rng.randrange(4), passage[rng.randrange(20):len(passage) - rng.randrange(20)])
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    return texts + texts[20:40] + [texts[30].replace("a", "b", 3)] + [" ".join(word() for _ in range(20_000))]


def test_result_matches_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 30_000)
    texts = made_up_texts()
    order = list(range(len(texts)))
    random.Random(5).shuffle(order)
    docs = [(i, texts[i]) for i in order]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS doc").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(table).collect()}
    expected = plain_result(docs)
    assert got == expected
    assert sum(1 for r in expected.values() if 0 < r[1] < r[0]) > 30


def test_a_line_shared_by_all_documents_does_not_fill_its_bucket(spark, monkeypatch):
    n = 1000
    claims = Claims(np.full(n, 7), np.arange(n), np.arange(n), np.zeros(n), np.ones(n))
    rows = dealt(claims, 10, splits=True).to_pylist()
    assert len(Claims.unpacked(r["claims"] for r in rows if r["known"] == UNKNOWN)) == 2
    assert sorted(Claims.unpacked(r["claims"] for r in rows).doc) == list(range(n))

    monkeypatch.setattr(repeated_passages, "CLAIMS_AT_ONCE", 200)
    monkeypatch.setattr(repeated_passages, "HASHED_BYTES", 2000)
    rng = random.Random(8)
    noise = lambda k: "".join(rng.choices("abcdefgh ", k=k))
    line, around = noise(70), [noise(60) for _ in range(12)]
    docs = [(i, noise(50) + rng.choice(around) + line + rng.choice(around) + noise(50)) for i in range(300)]
    got = without_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain_result(docs)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "".join(random.Random(6).choices("abcdefgh ", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 500)]
    assert without_repeats(docs.limit(0)).count() == 0
