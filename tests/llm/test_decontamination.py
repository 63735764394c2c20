import random
import re

from shopflow.llm import decontamination
from shopflow.llm.decontamination import leaks


def plain_leaks(docs, items):
    def words(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def grams(own, n):
        return {tuple(own[i:i + n]) for i in range(len(own) - n + 1)}

    out = {}
    for i, item in items:
        own = words(item)
        wanted = grams(own, min(5, len(own))) if own else set()
        for d, doc in docs:
            if wanted and len(wanted & grams(words(doc), min(5, len(own)))) >= 0.8 * len(wanted):
                out[d, i] = len(wanted)
    return out


def made_up_tables():
    rng = random.Random(1)
    items = [(i, " ".join(f"q{rng.randrange(900)}" for _ in range(rng.choice([1, 3, 5, 12, 40, 59])))) for i in range(40)]
    items += [(40, None), (41, " ,. "), (42, items[7][1])]
    docs = [(0, None), (1, ""), (2, "...")]
    for d in range(3, 80):
        body = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 80, 3000]))]
        for _ in range(rng.randrange(3)):
            part = items[rng.randrange(40)][1].split()
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "changed"
            body[len(body) // 2:len(body) // 2] = part
        docs.append((d, ("  " if d % 2 else ", ").join(body).upper()))
    return docs, items


def test_leaks_match_a_plain_search(spark, monkeypatch):
    docs, items = made_up_tables()
    expected = plain_leaks(docs, items)
    assert len(expected) > 30
    tables = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS hash"),
              spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS length", "4 AS doc"))
    assert {(r.doc_id, r.item_id): r.n_shingles for r in leaks(*tables).collect()} == expected
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 0)
    assert {(r.doc_id, r.item_id): r.n_shingles for r in leaks(*tables).collect()} == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert leaks(docs, items).count() == 0 and leaks(some, items).count() == 0
    assert leaks(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
