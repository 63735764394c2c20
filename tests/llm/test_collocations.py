import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from shopflow.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain_collocations(rows, min_count, top=2000, longest=4):
    """The same result by counting every phrase in one dictionary."""
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= min_count:
            cuts = [(2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[lang, p] = (score, a, f[lang, p[:k]], f[lang, p[k:]])
    covered = {(lang, p[i:j]) for (lang, p), (_, a, _, _) in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and 100 * a >= 80 * f[lang, p[i:j]]}
    out = []
    for lang in n:
        own = sorted((-s, -a, " ".join(p).encode(), l, r) for (of, p), (s, a, l, r) in found.items() if of == lang and (of, p) not in covered)
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(own[:top])]
    return sorted(out)


def made_up_texts():
    rng = random.Random(6)
    words = ["the", "The", "of", "a", "Ärger", "ärger", "x y", "|", "état", "new", "york", "𝒳", "日本"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "!"]) for _ in range(rng.randrange(60)))
        rows.append((i, text + rng.choice(["", "in New York City today", "new york"]), rng.choice(["en", "de", None, "", "a b"]), "x", 1))
    rows += [(1000, None, "en", "x", 1), (1001, "", "fr", "x", 1), (1002, " .\n", None, "x", 1), (1003, "one", "und", "x", 1)]
    return rows + [(2000 + i, "the very same text of every copy", "en", "x", 1) for i in range(200)] + [(9, "far out " * 30_000, "nl", "x", 1)]


def test_matches_plain_counting(spark, monkeypatch):
    """With small blocks and ranges, so that common phrases lie in several of both."""
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for range_bytes in (2_000, 1 << 30):
        monkeypatch.setattr(c, "RANGE_BYTES", range_bytes)
        monkeypatch.setattr(c, "BLOCK_BYTES", 3_000)
        got = sorted(tuple(r) for r in c.collocations(docs, min_count=4).collect())
        assert got == plain_collocations(rows, 4)
    assert sorted(tuple(r) for r in c.collocations(docs, min_count=4, top=3).collect()) == plain_collocations(rows, 4, 3)


def test_automaton_keeps_sequences_and_counts():
    rng = np.random.default_rng(2)
    rows, counts, place = c.summed(rng.integers(0, 6, (500, 5)), rng.integers(1, 2**40, 500))
    assert (np.lexsort(rows.T[::-1]) == np.arange(len(rows))).all() and len(place) == 500
    symbols = pa.array([b"", b"a", "é".encode(), b"long word", b"x", b"z"], pa.large_binary())
    texts, again, same = c.unpacked(c.packed(symbols, rows, counts), 5)
    assert texts.to_pylist() == symbols.to_pylist() and (again == rows).all() and (same == counts).all()


def test_no_rows(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert c.collocations(spark.createDataFrame([(1, None, None, "", 1)], SCHEMA)).count() == 0
