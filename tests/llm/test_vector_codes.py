import hashlib
import math
import random

import numpy as np

from shopflow.llm.vector_codes import ENTRIES, compressed, curve_order, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, code string, error string"


def plain_codes(rows, rounds=4, parts=4, scale=1024):
    """The same codes by comparing every part with every entry, in Python integers."""
    kept = [(k, [math.floor(scale * x) for x in v], lab) for k, v, lab, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: tuple(v[p * width:(p + 1) * width])
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    starts = {}
    for k, v, _ in kept:
        starts[k] = min(starts.get(k, v), v)
    books = [[cut(starts[k], p) for k in sorted(starts)[:ENTRIES]] for p in range(parts)]
    near = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        codes = [[near(v, p) for p in range(parts)] for _, v, _ in kept]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(v, p) for (_, v, _), c in zip(kept, codes) if c[p] == e]
                if own:
                    books[p][e] = tuple(sum(x) // len(own) for x in zip(*own))
    out = []
    for k, v, lab in kept:
        code = [near(v, p) for p in range(parts)]
        out.append((k, bytes(code).hex(), sum(far(cut(v, p), books[p][c]) for p, c in enumerate(code)), lab))
    return sorted(out, key=repr), books


def made_up_vectors():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(12)]
    as_float = lambda v: [float(np.float32(x)) for x in v]
    rows = [(i, as_float([x + rng.gauss(0, 0.05) for x in rng.choice(centres)]), rng.choice(["a", "b", None])) for i in range(700, 0, -1)]
    rows += [(1000 + i, rows[5][1], "a") for i in range(150)]  # many equal vectors
    rows += [(3, rows[9][1], "b"), (3, rows[9][1], "b")]  # a repeated id
    rows += [(2, None, "a"), (4, [], "a"), (5, [0.5] * 7 + [None], "a"), (6, [0.5] * 7 + [float("nan")], None), (7, [float("inf")] * 8, "a")]
    rng.shuffle(rows)
    return [(*r, "x", "y") for r in rows]


def test_codes_match_a_comparison_with_every_entry(spark):
    rows = made_up_vectors()
    expected, books = plain_codes(rows)
    codes, learned = compressed(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted([tuple(r) for r in codes.select("key", "code", "error", "label").collect()], key=repr) == expected
    assert learned.tolist() == [[list(e) for e in book] for book in books]


def test_large_components_and_odd_lengths(spark):
    """Numbers that floats can't hold exactly when squared, and rows that can't be coded."""
    rng = random.Random(8)
    rows = [(i, [float(rng.randrange(-100_000, 100_000)) for _ in range(4)], None, "", "") for i in range(300)]
    odd = [(900, [1.0] * 3, "", "", ""), (901, [1.0] * 8, "", "", ""), (902, [1e30] * 4, "", "", "")]
    codes, _ = compressed(spark.createDataFrame(rows + odd, SCHEMA))
    assert sorted([tuple(r) for r in codes.select("key", "code", "error", "label").collect()], key=repr) == plain_codes(rows)[0]


def test_neighbours_on_the_curve_are_one_step_apart():
    points = np.array([(x, y, z) for x in range(16) for y in range(16) for z in range(16)])
    line = points[curve_order(points)]
    assert (np.abs(np.diff(line, axis=0)).sum(axis=1) == 1).all()


def test_query_adds_up_labels(spark, scratch):
    rows = made_up_vectors()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    got = vector_codes(spark, scratch).collect()
    expected, books = plain_codes(rows)
    total = {lab: sum(e[2] for e in expected if e[3] == lab) for lab in ("a", "b", None)}
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted((k, c, e, total[lab]) for k, c, e, lab in expected)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}


def test_no_rows(spark):
    assert compressed(spark.createDataFrame([], SCHEMA))[0].count() == 0
    assert compressed(spark.createDataFrame([(1, None, None, "", "")], SCHEMA))[0].count() == 0
