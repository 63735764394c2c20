import random

import numpy as np
import xxhash

from shopflow.operators.components import connected_components
from shopflow.llm.simhash import links_in_groups, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=2):
    component = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one", "Über two", "a b c"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 300]))]
        texts += [" ".join(words), "\t".join(words).upper(), " ".join(words[:-1] + ["end"]), " ".join(words[1:])]
    return texts + [" ".join(f"w{i}" for i in range(50_000))]


def test_components_match_a_comparison_of_all_pairs(spark):
    docs = spark.createDataFrame([(i * 3, t, "x", i) for i, t in enumerate(made_up_texts())],
                                 "doc_id long, text string, fingerprint string, rep int")
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect()}
    expected = plain_components(prints)
    assert got == {k: (prints[k], expected[k]) for k in prints}
    assert len(set(expected.values())) < len(expected)


def test_bit_sliced_links_connect_what_is_within_the_radius():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 6, dtype=np.uint64)
    prints = np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)) ^
                             (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)) for c in centres])
    groups = np.sort(rng.integers(0, 4, len(prints)))
    a, b = links_in_groups(groups, prints)
    component = {}
    for g in range(4):
        component |= plain_components({int(i): int(prints[i]) for i in np.flatnonzero(groups == g)})
    assert all(component[int(x)] == component[int(y)] for x, y in zip(a, b))
    assert len(prints) - len(a) == len(set(component.values()))


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_and_stars_are_one_component(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 50)] + [(7, 530), (9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(100, 161)} == {100} and {got[i] for i in [7, *range(500, 550)]} == {7}
