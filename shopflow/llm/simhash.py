"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

A text's fingerprint has 64 bits; each is set if it is set in over half of the
hashes of the text's word shingles. Two texts link if their fingerprints differ
in `radius` bits at most, and linked texts form components.

Candidates: the 64 bits are cut into eight bytes. Two differing bits touch two
bytes at most, so any linked pair agrees on the other six, and meets in one of
the 28 tables keyed by six bytes. A key leaves 16 bits open, so no group holds
more than 65,536 distinct fingerprints, however large the corpus or its groups
of copies. Inside a group the fingerprints are stored as 64 vertical bit planes;
each fingerprint is compared with the one `shift` places further on for all
places at once, and differing bits are added up by carry-save counters.

Edge cases: a null or empty text and one without words has fingerprint zero and
links like any other; a text with fewer words than a shingle is one shingle;
repeated rows are copies of each other; an empty table gives an empty result;
other columns are not used. A row without an id gets the component of its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopflow.llm.storage import table
from shopflow.operators.components import connected_components
from shopflow.session import stored
from shopflow.llm.textblocks import blocks

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BYTES, _OPEN_BYTES = 8, 2  # a key leaves this many bytes of a fingerprint open, one for each bit of the radius


def shingle_hashes(text: bytes, length: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of `length` words, joined by one space; ASCII capitals count as small letters."""
    words = text.translate(_LOWER).split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    length = min(length, len(words))
    return [xxh64_intdigest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[:len(words) - length + 1].tolist(), (ends[length - 1:] - 1).tolist())]


def fingerprints_of(texts: list[bytes], length: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit number."""
    hashes = [np.array(shingle_hashes(text, length), dtype=np.uint64) for text in texts]
    out = np.zeros(len(texts), dtype=np.uint64)
    for k, own in enumerate(hashes):
        if len(own):
            bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            out[k] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(own), bitorder="little").view(np.uint64)[0]
    return out


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint as a signed long) of every row."""
    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            whole = data.tobytes()
            own = fingerprints_of([whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], length)
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(own.view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(fingerprint, "key long, fingerprint long").withColumnRenamed("key", key)


def within_radius(prints: np.ndarray, shift: int, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each place, whether its fingerprint and the one `shift` places on differ in `radius` bits at most.

    `planes` are the fingerprints' bit planes, 64 places in a word, with a spare
    last word. Stops as soon as every place has exceeded the radius.
    """
    skip, rest = divmod(shift, 64)
    n_words = planes.shape[1] - 1 - skip
    moved = planes[:, skip:skip + n_words] >> np.uint64(rest)
    if rest:
        moved |= planes[:, skip + 1:skip + 1 + n_words] << np.uint64(64 - rest)
    differ = moved ^ planes[:, :n_words]
    counters = [np.zeros(n_words, dtype=np.uint64) for _ in range((radius + 1).bit_length())]
    over = np.zeros(n_words, dtype=np.uint64)
    for bit in range(0, 64, 2):
        first, second, ones = differ[bit], differ[bit + 1], counters[0]
        either = first ^ second
        carry = (first & second) | (either & ones)
        counters[0] = either ^ ones
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 6 and _exceeds(counters, over, radius).all():
            return np.zeros(len(prints) - shift, dtype=bool)
    near = ~_exceeds(counters, over, radius, as_words=True)
    return np.unpackbits(near.view(np.uint8), bitorder="little")[:len(prints) - shift].astype(bool)


def _exceeds(counters: list[np.ndarray], over: np.ndarray, radius: int, as_words: bool = False) -> np.ndarray:
    """Bits of the places whose count is over the radius; whole words by default."""
    above, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above if as_words else above == np.uint64(0xFFFFFFFFFFFFFFFF)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of packed bits, one for each bit of the fingerprints, and a spare word at the end."""
    size = -(-len(prints) // 64) * 64 + 64
    bits = np.zeros((64, size), dtype=np.uint8)
    bits[:, :len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def links_in_groups(groups: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints of the same group, enough of them to connect all that are linked.

    `groups` must be sorted. A link between two that are connected already is left out.
    """
    place = np.arange(len(groups))
    root = place.copy()
    left, right, shift = [], [], 1

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    while True:
        # Keep the groups that reach this far and aren't connected as a whole.
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(groups)))
        roots = root[place]
        open_ = (sizes > shift) & (np.minimum.reduceat(roots, starts) != np.maximum.reduceat(roots, starts)) if len(starts) else sizes > 0
        if not open_.any():
            break
        if shift == 1 or open_.mean() < 0.7:
            kept = np.repeat(open_, sizes)
            groups, prints, place = groups[kept], prints[kept], place[kept]
            planes = bit_planes(prints)
        near = within_radius(prints, shift, planes, radius) & (groups[shift:] == groups[:-shift])
        at = np.flatnonzero(near)
        at = at[root[place[at]] != root[place[at + shift]]]
        for a, b in zip(place[at].tolist(), place[at + shift].tolist()):
            x, y = find(a), find(b)
            if x != y:
                root[max(x, y)] = min(x, y)
                left.append(a)
                right.append(b)
        if len(at):
            while (root[root] != root).any():
                root = root[root]
        shift += 1
    return np.array(left, dtype=int), np.array(right, dtype=int)


def linked_copies(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between representatives of fingerprints; `prints` has distinct (fingerprint, rep)."""
    if radius > _OPEN_BYTES:
        raise ValueError(f"a radius over {_OPEN_BYTES} needs keys of fewer bytes")
    masks = [sum(0xFF << 8 * k for k in range(_BYTES) if k not in left_out) for left_out in combinations(range(_BYTES), _OPEN_BYTES)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
    keyed = prints.select("fingerprint", "rep", keys.alias("table", "key"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((4, 0), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                new = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("table", "key", "fingerprint", "rep")])
                rest = np.concatenate([rest, new], axis=1)
            change = np.flatnonzero((rest[:2, 1:] != rest[:2, :-1]).any(axis=0)) + 1
            whole = rest.shape[1] if batch is None else int(change[-1]) if len(change) else 0  # the last group may go on
            if whole:
                groups = np.zeros(whole, dtype=np.int64)
                groups[change[change < whole]] = 1
                a, b = links_in_groups(np.cumsum(groups), rest[2, :whole].copy().view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(rest[3, a]), pa.array(rest[3, b])], ["a", "b"])
                rest = rest[:, whole:]

    return keyed.repartition("table", "key").sortWithinPartitions("table", "key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id) of every row; the component is the smallest key reachable over links."""
    own = stored(with_fingerprints(docs, key, text, length), "fingerprints")
    prints = stored(own.groupBy("fingerprint").agg(F.min(key).alias("rep")), "fingerprint-reps")
    component = connected_components(linked_copies(prints, radius)).withColumnRenamed("node", "rep")
    labelled = stored(prints.join(component, "rep", "left")
                      .select("fingerprint", F.coalesce("component", "rep").alias("component_id")), "fingerprint-components")
    return own.join(labelled, "fingerprint").select(key, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS,
                radius: int = RADIUS) -> DataFrame:
    """The rows of `docs` with the smallest key of their component, once each. Rows without a key stay."""
    found = stored(near_duplicates(docs, key, text, length, radius), "near-duplicates")
    kept = docs.join(found.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(docs.columns)
    repeated = stored(found.where(f"`{key}` IS NOT NULL").groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key]))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its component of near copies."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
