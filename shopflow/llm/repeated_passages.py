"""Remove passages that repeat across a corpus, byte for byte.

A byte is removed if it lies in a string of `length` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.

Strings are compared by their hashes, without sorting suffixes. Every string of `length` bytes ("window")
belongs to the bucket of one q-gram inside it, the one with the smallest hash, so
equal windows always meet in the same bucket. Neighbouring windows share their
q-gram and travel as one run. Buckets with a single run are final at once. In the
others, runs are told apart by the identifier of all bytes they reach, which
settles whole runs; and only where one bucket holds different runs is it split
again, by the identifiers of the single windows.

A task first settles the runs that repeat among those at hand, so a bucket
receives one run from each such set at most for each content, however often a
passage occurs. If a set has several contents for a bucket, the bucket needs only
two of them to know that it must be split; the others go to the split directly.
So a q-gram that very many documents share never fills a task with its bucket.

Edge cases: null and empty texts have no bytes and lose none; rows that repeat
with the same id are one document given twice and get the same result; a row
without an id is kept whole and not compared; an empty table gives an empty
result; other columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import table
from shopflow.session import stored
from shopflow.llm.textblocks import Hashes, blocks, mixed

LENGTH = 100
GRAM = 48

#: Bytes of text whose claims make up one part of the bucket range. A task compares one part at a time.
PART_BYTES = 4 << 20

#: Claims that a task settles among themselves before it sends them on, and bytes of text it hashes at once.
CLAIMS_AT_ONCE = 300_000
HASHED_BYTES = 512 << 10

#: Buckets and contents are known by this many bits each.
_BITS = 48
_SHIFT = np.uint64(64 - _BITS)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH,
                gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their smallest q-gram: first position, count, bucket, content."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(data)
    grams = hashes.of_length(gram)
    # Hash and position in one number: the smallest gives the leftmost of the smallest q-grams.
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, length - gram + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach:width - reach + n])
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    whole = np.flatnonzero(text[:n] == text[length - 1:])
    anchor = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(whole) != 1))) if len(whole) else np.zeros(0, int)
    starts, counts = whole[heads], np.diff(np.append(heads, len(whole)))
    # Smallest hashes are small numbers; mixed again they spread over the whole bucket range.
    return starts, counts, mixed(grams[anchor[heads]]), hashes.of(starts, starts + counts + length - 1)


class Claims:
    """Runs of windows on their way to the buckets, as arrays of equal length."""

    TYPES = {"bucket": np.uint64, "content": np.uint64, "doc": np.int64, "start": np.int32, "count": np.int32}

    def __init__(self, *columns: np.ndarray) -> None:
        self.columns = [np.asarray(c).astype(t, copy=False) for c, t in zip(columns, self.TYPES.values())]
        self.bucket, self.content, self.doc, self.start, self.count = self.columns

    def __len__(self) -> int:
        return len(self.bucket)

    def __getitem__(self, rows: np.ndarray | slice) -> Claims:
        return Claims(*(c[rows] for c in self.columns))

    @classmethod
    def joined(cls, parts: list[Claims]) -> Claims:
        return cls(*(np.concatenate([np.zeros(0, dtype=t), *(p.columns[k] for p in parts)]) for k, t in enumerate(cls.TYPES.values())))

    def packed(self) -> bytes:
        """Compressed bytes: buckets in order as differences, and each column by the place of its bytes."""
        columns = [np.diff(self.bucket, prepend=np.uint64(0)), *self.columns[1:]]
        planes = (np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
        return zstandard.compress(b"".join(planes), 1)

    @classmethod
    def unpacked(cls, parts: Iterable[bytes]) -> Claims:
        found, width = [], sum(np.dtype(t).itemsize for t in cls.TYPES.values())
        for part in parts:
            data, at, columns = np.frombuffer(zstandard.decompress(part), dtype=np.uint8), 0, []
            n = len(data) // width
            for kind in cls.TYPES.values():
                size = np.dtype(kind).itemsize
                columns.append(np.ascontiguousarray(data[at:at + n * size].reshape(size, n).T).view(kind).ravel())
                at += n * size
            found.append(cls(np.cumsum(columns[0], dtype=np.uint64), *columns[1:]))
        return cls.joined(found)

    def compared(self) -> tuple[Claims, np.ndarray, np.ndarray]:
        """The claims in order, whether each repeats an earlier one, and whether its bucket holds several contents."""
        own = self[np.lexsort((self.start, self.doc, self.content, self.bucket))]
        if not len(own):
            return own, np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
        new_bucket = np.append(True, own.bucket[1:] != own.bucket[:-1])
        new_content = new_bucket | np.append(True, own.content[1:] != own.content[:-1])
        first = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
        heads = np.flatnonzero(new_bucket)
        several = np.add.reduceat(new_content.astype(np.int64), heads) > 1
        return own, (own.doc != own.doc[first]) | (own.start != own.start[first]), np.repeat(several, np.diff(np.append(heads, len(own))))


#: What is known of packed claims: nothing yet, that they repeat earlier ones, or that their bucket holds several contents.
UNKNOWN, REPEATS, MIXED = range(3)
_PACKED = "part int, known int, claims binary"


def dealt(claims: Claims, n_parts: int, splits: bool) -> pa.RecordBatch:
    """A batch's claims by part of the bucket range, after settling those that repeat within the batch.

    Those are merged into spans, which only need to reach their document. If mixed
    buckets will be split (`splits`), so do all claims but two of a mixed bucket.
    """
    own, again, _ = claims.compared()
    known = own[again]
    known = known[np.lexsort((known.start, known.doc))]
    heads = np.append(True, (known.doc[1:] != known.doc[:-1]) | (known.start[1:] != known.start[:-1] + known.count[:-1])) if len(known) else again[:0]
    spans = known[heads]
    if len(known):
        last = np.append(np.flatnonzero(heads)[1:], len(known)) - 1
        spans.count[:] = known.start[last] + known.count[last] - spans.start
    spans.bucket[:], spans.content[:] = 0, 0
    own = own[~again]
    inner = np.zeros(len(own), dtype=bool)
    if splits:
        inner[1:-1] = (own.bucket[1:-1] == own.bucket[:-2]) & (own.bucket[1:-1] == own.bucket[2:])
    mixed, own = own[inner], own[~inner]
    mixed.bucket[:], mixed.content[:] = 0, 0
    groups = [(UNKNOWN, own.bucket // np.uint64(-(-(1 << _BITS) // n_parts)), own)]
    for known, what in ((REPEATS, spans), (MIXED, mixed)):
        home = what.doc % n_parts
        order = np.argsort(home, kind="stable")
        groups.append((known, home[order], what[order]))
    rows = []
    for known, where, what in groups:
        edges = np.flatnonzero(np.append(True, where[1:] != where[:-1])) if len(what) else np.zeros(0, int)
        rows += [(int(where[a]), known, what[a:b].packed()) for a, b in zip(edges, [*edges[1:], len(what)])]
    return pa.RecordBatch.from_pylist([dict(zip(("part", "known", "claims"), r)) for r in rows],
                                      pa.schema([("part", pa.int32()), ("known", pa.int32()), ("claims", pa.binary())]))


def run_claims(texts: DataFrame, length: int, gram: int, n_parts: int) -> DataFrame:
    """Claims of all runs of the corpus."""
    def claim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for rows, data, offsets in blocks(batches, limit=HASHED_BYTES):
            starts, counts, bucket, content = window_runs(data, offsets, length, gram)
            text = np.searchsorted(offsets, starts, side="right") - 1
            found.append(Claims(bucket >> _SHIFT, content >> _SHIFT, rows.column("doc").to_numpy(zero_copy_only=False)[text],
                                starts - offsets[text], counts))
            if sum(map(len, found)) >= CLAIMS_AT_ONCE:
                yield dealt(Claims.joined(found), n_parts, splits=True)
                found = []
        yield dealt(Claims.joined(found), n_parts, splits=True)

    return texts.mapInArrow(claim, _PACKED)


def window_claims(packed: DataFrame, length: int, n_parts: int) -> DataFrame:
    """Claims of the single windows of each row's `runs`; a window's hash is divided into bucket and content."""
    def claim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for doc, text, runs in zip(*(batch.column(c) for c in ("doc", "packed", "runs"))):
                runs = np.array([(r["start"], r["count"]) for r in runs.as_py()])
                starts = np.unique(np.repeat(runs[:, 0] - np.cumsum(runs[:, 1]) + runs[:, 1], runs[:, 1]) + np.arange(runs[:, 1].sum()))
                data = np.frombuffer(zstandard.decompress(text.as_py()), dtype=np.uint8)
                starts = starts[starts + length <= len(data)]
                own = Hashes(data).of(starts, starts + length)
                found.append(Claims(own >> _SHIFT, own & np.uint64((1 << int(_SHIFT)) - 1), np.full(len(starts), doc.as_py()), starts,
                                    np.ones(len(starts))))
                if len(found) % 100 == 0 and sum(map(len, found)) >= CLAIMS_AT_ONCE:
                    yield dealt(Claims.joined(found), n_parts, splits=False)
                    found = []
        yield dealt(Claims.joined(found), n_parts, splits=False)

    return packed.mapInArrow(claim, _PACKED)


def compared(claims: DataFrame) -> DataFrame:
    """Claims that repeat earlier ones (`again`), and first ones whose bucket also holds other contents."""
    def compare(part: pa.Table) -> pa.Table:
        packed = list(zip(part.column("known").to_pylist(), part.column("claims").to_pylist()))
        unknown, spans, open_ones = (Claims.unpacked(c for known, c in packed if known == kind) for kind in (UNKNOWN, REPEATS, MIXED))
        own, again, mixed = unknown.compared()
        own, again = own[again | mixed], again[again | mixed]
        columns = [np.concatenate([getattr(claims, c) for claims in (spans, open_ones, own)]) for c in ("doc", "start", "count")]
        again = np.concatenate([np.ones(len(spans), dtype=bool), np.zeros(len(open_ones), dtype=bool), again])
        return pa.table([*columns, again], ["doc", "start", "count", "again"])

    return claims.groupBy("part").applyInArrow(compare, "doc long, start int, count int, again boolean")


def packed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, packed): texts compressed for shuffling."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zstandard.compress((t.as_py() or "").encode(), 3) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(packed, pa.binary())], ["doc", "packed"])

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).mapInArrow(pack, "doc long, packed binary")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) of every row; `kept` are the remaining bytes, which may cut characters."""
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + size // PART_BYTES
    runs = stored(compared(run_claims(texts, length, gram, n_parts)), "repeated-runs")
    packed = packed_texts(docs, key, text)
    place = F.collect_list(F.struct("start", "count"))
    mixed = runs.where("NOT again").groupBy("doc").agg(place.alias("runs"))
    windows = compared(window_claims(packed.join(mixed, "doc"), length, n_parts)).where("again")
    spans = stored(runs.where("again").unionByName(windows).groupBy("doc").agg(place.alias("runs")), "repeated-spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            out = []
            for packed_text, found in zip(batch.column("packed"), batch.column("runs")):
                data = zstandard.decompress(packed_text.as_py())
                steps = np.zeros(len(data) + 1, dtype=np.int32)
                if found.is_valid:
                    own = np.array([(r["start"], r["start"] + r["count"] + length - 1) for r in found.as_py()]).clip(max=len(data))
                    np.add.at(steps, own[:, 0], 1)
                    np.add.at(steps, own[:, 1], -1)
                removed = np.cumsum(steps[:-1]) > 0
                n_spans = int((removed & ~np.append(False, removed[:-1])).sum()) if len(removed) else 0
                out.append((len(data), int(removed.sum()), n_spans, np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()))
            columns = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                                             ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return (packed.join(spans, "doc", "left").mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("doc", key))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document, with a digest of what remains."""
    found = without_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
