"""Phrases whose words occur together more often than apart, by language.

Texts fall into pieces at punctuation and line ends, pieces into words. Every word
starts a sequence: its language, itself and the next words of the piece, up to the
longest phrase. A phrase occurs as often as sequences start with it, so in sorted
order its count is the sum over a range of sequences.

A block of text becomes an acyclic automaton over its sorted sequences: a state for
every prefix, a count on every last transition, equal last transitions kept once. It
is cut at the same points everywhere, so each range of prefixes meets in one task,
which unites its automata and adds up the counts. A very common phrase reaches that
task once for each block, not once for each occurrence, and its continuations can
lie in several ranges: the sums of prefixes on a range's border are added afterwards. The parts of
a phrase are looked up by joining the phrases with the counts.

Edge cases: a null text is empty; a null language is `und`; repeated rows count
every time; an empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import table
from shopflow.llm.textblocks import blocks, words
from shopflow.session import stored

LONGEST = 4  # words of a phrase
MIN_COUNT = 30
TOP = 2000
COVERED_PERCENT = 80  # of a phrase's occurrences within a longer phrase, to drop it

BLOCK_BYTES = 2 << 20  # of text in one automaton
RANGE_BYTES = 4 << 20  # of text that a range of prefixes stands for, on average
MAX_RANGES = 100_000
SAMPLES = 20  # sequences for each range, to find the cuts

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
_SPACES = _BREAKS.copy()
_SPACES[list(b"\x20\x09")] = True

NO_WORD = b""  # follows the last word of a piece


def ranked(*texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct texts in byte order, and the place of each given text among them."""
    found = pa.chunked_array(texts, pa.large_binary()).combine_chunks().dictionary_encode()
    order = pc.sort_indices(found.dictionary).to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return found.dictionary.take(pa.array(order)), np.split(place[found.indices.to_numpy()], np.cumsum([len(t) for t in texts])[:-1])


def sequences(data: np.ndarray, offsets: np.ndarray, longest: int = LONGEST) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of a block of texts; for each, the text it is in and how many words follow it in its piece, `longest` - 1 at most."""
    starts, ends = words(data, offsets, _SPACES)
    lower = _LOWER[data[~_SPACES[data]]]
    bounds = np.append(0, np.cumsum(ends - starts))
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(lower)])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(_BREAKS[data])[starts] if len(starts) else starts
    changes = np.append(np.flatnonzero((piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])) + 1, len(starts))
    last = changes[np.searchsorted(changes, np.arange(len(starts)), side="right")] if len(starts) else starts
    return found, owner, np.minimum(last - np.arange(len(starts)), longest) - 1


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of numbers in order, the sum of their counts, and the place of each given row among them."""
    key, size = np.zeros(len(rows), dtype=np.int64), 1
    for column in rows.T:
        width = int(column.max(initial=0)) + 1
        if size * width >= 2 ** 63:
            distinct, key = np.unique(key, return_inverse=True)
            size = len(distinct)
        key, size = key * width + column, size * width
    distinct, place = np.unique(key, return_inverse=True)
    out = np.empty((len(distinct), rows.shape[1]), dtype=rows.dtype)
    out[place] = rows
    return out, np.bincount(place, counts, len(out)).astype(np.int64), place


def to_bytes(arrays: list[np.ndarray]) -> bytes:
    """Arrays of whole numbers, each in as few bytes as its largest needs."""
    small = [a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in arrays]
    return b"".join([np.array([[a.itemsize, len(a)] for a in small], dtype=np.uint32).tobytes(), *(a.tobytes() for a in small)])


def from_bytes(data: bytes, n: int) -> list[np.ndarray]:
    """The `n` arrays that `to_bytes` has written."""
    at, arrays = 8 * n, []
    for width, length in np.frombuffer(data, np.uint32, 2 * n).reshape(n, 2).tolist():
        arrays.append(np.frombuffer(data, f"u{width}", length, at))
        at += width * length
    return arrays


def packed(symbols: pa.Array, rows: np.ndarray, counts: np.ndarray) -> bytes:
    """The automaton that accepts the sorted `rows` with their `counts`; its numbers are places in `symbols`."""
    used = np.unique(rows)
    texts, own = symbols.take(pa.array(used)), np.searchsorted(used, rows)
    new, states = np.zeros(len(own), dtype=bool), []
    new[:1] = True
    for column in own.T[:-1]:
        new[1:] |= column[1:] != column[:-1]
        first = np.flatnonzero(new)
        states += [column[first], np.diff(np.append(first, len(own)))]  # label, and the sequences that pass through the state
    ends, end = np.unique(own[:, -1] * (int(counts.max()) + 1) + counts, return_inverse=True)
    lengths = pc.binary_length(texts).to_numpy()
    return to_bytes([lengths, np.frombuffer(texts.buffers()[2] or b"", np.uint8, int(lengths.sum())), *states,
                     end, ends // (int(counts.max()) + 1), ends % (int(counts.max()) + 1)])


def unpacked(data: bytes, depth: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(symbols, rows, counts) of an automaton."""
    lengths, letters, *states, end, labels, counts = from_bytes(data, 2 * depth + 3)
    bounds = np.append(0, np.cumsum(lengths, dtype=np.int64))
    symbols = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    columns = [np.repeat(label, through) for label, through in zip(states[::2], states[1::2])]
    return symbols, np.stack([*columns, labels[end]], axis=1, dtype=np.int32, casting="unsafe"), counts[end].astype(np.int64)


def cuts(texts: DataFrame, ranges: int, size: int, n_texts: int, longest: int) -> list[tuple[bytes, ...]]:
    """Sequences that cut their sorted order into about `ranges` ranges with similar numbers of them."""
    share = min(1.0, max(2000, ranges) / n_texts)
    each = min(1.0, 6 * SAMPLES * ranges / (share * size))

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(1)
        for rows, data, offsets in blocks(batches):
            found, owner, more = sequences(data, offsets, longest)
            for k in np.flatnonzero(rng.random(len(found)) < each).tolist():
                following = found[k:k + int(more[k]) + 1].to_pylist()
                sequence = [rows.column("lang")[int(owner[k])].as_py().encode(), *following, *[NO_WORD] * (longest - len(following))]
                yield pa.RecordBatch.from_arrays([pa.array([sequence], pa.list_(pa.binary()))], ["sequence"])

    drawn = texts.sample(share, seed=1).mapInArrow(draw, "sequence array<binary>").toArrow()["sequence"].to_pylist()
    drawn = sorted(map(tuple, drawn))
    return sorted(set(drawn[len(drawn) * k // ranges] for k in range(1, ranges))) if drawn else []


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to `longest` words that occur `min_count` times or more, as a stored
    table. The empty phrase has the number of words of the language."""
    texts = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    n_texts, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = min(MAX_RANGES, ceil(size / RANGE_BYTES))
    cut_at = cuts(texts, ranges, size, n_texts, longest) if ranges > 1 else []
    depth = longest + 1

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = pa.array([symbol for cut in cut_at for symbol in cut], pa.large_binary())
        for rows, data, offsets in blocks(batches, limit=BLOCK_BYTES):
            found, owner, more = sequences(data, offsets, longest)
            if not len(found):
                continue
            symbols, (word, spoken, border, _) = ranked(found, rows.column("lang").cast(pa.large_binary()), borders, pa.array([NO_WORD], pa.large_binary()))
            none = int(pc.index(symbols, pa.scalar(NO_WORD, pa.large_binary())).as_py())
            after = np.append(word, np.full(longest, none))
            columns = [spoken[owner], word, *(np.where(more >= k, after[k:k + len(word)], none) for k in range(1, longest))]
            # The cuts are sorted among the sequences, as sequences that never occur.
            lines, counts, place = summed(np.append(np.stack(columns, axis=1, dtype=np.int32, casting="unsafe"), border.reshape(-1, depth).astype(np.int32), axis=0),
                                          np.append(np.ones(len(word), dtype=np.int64), np.zeros(len(cut_at), dtype=np.int64)))
            starts = np.concatenate([[0], place[len(word):], [len(lines)]])
            for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                real = a + np.flatnonzero(counts[a:b])
                if len(real):
                    yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([packed(symbols, lines[real], counts[real])], pa.binary())], ["range", "automaton"])

    def unite(group: pa.Table) -> pa.Table:
        parts = [unpacked(data.as_py(), depth) for data in group["automaton"]]
        symbols, places = ranked(*(symbols for symbols, _, _ in parts))
        lines, counts, _ = summed(np.concatenate([place.astype(np.int32)[rows] for place, (_, rows, _) in zip(places, parts)]),
                                  np.concatenate([counts for _, _, counts in parts]))
        new, out = np.zeros(len(lines), dtype=bool), []
        new[0] = True
        for size in range(depth):
            new[1:] |= lines[1:, size] != lines[:-1, size]
            first = np.flatnonzero(new)
            total = np.add.reduceat(counts, first)
            kept = total >= min_count
            kept[[0, -1]] = True  # the neighbouring ranges may have more of these
            kept &= (pc.binary_length(symbols).to_numpy()[lines[first, size]] > 0) | (size == 0)
            texts = [symbols.take(pa.array(lines[first[kept], k])).cast(pa.string()) for k in range(size + 1)]
            phrase = pc.binary_join_element_wise(*texts[1:], " ") if size else pa.array([""] * int(kept.sum()), pa.string())
            out.append(pa.table([texts[0], phrase, pa.array(total[kept])], ["lang", "phrase", "n"]))
        return pa.concat_tables(out)

    partial = texts.mapInArrow(build, "range long, automaton binary").groupBy("range").applyInArrow(unite, "lang string, phrase string, n long")
    return stored(partial.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of two words or more.

    `a` is how often the phrase occurs, `l` and `r` how often the parts of its
    weakest cut do, `n` the words of the language, and `score` two million times a over
    l + r. Phrases that mostly occur inside a longer one are left out.
    """
    counts = phrase_counts(docs, text, lang, longest, min_count)
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")
    join = lambda first, length: F.array_join(F.slice("words", first, length), " ")

    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("left"), join(F.col("k") + 1, size - F.col("k")).alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: F.array_join(F.slice("words", first, length), " "))))
    covering = (phrases.where(size > 2).select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (weakest.join(covering, ["lang", "phrase"], "left")
            .where(F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {covered_percent}"))
            .select("lang", "phrase", "a", "cut.*", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of every share first, so that no task sorts all phrases of a language.
    for group in (["lang", "share"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's strongest collocations in the documents."""
    return collocations(table(spark, tables_dir, "documents"))
