"""SentencePiece encoding and decoding of whole texts.

Pieces never go on past the end of a word, so each distinct word of a batch is
encoded once. The new words of a batch are joined into one text and indexed by a
suffix array. A binary search finds every vocabulary piece's range of
occurrences there; each occurrence is an edge from its first to its last
character. Edges sorted by position then answer which neighbouring symbols may
join, and relaxing them by the vocabulary's priorities, all words at once, gives
the same ids as the SentencePiece library.

The model is a byte-pair model with byte fallback and without text
normalisation; its file is read once, where the job starts.

Edge cases: a null text has null ids, an empty one no ids; characters outside
the vocabulary become byte pieces; a literal U+2581 decodes to a space, as in
the library; repeated rows are encoded each; other columns are not used.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: Characters indexed at once, and distinct words whose ids a task remembers. They bound memory, not the result.
INDEX_CHARS = 400_000
KNOWN_WORDS = 400_000
#: Words of more characters are joined one by one: all at once, each round would pass over the whole word.
LONG_WORD = 200

_NONE = np.iinfo(np.int32).max


class PieceTable:
    """The vocabulary of a byte-pair model, in a form that travels to tasks."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.char_ids = {self.pieces[i]: i for i in plain if len(self.pieces[i]) == 1}
        joined = sorted((i for i in plain if len(self.pieces[i]) > 1), key=lambda i: -model.get_score(i))
        self.joined_ids = np.array(joined, dtype=np.int32)  # in order of priority
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", self.pieces[i]) for i in joined):
            raise ValueError("this vocabulary has pieces that go on past the end of a word")
        self.decoded = [self.pieces[i].replace(SPACE, " ").encode() for i in ids]
        for i in ids:
            if model.is_control(i):
                self.decoded[i] = b""
        for b, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([b])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        return b"".join([self.decoded[i] for i in ids]).decode(errors="replace")[1:]


class _Index:
    """A suffix array over character codes, ordered by the first 4 * 2**levels characters."""

    def __init__(self, codes: np.ndarray, levels: int) -> None:
        padded = np.concatenate([codes, np.zeros(4, np.uint64)])
        keys = sum(padded[k:k + len(codes)] << np.uint64(48 - 16 * k) for k in range(4))
        self.keys: list[np.ndarray] = []
        for level in range(levels + 1):
            if level:
                later = np.zeros(len(codes), dtype=np.uint64)
                later[:-reach] = ranks[reach:]
                keys = ranks << np.uint64(32) | later
            self.suffixes = np.argsort(keys)
            in_order = keys[self.suffixes]
            first = np.append(True, in_order[1:] != in_order[:-1])
            self.keys.append(in_order[first])
            ranks = np.empty(len(codes), dtype=np.uint64)
            ranks[self.suffixes] = np.cumsum(first).astype(np.uint64) - np.uint64(1)
            reach = 4 << level
        self.starts = np.append(np.flatnonzero(first), len(codes))

    def ranks_with_prefix(self, codes: np.ndarray, lengths: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row of `codes`, the range of ranks whose strings start with its first `lengths` characters."""
        if level == 0:
            given = np.arange(4) < lengths[:, None]
            low, high = (sum(np.where(given[:, k], codes[:, k], np.uint64(fill)) << np.uint64(48 - 16 * k) for k in range(4))
                         for fill in (0, 0xFFFF))
            return np.searchsorted(self.keys[0], low), np.searchsorted(self.keys[0], high, side="right")
        half = codes.shape[1] // 2
        from_, to = self.ranks_with_prefix(codes[:, :half], np.minimum(lengths, half), level - 1)
        after, before = self.ranks_with_prefix(codes[:, half:], np.maximum(lengths - half, 0), level - 1)
        start = from_.astype(np.uint64) << np.uint64(32)
        longer = lengths > half
        end = np.where(longer, start + before.astype(np.uint64), to.astype(np.uint64) << np.uint64(32))
        start = np.where(longer, start + after.astype(np.uint64), start)
        end = np.where(from_ == to, start, end)
        return np.searchsorted(self.keys[level], start), np.searchsorted(self.keys[level], end)

    def occurrences(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of `codes`, position) of every occurrence."""
        low, high = (self.starts[r] for r in self.ranks_with_prefix(codes, lengths, len(self.keys) - 1))
        found = high - low
        rows = np.repeat(np.arange(len(codes)), found)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(found) - found, found)
        return rows, self.suffixes[low[rows] + within]


class WordEncoder:
    """Encodes many words at once."""

    def __init__(self, pieces: PieceTable) -> None:
        self._pieces = pieces
        alphabet = sorted({c for i in pieces.joined_ids for c in pieces.pieces[i]} | set(pieces.char_ids))
        self._codes = np.full(0x110000, len(alphabet) + 1, dtype=np.uint64)  # one code for all characters outside the vocabulary
        self._codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self._char_ids = np.full(len(alphabet) + 2, -1, dtype=np.int32)
        for c, i in pieces.char_ids.items():
            self._char_ids[int(self._codes[ord(c)])] = i
        joined = [pieces.pieces[i] for i in pieces.joined_ids]
        self._lengths = np.array([len(p) for p in joined])
        self._width = int(self._lengths.max()) + 1
        self._levels = max(0, int(np.ceil(np.log2((self._width - 1) / 4))))
        self._joined = np.zeros((len(joined), 4 << self._levels), dtype=np.uint64)
        for row, p in zip(self._joined, joined):
            row[:len(p)] = self._codes[[ord(c) for c in p]]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype=np.uint32)
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes + 1) - sizes - 1
        codes = self._codes[chars]
        codes[first + sizes] = 0
        # Edges, sorted by position: cell (position, length) holds the piece's priority.
        edges = np.full(len(codes) * self._width, _NONE, dtype=np.int32)
        rank, place = _Index(codes, self._levels).occurrences(self._joined, self._lengths)
        edges[place * self._width + self._lengths[rank]] = rank

        done = [self._joined_one_by_one(edges, int(first[k]), int(first[k] + sizes[k])) for k in np.flatnonzero(sizes > LONG_WORD)]
        short = np.repeat(sizes <= LONG_WORD, sizes)
        starts = np.flatnonzero(codes)[short]
        word = np.repeat(np.arange(len(words)), sizes)[short]
        ends, kinds = starts + 1, np.full(len(starts), -1, dtype=np.int32)  # kinds: the joined piece's priority
        while len(starts):
            # Priority of joining each symbol with the next one.
            length = ends[1:] - starts[:-1]
            fits = (word[1:] == word[:-1]) & (length < self._width)
            joins = np.full(len(starts), _NONE, dtype=np.int32)
            at = np.flatnonzero(fits)
            joins[at] = edges[starts[at] * self._width + length[at]]
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(joins, heads)
            counts = np.diff(np.append(heads, len(starts)))
            open_ = np.repeat(best != _NONE, counts)
            done.append((starts[~open_], ends[~open_], kinds[~open_]))
            chosen = np.flatnonzero((joins == np.repeat(best, counts)) & open_)
            if not len(chosen):
                break
            # Of joins that overlap, every second one, from the left.
            run = np.append(True, np.diff(chosen) > 1)
            run_start = np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
            ends[chosen], kinds[chosen] = ends[chosen + 1], joins[chosen]
            open_[chosen + 1] = False
            starts, ends, kinds, word = starts[open_], ends[open_], kinds[open_], word[open_]
        starts, ends, kinds = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int),) * 3
        order = np.argsort(starts, kind="stable")
        starts, kinds = starts[order], kinds[order]
        ids = np.where(kinds >= 0, self._pieces.joined_ids[np.maximum(kinds, 0)], self._char_ids[codes[starts].astype(int)])
        owner = np.searchsorted(first, starts, side="right") - 1
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # characters outside the vocabulary, as bytes
            own = [chr(c).encode() for c in chars[starts[unknown]]]
            widths = np.ones(len(ids), dtype=np.int64)
            widths[unknown] = [len(b) for b in own]
            as_bytes = np.repeat(ids < 0, widths)
            ids, owner = np.repeat(ids, widths), np.repeat(owner, widths)
            ids[as_bytes] = self._pieces.byte_ids[np.frombuffer(b"".join(own), dtype=np.uint8)]
        return ids.astype(np.int32), np.bincount(owner, minlength=len(words))

    def _joined_one_by_one(self, edges: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, kinds) of a long word's pieces, from a queue of possible joins."""
        width = self._width
        sizes, before, kinds = [1] * (stop - start), list(range(-1, stop - start - 1)), [-1] * (stop - start)
        pairs = edges[np.arange(start, stop - 1) * width + 2]
        queue = [(int(pairs[at]), int(at), 2) for at in np.flatnonzero(pairs != _NONE)]
        heapify(queue)
        while queue:
            kind, at, size = heappop(queue)
            following = at + sizes[at]
            if not sizes[at] or following >= len(sizes) or sizes[at] + sizes[following] != size:
                continue  # one of the two has been joined since
            sizes[following], sizes[at], kinds[at] = 0, size, kind
            following = at + size
            if following < len(sizes):
                before[following] = at
            for left, right in ((before[at], at), (at, following)):
                if left >= 0 and right < len(sizes) and sizes[left] + sizes[right] < width:
                    kind = edges.item((start + left) * width + sizes[left] + sizes[right])
                    if kind != _NONE:
                        heappush(queue, (kind, left, sizes[left] + sizes[right]))
        starts = np.flatnonzero(sizes)
        return start + starts, start + starts + np.array(sizes)[starts], np.array(kinds, dtype=np.int32)[starts]


_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")


class TextEncoder:
    """Encodes batches of texts and remembers the words it has seen."""

    def __init__(self, pieces: PieceTable) -> None:
        self._encoder = WordEncoder(pieces)
        self._forget()

    def _forget(self) -> None:
        self._known: defaultdict[str, int] = defaultdict(count().__next__)  # numbered as they are met
        self._ids, self._bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        known, before, parts = self._known, len(self._known), []
        for text in texts:
            words = _WORDS.findall((SPACE + text).replace(" ", SPACE)) if text else []
            parts.append(np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)))
        self._learn(list(islice(known, before, None)))
        words = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        counts = self._bounds[words + 1] - self._bounds[words]
        ends = np.cumsum(counts)
        ids = self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._bounds[words] - (ends - counts), counts)]
        total = np.append(0, ends)
        text_ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        return ids, np.diff(np.append(0, total[text_ends]))


    def _learn(self, words: list[str]) -> None:
        """Encode new words, about INDEX_CHARS characters at a time."""
        sizes = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
        at = 0
        while at < len(words):
            limit = (sizes[at - 1] if at else 0) + INDEX_CHARS
            stop = max(at + 1, int(np.searchsorted(sizes, limit, side="right")))
            ids, counts = self._encoder.encode(words[at:stop])
            self._ids = np.concatenate([self._ids, ids])
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(counts)])
            at = stop


def with_ids(docs: DataFrame, model_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, n_ids, restored) of every row; `restored` says whether decoding the ids gives the text back."""
    pieces = docs.sparkSession.sparkContext.broadcast(PieceTable(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces.value
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = rows.column("text").to_pylist()
                ids, counts = encoder.encode([t or "" for t in texts])
                ends = np.append(0, np.cumsum(counts))
                restored = [None if t is None else vocabulary.decode(ids[a:b].tolist()) == t
                            for t, a, b in zip(texts, ends[:-1], ends[1:])]
                missing = np.array([t is None for t in texts] + [False])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32), mask=missing), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), lists, pa.array(counts.astype(np.int64), mask=missing[:-1]), pa.array(restored, pa.bool_())],
                    ["key", "ids", "n_ids", "restored"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, "key long, ids array<int>, n_ids long, restored boolean").withColumnRenamed("key", key)


def document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, with the check that they decode to its text."""
    return with_ids(table(spark, tables_dir, "documents"))
