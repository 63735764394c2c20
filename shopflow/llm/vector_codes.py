"""Compression of vectors into a few one-byte codes, with codebooks learned in exact integers.

Components become whole numbers and each vector is cut into equal parts. Every
part position has its own codebook; a part's code is the index of the nearest
entry, and in every round each entry moves to the mean of its parts.

The parts are stored once, in flat blocks along a Hilbert curve, so a block holds
neighbours. A block keeps its bounding box and its sum. In a round, the distances
from the box to all entries leave a short list of entries that can be nearest to
anything inside; only those are compared with the block's parts, and a block with
a single candidate is added by its sum. All parts of a vector stay in the task
that read it, so nothing but sums for each entry is shuffled, however many equal
vectors there are.

Edge cases: vectors that are null, empty, or hold null, non-finite or huge
components (`codable`) are left out, and so are those of another length than most. Of
rows with the same id, the smallest vector can start a codebook, and all are coded. A null id
comes after all others. Ties go to the lower index. An empty table gives an
empty result; other columns are not used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.storage import table
from shopflow.session import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

CHUNK_VALUES = 1 << 20  # components in one stored row
BLOCK_PARTS = 32
CURVE_BITS = 4  # of each component


def codable(vector: str, scale: int = SCALE) -> Column:
    """Whether all components are finite, and small enough for squared distances to fit 64 bits."""
    most = F.lit(2.0 ** 61 / scale ** 2) / F.size(vector)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(x.cast("double") * x.cast("double") < most, F.lit(False))
                                                      & ~F.isnan(x)), F.lit(False))


def curve_order(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Order of the rows of `points` along a Hilbert curve through their bounding box (Skilling's transform)."""
    low, high = points.min(axis=0), points.max(axis=0)
    axes = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.astype(np.uint8)
    for bit in reversed(range(1, bits)):
        here, below = np.uint8(1 << bit), np.uint8((1 << bit) - 1)
        for axis in axes:
            inverted = (axis & here) != 0
            swapped = np.where(inverted, np.uint8(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inverted, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = [np.where(axes[-1] & np.uint8(1 << bit), np.uint8((1 << bit) - 1), np.uint8(0)) for bit in range(1, bits)]
    axes ^= np.bitwise_xor.reduce(flips, axis=0)
    planes = np.concatenate([axes >> np.uint8(bit) & np.uint8(1) for bit in reversed(range(bits))])
    key = np.packbits(np.pad(planes, ((0, -len(planes) % 64), (0, 0))), axis=0)
    return np.lexsort(np.ascontiguousarray(key.T).view(">u8").T[::-1])


def blocks_of(values: np.ndarray, parts: int = PARTS) -> dict[str, np.ndarray]:
    """The parts of the vectors `values`, by position and in curve order, with the box and sum of every block."""
    flat = values.reshape(len(values), parts, -1).transpose(1, 0, 2)
    order = np.stack([curve_order(own) for own in flat])
    flat = np.take_along_axis(flat, order[:, :, None], axis=1)
    starts = np.arange(0, len(values), BLOCK_PARTS)
    return {"places": order.astype(np.int32), "values": flat.astype(np.int32),
            "low": np.minimum.reduceat(flat, starts, axis=1).astype(np.int32),
            "high": np.maximum.reduceat(flat, starts, axis=1).astype(np.int32),
            "sums": np.add.reduceat(flat, starts, axis=1)}


def stored_blocks(vectors: DataFrame, key: str, vector: str, label: str, parts: int, scale: int) -> DataFrame:
    """The codable vectors as a stored table; a row has the blocks of up to `CHUNK_VALUES` components."""
    rows = vectors.where(codable(vector, scale)).select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"),
                                                        F.col(vector).cast("array<double>").alias("vector"))
    arrays = {"places": np.int32, "values": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}
    schema = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("keys", T.ArrayType(T.LongType())),
                           T.StructField("labels", T.ArrayType(rows.schema["label"].dataType)),
                           *(T.StructField(name, T.BinaryType()) for name in arrays)])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                if size % parts:
                    continue
                same = np.flatnonzero(sizes == size)
                step = max(1, CHUNK_VALUES // size)
                for at in range(0, len(same), step):
                    chosen = batch.take(pa.array(same[at:at + step]))
                    numbers = chosen.column("vector").flatten().to_numpy().reshape(-1, size)
                    made = blocks_of(np.floor(numbers * scale).astype(np.int64), parts)
                    lists = [pa.array([chosen.column(c)], pa.list_(chosen.column(c).type)) for c in ("key", "label")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), *lists, *(pa.array([made[c].astype(kind).tobytes()], pa.binary()) for c, kind in arrays.items())],
                        schema.names)

    return stored(rows.mapInArrow(pack, schema), "vector-blocks")


def nearest(values: np.ndarray, low: np.ndarray, high: np.ndarray, book: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray | None]]:
    """For every block of parts: its place, the short list of entries, and the distances from its parts to them.

    An entry is on the list unless its least distance to the box exceeds another
    entry's greatest. With a single entry on the list, no distances are computed.
    """
    size = np.abs(values).max(initial=0) + np.abs(book).max(initial=0)
    exact = np.float64 if int(size) ** 2 * book.shape[1] < 2 ** 52 else np.int64  # floats hold such numbers exactly, and multiply faster
    entries, squares = book.astype(exact), (book.astype(exact) ** 2).sum(axis=1)
    for k in range(len(low)):
        below, above = low[k] - book, book - high[k]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=1)
        short = np.flatnonzero(least <= greatest.min())
        here = slice(k * BLOCK_PARTS, (k + 1) * BLOCK_PARTS)
        if len(short) == 1:
            yield here, short, None
            continue
        own = values[here].astype(exact)
        yield here, short, (own ** 2).sum(axis=1)[:, None] - 2 * (own @ entries[short].T) + squares[short]


def _arrays(row: dict, parts: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(places, values, low, high, sums) of each part position of a stored row."""
    width = row["size"] // parts
    places = np.frombuffer(row["places"], np.int32).reshape(parts, -1)
    shaped = [np.frombuffer(row[c], kind).reshape(parts, -1, width).astype(np.int64)
              for c, kind in (("values", np.int32), ("low", np.int32), ("high", np.int32), ("sums", np.int64))]
    return zip(places, *shaped)


def moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)  # the last column counts
        for batch in batches:
            for row in batch.to_pylist():
                for total, book, (_, values, low, high, sums) in zip(totals, books, _arrays(row, parts)):
                    codes = np.full(len(values), entries)
                    for k, (here, short, distances) in enumerate(nearest(values, low, high, book)):
                        if distances is None:
                            total[short[0], :width] += sums[k]
                            total[short[0], width] += len(values[here])
                        else:
                            codes[here] = short[distances.argmin(axis=1)]
                    order = np.argsort(codes, kind="stable")
                    used, starts = np.unique(codes[order], return_index=True)
                    with_count = np.append(values, np.ones((len(values), 1), dtype=np.int64), axis=1)
                    added = np.add.reduceat(with_count[order], starts, axis=0)
                    total[used[used < entries]] += added[used < entries]
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "value"])

    columns = blocks.select("size", "places", "values", "low", "high", "sums")
    summed = columns.mapInArrow(add, "slot long, value long").groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    totals[summed["slot"].to_numpy()] = summed["value"].to_numpy()
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(key, label, code, error) of every vector."""
    parts = len(books)
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("label", blocks.schema["labels"].dataType.elementType),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.select(["size", "places", "values", "low", "high", "sums"]).to_pylist()):
                keys, labels = batch.column("keys")[at].values, batch.column("labels")[at].values
                codes, errors = np.zeros((len(keys), parts), dtype=np.uint8), np.zeros(len(keys), dtype=np.int64)
                for part, (book, (places, values, low, high, _)) in enumerate(zip(books, _arrays(row, parts))):
                    for here, short, distances in nearest(values, low, high, book):
                        if distances is None:
                            distances = ((values[here] - book[short]) ** 2).sum(axis=1)[:, None]
                        codes[places[here], part] = short[distances.argmin(axis=1)]
                        errors[places[here]] += distances.min(axis=1).astype(np.int64)
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [keys, labels, pa.array([text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)], pa.string()), pa.array(errors)],
                    schema.names)

    return blocks.mapInArrow(encode, schema)


def first_books(vectors: DataFrame, blocks: DataFrame, key: str, vector: str, size: int, parts: int, entries: int, scale: int) -> np.ndarray:
    """Codebooks of the parts of the vectors with the smallest ids."""
    # A stored row gives its smallest ids only, so repeated ids aren't all sorted.
    few = blocks.select(F.explode(F.slice(F.array_sort(F.array_distinct("keys")), 1, entries)).alias("first"))
    few = few.distinct().orderBy(F.asc_nulls_last("first")).limit(entries)
    same = F.col(key).cast("long").eqNullSafe(F.col("first"))
    rows = (vectors.where(codable(vector, scale) & (F.size(vector) == size)).join(F.broadcast(few), same)
            .groupBy("first").agg(F.min(F.col(vector).cast("array<double>")).alias("vector")).orderBy(F.asc_nulls_last("first")).collect())
    numbers = np.floor(np.array([r.vector for r in rows]) * scale).astype(np.int64)
    return numbers.reshape(len(rows), parts, size // parts).transpose(1, 0, 2)


def compressed(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(key, label, code, error) of every codable vector as a stored table, and the codebooks by part and entry.

    `code` has two hexadecimal digits for each part, `error` is the squared
    distance between the scaled vector and what its code stands for.
    """
    if entries > 256:
        raise ValueError("a code of one byte has 256 entries at most")
    blocks = stored_blocks(vectors, key, vector, label, parts, scale)
    sizes = blocks.groupBy("size").agg(F.sum(F.size("keys")).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        books = np.zeros((parts, 0, 0), dtype=np.int64)
    else:
        blocks = blocks.where(F.col("size") == sizes["size"])
        books = first_books(vectors, blocks, key, vector, sizes["size"], parts, entries, scale)
        for _ in range(rounds):
            books = moved(blocks, books)
    return stored(coded(blocks, books), "vector-codes"), books


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and the codebooks' digest."""
    codes, books = compressed(table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
