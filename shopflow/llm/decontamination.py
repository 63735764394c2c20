"""Benchmark decontamination: find short test items inside long documents.

An item counts as leaked into a document that holds at least `threshold` of the
item's distinct word shingles. Documents are far longer than items, so the
resemblance of whole texts says nothing; the search is for containment.

Items are partitioned by size. An item of n shingles may miss m of them and
still pass, so its MinHash sketch keeps the m + 1 smallest hashes: a document
that holds enough of the item must hold one of these. Candidates are the
documents in which any sketched hash occurs; they are then verified by counting
the shingles that document and item share.

Edge cases: words are runs of letters and digits in lower case, so punctuation,
case and spacing don't hide a leak; an item with fewer words than a shingle is
one shingle of its own length; null and empty texts hold no words and never
match; repeated documents or items count once for each id; empty tables give an
empty result; other columns are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import table
from shopflow.session import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: Sketches of up to this many hashes (24 bytes each in memory) are sent to every executor; larger ones are joined by shuffling.
BROADCAST_HASHES = 1_000_000


def with_words(texts: DataFrame) -> DataFrame:
    """Replace `text` by the array of its words."""
    plain = F.trim(F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{L}\p{N}]+", " ")))
    return texts.withColumn("text", plain).where("text != ''").withColumn("words", F.split("text", " ")).drop("text")


def shingles(length: int | Column) -> Column:
    """A hash of each run of `length` words of the column `words`."""
    length = F.lit(length) if isinstance(length, int) else length
    places = F.sequence(F.lit(1), F.size("words") - length + 1)
    return F.when(F.size("words") >= length, F.transform(places, lambda i: F.xxhash64(F.slice("words", i, length))))


def item_shingles(items: DataFrame, item: str, length: int, threshold: float) -> DataFrame:
    """(item_id, item, length, n_shingles, hash, sketched): the distinct shingles of every item."""
    own = F.least(F.size("words"), F.lit(length))
    needed = F.ceil(F.size("hashes") * F.lit(threshold)).cast("int")
    return (with_words(items.select(F.col(item).alias("item_id"), F.col("text").cast("string")).distinct())
            .withColumn("length", own).withColumn("item", F.xxhash64("item_id", "words"))
            .withColumn("hashes", F.array_sort(F.array_distinct(shingles(F.col("length")))))
            .select("item_id", "item", "length", F.size("hashes").alias("n_shingles"), needed.alias("needed"),
                    F.posexplode("hashes").alias("place", "hash"))
            .withColumn("sketched", F.expr("place <= n_shingles - needed")).drop("place"))


def leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", length: int = SHINGLE_WORDS,
          threshold: float = THRESHOLD) -> DataFrame:
    """(key, item, n_shingles, n_shared, containment) for every document and item that it contains."""
    wanted = stored(item_shingles(items, item, length, threshold), "item-shingles")
    # At most one length for each number of words up to a full shingle.
    lengths = sorted(r.length for r in wanted.select("length").distinct().collect()) or [length]
    texts = docs.select(F.col(key).alias("doc"), F.col("text").cast("string"))

    def hashed(some: DataFrame) -> DataFrame:
        per_length = [F.struct(F.lit(n).alias("length"), shingles(n).alias("hashes")) for n in lengths]
        if len(lengths) == 1:
            return with_words(some).select("doc", F.lit(lengths[0]).alias("length"), F.explode(shingles(lengths[0])).alias("hash"))
        return (with_words(some).select("doc", F.inline(F.array(*per_length)))
                .select("doc", "length", F.explode("hashes").alias("hash")))

    sketch = wanted.where("sketched").select("length", "hash", "item")
    if sketch.count() <= BROADCAST_HASHES:
        sketch = F.broadcast(sketch)
    found = stored(hashed(texts).join(sketch, ["length", "hash"]).select("doc", "item").distinct(), "leak-candidates")

    suspects = texts.join(found.select("doc").distinct(), "doc", "left_semi")
    shared = (found.join(wanted, "item").join(hashed(suspects).distinct(), ["doc", "length", "hash"])
              .groupBy("doc", "item_id", "item", "n_shingles", "needed").agg(F.count("*").alias("n_shared"))
              .where("n_shared >= needed"))
    return (shared.groupBy("doc", "item_id").agg(F.max(F.struct(
                (F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_shingles", "n_shared")).alias("best"))
            .select(F.col("doc").alias(key), F.col("item_id").alias(item), "best.n_shingles", "best.n_shared", "best.containment"))


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """The rows of `docs` that contain no item. Leaks are known by key, so rows without a key stay."""
    found = stored(leaks(docs, items, key, item).select(key).distinct(), "leaking-documents")
    return docs.join(found, key, "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of the item's shingles found."""
    return leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
