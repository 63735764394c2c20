"""WARC archives of web pages: write them, and read them back as a table of chunks.

Writing: each page becomes a record. Of pages with equal payloads the one with
the largest id is stored as a `response`; the others are `revisit` records that
refer to it and carry no payload. Spark writes the files, so a lost task leaves
no half-written archive behind.

Reading: a task streams its archives and returns each payload as numbered chunks
of bounded size, each with the number of bytes and the SHA-1 digest of the
payload so far. A record of any size passes through without being held in
memory, and the row marked `last` has the digest of the whole payload. Archives
are opened with Arrow's file systems (local or mounted folders, S3, GCS, HDFS).

Edge cases: a null payload is an empty one; a missing address is left out; pages
that repeat with the same id are written each, with the same type; a page
without an id is a response; an empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import table
from shopflow.session import run_folder, stored

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
HEADER_BYTES = 1 << 20
END = "\r\n\r\n"  # ends a header, and a record
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest in the alphabet of RFC 4648."""
    digest = F.sha1(text)
    fives = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Write a record for every row; payloads shorter than `min_revisit_bytes` are all stored."""
    rows = pages.select(F.col(key).cast("long").alias("id"), F.regexp_replace(uri, r"\s", "%20").alias("uri"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    digests = rows.select("id", "digest", F.octet_length("payload").alias("size"))
    # Both tables are stored, so that Spark can split a payload which a large part of all pages share.
    digests = stored(digests.where(f"size >= {int(min_revisit_bytes)}"), "payload-digests")
    shared = stored(digests.groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "shared-payloads")
    revisits = stored(digests.join(shared, "digest").where("id != response").select("id", "digest", "response").distinct(), "revisits")

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    again = F.col("response").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("payload")), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, F.lit("revisit")).otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">\r\n")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.col("uri")), F.lit("")),
        F.when(again, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                               F.lit("WARC-Refers-To: <urn:page:"), F.col("response").cast("string"), F.lit(">\r\n"))).otherwise(""),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"))
    body = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(header, line("Content-Length", F.octet_length(body)), F.lit("\r\n"), body)
    (rows.join(revisits, ["id", "digest"], "left").select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


class _Stream:
    """Reads an archive in pieces of bounded size."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, self._rest = source, b""

    def header(self) -> bytes:
        """Everything up to the next empty line, or nothing at the end of the archive."""
        while END.encode() not in self._rest:
            more = self._source.read(64 << 10)
            if not more and not self._rest.strip():
                return b""
            if not more or len(self._rest) > HEADER_BYTES:
                raise ValueError("an archive record has no complete header")
            self._rest += more
        head, _, self._rest = self._rest.partition(END.encode())
        return head

    def pieces(self, size: int, limit: int) -> Iterator[bytes]:
        """The next `size` bytes, at most `limit` at a time; one empty piece if there are none."""
        if not size:
            yield b""
        while size:
            if not self._rest:
                self._rest = self._source.read(min(size, limit))
                if not self._rest:
                    raise ValueError("an archive ends inside a record")
            piece = self._rest[:min(size, limit)]
            self._rest = self._rest[len(piece):]
            size -= len(piece)
            yield piece

    def skip(self, text: bytes) -> None:
        while len(self._rest) < len(text) and (more := self._source.read(64 << 10)):
            self._rest += more
        self._rest = self._rest.removeprefix(text)


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"^" + name + rb":[ \t]*(.*?)\r?$", head, re.M | re.I)
    return found[1].decode(errors="replace") if found else None


def record_chunks(source: pa.NativeFile, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunk rows of every record with an HTTP response in one archive."""
    stream = _Stream(source)
    while head := stream.header():
        size, kind = int(_field(head, b"Content-Length") or 0), _field(head, b"WARC-Type")
        row = {"record_id": _field(head, b"WARC-Record-ID"), "record_type": kind, "refers_to": _field(head, b"WARC-Refers-To"),
               "uri": _field(head, b"WARC-Target-URI")}
        if kind not in ("response", "revisit") or not (_field(head, b"Content-Type") or "").startswith("application/http"):
            for _ in stream.pieces(size, chunk_bytes):
                pass
        else:
            http = stream.header()
            left, done, digest = size - len(http) - len(END), 0, hashlib.sha1()
            for number, piece in enumerate(stream.pieces(left, chunk_bytes)):
                digest.update(piece)
                done += len(piece)
                row |= {"chunk": number, "payload": piece, "bytes_so_far": done, "last": done == left,
                        "digest_so_far": base64.b32encode(digest.copy().digest()).decode()}
                if kind == "revisit":  # the payload is in the record referred to
                    row |= {"bytes_so_far": int(_field(http, b"Content-Length") or 0),
                            "digest_so_far": (_field(head, b"WARC-Payload-Digest") or "").removeprefix("sha1:")}
                yield dict(row)
        stream.skip(END.encode())


def read_archives(spark: SparkSession, path: str, with_payload: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives in a folder."""
    fields = [("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
              ("chunk", pa.int64()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())]
    schema = pa.schema(fields + [("payload", pa.binary())] * with_payload)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("path").to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                rows, size = [], 0
                with system.open_input_stream(name) as source:  # unpacks by the file's ending
                    for row in record_chunks(source, chunk_bytes):
                        rows.append(row)
                        size += 500 + len(row["payload"]) * with_payload
                        if not with_payload:
                            row["payload"] = None
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # The scan deals files to tasks by their size; their contents aren't read by it.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    return files.mapInArrow(read, "record_id string, record_type string, refers_to string, uri string, chunk long, bytes_so_far long, "
                                  "digest_so_far string, last boolean" + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record's payload and type."""
    path = run_folder(spark, "web-archives")
    write_archives(table(spark, tables_dir, "pages"), path)
    number = lambda column: F.expr(f"try_cast(regexp_extract({column}, '<urn:page:(-?[0-9]+)>', 1) AS bigint)")
    return read_archives(spark, path, with_payload=False).where("last").select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
