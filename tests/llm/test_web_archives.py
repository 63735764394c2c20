import base64
import gzip
import hashlib
import io
from pathlib import Path

import pyarrow as pa

from shopflow.llm.web_archives import archived_pages, read_archives, record_chunks, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


# Made-up pages.
PAGES = [(1, "http://a.example/1", "<p>one</p>"), (2, None, None), (3, "http://a.example/\r\n3", "é\r\n\r\nWARC/1.1\r\n\r\n"), (4, "", ""),
         (5, "x", "<p>one</p>"), (6, "x", "<p>one</p>"), (7, "big", "0123456789 " * 400_000)]


def test_round_trip_of_types_and_digests(spark, scratch):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, scratch).collect()}
    last = {digest(h): i for i, _, h in PAGES}
    assert got == {i: (len((h or "").encode()), digest(h), *(("response", None) if last[digest(h)] == i else ("revisit", last[digest(h)])))
                   for i, _, h in PAGES}


def test_large_payloads_come_in_chunks_with_running_digests(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{scratch}/out", min_revisit_bytes=5)
    rows = sorted((r.record_id, r.chunk, r) for r in read_archives(spark, f"{scratch}/out", chunk_bytes=100_000).collect())
    big = [r for key, _, r in rows if key == "<urn:page:7>"]
    whole = b"".join(bytes(r.payload) for r in big)
    assert whole.decode() == PAGES[6][2] and max(len(r.payload) for r in big) <= 100_000 and len(big) >= 44
    assert big[3].digest_so_far == base64.b32encode(hashlib.sha1(whole[:big[3].bytes_so_far]).digest()).decode()
    assert [r.last for r in big] == [False] * (len(big) - 1) + [True]
    assert [r.record_type for key, _, r in rows if key in ("<urn:page:2>", "<urn:page:4>")] == ["response"] * 2
    files = list(Path(f"{scratch}/out").glob("*.gz"))
    assert sum(gzip.open(f).read().count(b"WARC-Record-ID:") for f in files) == len(PAGES)


def test_an_id_with_two_payloads_keeps_both(spark, scratch):
    pages = [(1, "x", "shared"), (1, "x", "its own"), (2, "y", "shared")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/out")
    got = sorted((r.record_id, r.record_type, bytes(r.payload)) for r in read_archives(spark, f"{scratch}/out").collect())
    assert got == [("<urn:page:1>", "response", b"its own"), ("<urn:page:1>", "revisit", b""), ("<urn:page:2>", "response", b"shared")]


def test_other_records_are_passed_over_and_broken_ones_reported():
    info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert list(record_chunks(pa.PythonFile(io.BytesIO(info * 3), mode="r"))) == []
    try:
        list(record_chunks(pa.PythonFile(io.BytesIO(info[:-6]), mode="r")))
        raise AssertionError("a cut archive passed")
    except ValueError as error:
        assert "ends inside a record" in str(error)


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).count() == 0
