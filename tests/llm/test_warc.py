"""Pages survive the way into archives and back."""

import gzip
import hashlib

import pytest

from brook.llm import warc


def test_round_trip(spark, small_tables_dir):
    stored = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{small_tables_dir}/pages.parquet").collect()]
    odd = [(9001, None, None), (9002, "u v", ""), (9003, "u", "x" * 99), (9004, "u", "x" * 99), (9005, "u", "é" * 40_000), (9006, "w", "é" * 40_000),
           (9007, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 900), (9008, "u", "0\r\n\r\n" * 30), (9008, "u", "0\r\n\r\n" * 30), (None, "u", "y" * 200)]
    pages = spark.createDataFrame([(*r, "x") for r in stored + odd], "page_id long, url string, html string, digest string").repartition(3)
    first = {}
    for i, _, html in sorted(stored + odd, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", i)
    expected = set()
    for i, _, html in stored + odd:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != i
        expected.add((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    found = [tuple(r) for r in warc.archived_pages(pages).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_broken_framing_is_an_error():
    body = warc.chunked(b"abcdef", 4)
    assert warc.unchunked(body) == b"abcdef" and warc.unchunked(warc.chunked(b"")) == b""
    with pytest.raises(ValueError):
        warc.unchunked(body.replace(b"4\r\n", b"3\r\n"))


def test_archive_of_another_writer(spark, tmp_path):
    # made-up records, each a gzip member of its own, the pages with and without chunk framing
    def record(kind, name, block):
        return gzip.compress(b"WARC/1.0\r\nWARC-Type: %b\r\nwarc-record-id:<urn:uuid:%b>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
                             % (kind, name, len(block), block))

    page = b"x\r\n\r\n" * 400_000
    (tmp_path / "a.warc.gz").write_bytes(
        record(b"warcinfo", b"0", b"software: none") + record(b"response", b"1", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page)
        + record(b"request", b"2", b"GET / HTTP/1.1\r\n\r\n")
        + record(b"response", b"3", b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n" + warc.chunked(b"abc")))
    found = {r.record_id: (r.page_id, bytes(r.payload)) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert found == {"<urn:uuid:1>": (None, page), "<urn:uuid:3>": (None, b"abc")}


def test_cut_archive_is_an_error():
    whole = gzip.compress(b"a" * 5000)
    assert b"".join(warc._unpacked(whole + whole)) == b"a" * 10_000
    with pytest.raises(ValueError):
        list(warc._unpacked(whole[:-12]))
