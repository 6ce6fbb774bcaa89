"""Web archives (WARC 1.1): writing pages and reading them back.

Pages are HTTP responses with chunked transfer framing.  A long record is written
in segments.  Reading groups the continuation records by the record they continue,
puts them in order, verifies the total length and takes off the chunk framing.
Only segmented records are shuffled; all others are complete where they are read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.tables import read_text_table
from brook.session import new_run_dir

#: Bytes of a record's block before it continues in another record, and of a transfer chunk.
SEGMENT_BYTES, CHUNK_BYTES = 16 << 10, 4 << 10
#: Payloads of fewer bytes are always stored, never referred to.
SMALLEST_REVISIT = 100
RECORDS_PER_FILE = 20_000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_ID = re.compile(rb"<urn:x-page:(-?\d+):")
_END = "\r\n\r\n"
#: Bytes of an archive unpacked at a time.
_STEP = 1 << 20


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP chunked transfer framing."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; an error if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a transfer chunk doesn't end where its length says")
        parts.append(body[end + 2:at])
        at += 2


def _record(kind: bytes, record_id: bytes, block: bytes, **fields: bytes | None) -> bytes:
    head = b"".join(b"WARC-%b: %b\r\n" % (k.replace("_", "-").encode(), v) for k, v in fields.items() if v is not None)
    return (b"WARC/1.1\r\nWARC-Type: %b\r\nWARC-Record-ID: %b\r\n%bContent-Length: %d\r\n\r\n%b"
            % (kind, record_id, head, len(block), block))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            uri = re.sub(rb"[\x00-\x20]", lambda m: b"%%%02X" % m[0][0], (row["url"] or "about:blank").encode())
            common = {"Target_URI": uri, "Date": row["written_at"].encode(), "Payload_Digest": b"sha256:" + row["digest"].encode()}
            own = row["record_id"].encode()
            if row["refers_to"] is not None:
                out.append(_record(b"revisit", own, _HTTP, Refers_To=row["refers_to"].encode(), **common,
                                   Profile=b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
                continue
            block = _HTTP + chunked(row["payload"])
            parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
            out.append(_record(b"response", own, parts[0], Segment_Number=b"1" if len(parts) > 1 else None, **common))
            for n, part in enumerate(parts[1:], 2):
                out.append(_record(b"continuation", own[:-1] + b":%d>" % n, part, Segment_Origin_ID=own, Segment_Number=b"%d" % n,
                                   Segment_Total_Length=b"%d" % len(block) if n == len(parts) else None))
        yield pa.record_batch([pa.array(out, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives under ``path``.

    Of equal payloads of at least 100 bytes, the one with the smallest ``page_id``
    is stored and the others refer to it.  Null pages are empty; rows equal in all
    three columns are one page.
    """
    rows = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", F.sha2("payload", 256))
            .withColumn("record_id", F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                                              F.hex(F.xxhash64("url", "digest")), F.lit(">"))))
    stored = (rows.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "record_id")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", F.col("first.record_id").alias("first_id")))
    written = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    (rows.join(stored, "digest", "left")
     .select("url", "payload", "digest", "record_id", written.alias("written_at"),
             F.when(F.col("first_id") != F.col("record_id"), F.col("first_id")).alias("refers_to"))
     .mapInArrow(_records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("lineSep", _END).text(path))


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, in pieces of bounded size."""
    at, waiting, member, begun = 0, b"", zlib.decompressobj(31), False
    while waiting or at < len(data):
        if not waiting:
            waiting = data[at:at + _STEP // 16]
            at += len(waiting)
        begun = True
        yield member.decompress(waiting, _STEP)
        waiting = member.unconsumed_tail
        if member.eof:
            waiting, member, begun = member.unused_data, zlib.decompressobj(31), False
    if begun:
        raise ValueError("an archive ends inside a gzip member")


def _parse(pieces: Iterator[bytes]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields (names in lower case) and block of each record, by their content lengths."""
    held = bytearray()

    def reaches(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while reaches(1):
        searched = 0
        while (end := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(len(held) - 3, 0)
            if not reaches(len(held) + 1):
                raise ValueError("an archive ends inside a record's header")
        lines = (line.partition(b":") for line in bytes(held[:end]).split(b"\r\n")[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in lines}
        stop = end + 4 + int(fields[b"content-length"])
        if not reaches(stop + 4) or held[stop:stop + 4] != _END.encode():
            raise ValueError("a record doesn't end where its length says")
        yield fields, bytes(held[end + 4:stop])
        del held[:stop + 4]


def _payload(block: bytes) -> bytes:
    """The body of an HTTP response, without chunk framing where its header names it."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*chunked", head) else body


_READ = ("record_id string, page_id long, record_type string, refers_to string, payload binary, "
         "segment int, total_bytes long, block binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record; a segmented one has its ``block`` and no ``payload`` yet."""
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int32(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in _READ.split(", ")]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in _parse(_unpacked(content.as_py())):
                kind = fields[b"warc-type"]
                if kind not in (b"response", b"revisit", b"continuation"):
                    continue
                own = fields.get(b"warc-segment-origin-id", fields[b"warc-record-id"])
                number = int(fields.get(b"warc-segment-number", b"0"))
                page_id = _ID.match(own)
                complete = kind == b"response" and not number
                rows.append((own.decode(), int(page_id[1]) if page_id else None, kind.decode(), fields.get(b"warc-refers-to", b"").decode() or None,
                             _payload(block) if complete else None, number, int(fields.get(b"warc-segment-total-length", b"0")) or None,
                             block if number else None))
                if len(rows) == 1000:
                    yield made(rows)
                    rows = []
            yield made(rows)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for parts, total in zip(batch.column("parts").to_pylist(), batch.column("total_bytes").to_pylist()):
            block = b"".join(p["block"] for p in parts)
            if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != total:
                raise ValueError("a segmented record is not complete")
            payloads.append(_payload(block))
        yield pa.record_batch([batch.column("record_id"), batch.column("page_id"), pa.array(payloads, pa.binary())],
                              ["record_id", "page_id", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives under ``path``: ``record_id``, ``page_id``,
    ``record_type`` (response or revisit), ``refers_to`` (a record id, for revisits)
    and ``payload`` (null for revisits).  A missing segment is an error.

    Archives of other writers are read too, with one gzip member per record or per
    file; ``page_id`` is null where a record's id names no page.  Records of other
    types (requests, metadata) are left out.  Files are unpacked piece by piece."""
    records = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(_read_files, _READ)
    whole = records.where("segment = 0").select("record_id", "page_id", "record_type", "refers_to", "payload")
    joined = (records.where("segment > 0").groupBy("record_id", "page_id")
              .agg(F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.max("total_bytes").alias("total_bytes"))
              .mapInArrow(_decode_blocks, "record_id string, page_id long, payload binary"))
    return whole.unionByName(joined.select("record_id", "page_id", F.lit("response").alias("record_type"),
                                           F.lit(None).cast("string").alias("refers_to"), "payload"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read them back, and say what
    became of each: ``page_id``, ``payload_bytes`` and ``payload_digest`` of its whole
    payload, ``record_type``, and ``refers_to``, the page that a revisit refers to."""
    spark = pages.sparkSession
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    read = (read_archives(spark, path)
            .select("record_id", "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
                    F.sha2("payload", 256).alias("payload_digest")).distinct())
    own = read.where("record_type = 'response'").drop("refers_to")
    target = own.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("target"), "payload_bytes", "payload_digest")
    revisits = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(target, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return (own.select(*columns, F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.select(*columns, F.col("target").alias("refers_to"))))


def archived_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored pages, written to web archives and read back."""
    return archived_pages(read_text_table(spark, tables_dir, "pages"))
