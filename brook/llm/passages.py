"""Removal of passages that repeat across a corpus, wherever in a line they begin and end.

Texts are compared in two kinds of pieces: every window of ``min_words`` words, and
every sentence (lines are cut at their sentence ends).  Case of A-Z and white space
don't count.  Over the whole corpus, each piece keeps its earliest occurrence, by
``doc_id`` and position.  The words of later occurrences are removed where at least
``min_words`` of them follow each other, so a short sentence that many texts happen
to share stays.

Most windows occur once and never leave the worker that reads them.  The lowest hash
of the shorter n-grams in a window is its anchor: equal windows have equal anchors,
and neighbouring windows mostly share one, so anchors are few.  A first pass over the
texts marks in a bitmap which anchors and sentences may occur twice; a second one
compares only their pieces.  A full bitmap costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.shingles import mix, text_slices, word_hashes
from brook.llm.tables import read_text_table

#: Bytes that end a sentence at the end of a word: full stop, exclamation and question mark.
SENTENCE_ENDS = b".!?"
#: The bitmap has ``PARTS`` parts of ``PART_BITS`` bits (32 MB in all).
PARTS, PART_BITS = 64, 1 << 22
_BASE = 0x9E3779B97F4A7C15
_NO_ID = np.iinfo(np.int64).max
_TYPES = {"digest": np.uint64, "doc_id": np.int64, "row_id": np.int64, "start": np.int32, "words": np.int32}


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` neighbouring values."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (n - size)], values[n - size:])


def _pieces(texts: pa.Array, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Sentences, then windows, of some texts at a time: ``(text, start, words, digest, key, times)``.

    ``start`` counts words from the start of the text.  Equal pieces have equal keys.
    ``times`` is how often a piece counts for its key: neighbouring windows around one
    anchor count once.
    """
    gram = max(1, min_words // 2)
    reach = min_words - gram + 1
    for first, _, data, text_start in text_slices(texts):
        start, end, words = word_hashes(data)
        if not len(words):
            continue
        text = np.searchsorted(text_start, start, side="right") - 1
        lines = np.cumsum(data == 10)[start]
        ended = np.isin(data[end - 1], np.frombuffer(SENTENCE_ENDS, np.uint8))
        heads = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (lines[1:] != lines[:-1]) | ended[:-1]))
        # position-dependent sums over the words between any two places
        up = np.cumprod(np.full(len(words), _BASE, np.uint64))
        down = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
        total = np.append(np.uint64(0), np.cumsum(words * up))
        digest = lambda at, n: mix((total[at + n] - total[at]) * down[at] + np.asarray(n).astype(np.uint64))
        n = np.diff(np.append(heads, len(words)))
        own = digest(heads, n)
        found = [(heads, n, own, own, np.ones(len(heads), np.int8))]
        if len(words) >= min_words:
            at = np.flatnonzero(text[:len(words) - min_words + 1] == text[min_words - 1:])
            anchor = _lowest(digest(np.arange(len(words) - gram + 1), gram), reach)[at]
            new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[at[1:]] != text[at[:-1]]))[:len(at)])
            times = np.zeros(len(at), np.int8)
            # more windows than one anchor reaches: the text repeats itself there
            times[new] = 1 + (np.diff(np.append(new, len(at))) > reach)
            found.append((at, np.full(len(at), min_words), digest(at, min_words), anchor, times))
        at, n, own, key, times = map(np.concatenate, zip(*found))
        yield text[at] + first, at - np.searchsorted(text, text[at]), n, own, key, times


def _slots(key: np.ndarray) -> np.ndarray:
    return (key % np.uint64(PARTS * PART_BITS)).astype(np.int64)


def _key_slots(min_words: int):
    """The places in the bitmap of all keys, as often as they occur, by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, key, times in _pieces(batch.column("text"), min_words):
                slots = np.sort(np.repeat(_slots(key), times))
                cuts = np.searchsorted(slots, np.arange(PARTS + 1) * PART_BITS)
                held = [(slots[a:b] % PART_BITS).astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array(held, pa.binary())], ["part", "slots"])
    return run


def _marked_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part of the bitmap, with the places that occur more than once; rows of a part follow each other."""
    rows = ((part, held) for batch in batches for part, held in zip(batch.column("part").to_pylist(), batch.column("slots")))
    for part, group in groupby(rows, key=lambda row: row[0]):
        once, twice = np.zeros(PART_BITS, bool), np.zeros(PART_BITS, bool)
        for _, held in group:
            slots = np.frombuffer(held.as_py(), np.int32)
            twice[slots[1:][slots[1:] == slots[:-1]]] = True
            twice[slots[once[slots]]] = True
            once[slots] = True
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["part", "bits"])


def _repeated_keys(docs: DataFrame, min_words: int) -> Broadcast:
    slots = docs.select("text").mapInArrow(_key_slots(min_words), "part int, slots binary")
    bits = np.zeros((PARTS, PART_BITS // 8), np.uint8)
    for row in slots.repartition("part").sortWithinPartitions("part").mapInArrow(_marked_twice, "part int, bits binary").collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _later(pieces: dict[str, np.ndarray]) -> np.ndarray:
    """Which pieces have an earlier occurrence that they don't overlap."""
    order = np.lexsort([pieces[c] for c in ("start", "row_id", "doc_id", "digest")])
    digest = pieces["digest"][order]
    new = np.append(True, digest[1:] != digest[:-1])[:len(order)]
    first = order[new][np.cumsum(new) - 1]
    later = np.empty(len(order), bool)
    later[order] = ((pieces["row_id"][order] != pieces["row_id"][first])
                    | (pieces["start"][order] >= pieces["start"][first] + pieces["words"][first]))
    return later


def _stretches(pieces: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row_id, start, stop)`` in words, neighbouring windows in one."""
    row, start, stop = pieces["row_id"], pieces["start"], pieces["start"] + pieces["words"]
    new = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1) | (stop[1:] != stop[:-1] + 1))[:len(row)]
    heads = np.flatnonzero(new)
    return row[heads], start[heads], stop[np.append(heads[1:], len(row))[:len(heads)] - 1]


def _candidates(min_words: int, blocks: int, repeated: Broadcast):
    """Pieces that may occur elsewhere, packed by block; of those that repeat among the
    texts at hand only the first, and the others as stretches without a digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            row_ids = batch.column("row_id").to_numpy(zero_copy_only=False)
            for text, start, words, digest, key, _ in _pieces(batch.column("text"), min_words):
                slots = _slots(key)
                keep = np.flatnonzero(repeated.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1)
                values = digest[keep], doc_ids[text[keep]], row_ids[text[keep]], start[keep], words[keep]
                pieces = {c: v.astype(t) for (c, t), v in zip(_TYPES.items(), values)}
                later = _later(pieces)
                row, begin, stop = _stretches({c: v[later] for c, v in pieces.items()})
                packed = [(int(text[0]) % blocks, b"", b"", row.tobytes(), _steps(begin), (stop - begin).tobytes())]
                block = (mix(key[keep[~later]]) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                pieces = {c: v[~later][order] for c, v in pieces.items()}
                cuts = np.searchsorted(block[order], np.arange(blocks + 1))
                packed += [(i, *(_steps(v[a:b]) if c == "start" else v[a:b].tobytes() for c, v in pieces.items()))
                           for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pa.record_batch([pa.array(v, pa.int32() if i == 0 else pa.binary()) for i, v in enumerate(zip(*packed))],
                                      ["block", *_TYPES])
    return run


def _steps(values: np.ndarray) -> bytes:
    """Differences, which compress better than the values."""
    return np.diff(values, prepend=values.dtype.type(0)).tobytes()


def _later_in_block(table: pa.Table) -> pa.Table:
    known = [not d for d in table.column("digest").to_pylist()]
    found = []
    for stretches in (True, False):
        rows = table.filter(pa.array([k == stretches for k in known], pa.bool_()))
        pieces = {c: np.frombuffer(b"".join(rows.column(c).to_pylist()), t) for c, t in _TYPES.items() if c != "start"}
        pieces["start"] = np.concatenate([np.zeros(0, np.int32), *(np.cumsum(np.frombuffer(v, np.int32), dtype=np.int32)
                                                                   for v in rows.column("start").to_pylist())])
        if stretches:
            found.append((pieces["row_id"], pieces["start"], pieces["start"] + pieces["words"]))
        else:
            later = _later(pieces)
            found.append(_stretches({c: v[later] for c, v in pieces.items()}))
    return pa.table(list(map(np.concatenate, zip(*found))), ["row_id", "start", "stop"])


def _runs(min_words: int):
    """Stretches that touch or overlap as one, where it has enough words."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for stretches in batch.column("stretches").to_pylist():
                runs: list[dict[str, int]] = []
                for s in stretches:
                    if runs and s["start"] <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(runs[-1]["stop"], s["stop"])
                    else:
                        runs.append(s)
                spans.append([r for r in runs if r["stop"] - r["start"] >= min_words])
            yield pa.record_batch([batch.column("row_id"), pa.array(spans, kind)], ["row_id", "spans"])
    return run


def repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """``(row_id, spans)`` of the rows with passages to remove, in words."""
    blocks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select("row_id", "doc_id", "text").mapInArrow(
        _candidates(min_words, blocks, _repeated_keys(docs, min_words)),
        "block int, digest binary, doc_id binary, row_id binary, start binary, words binary")
    later = packed.groupBy("block").applyInArrow(_later_in_block, "row_id long, start int, stop int")
    return (later.groupBy("row_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("stretches"))
            .mapInArrow(_runs(min_words), "row_id long, spans array<struct<start:int,stop:int>>").where("size(spans) > 0"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans, given in words, out of the texts and give them in characters."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        texts, removed = batch.column("text").to_pylist(), []
        for i, spans in enumerate(batch.column("removed").to_pylist()):
            if not spans:
                removed.append([])
                continue
            data, kept, at, chars = texts[i].encode(), [], 0, []
            place = 0
            starts, ends, _ = word_hashes(np.frombuffer(data, np.uint8))
            for span in spans:
                first = int(starts[span["start"]])
                kept.append(data[at:first])
                start = place + len(kept[-1].decode())
                at = int(ends[span["stop"] - 1])
                place = start + len(data[first:at].decode())
                chars.append({"start": start, "stop": place})
            texts[i] = b"".join([*kept, data[at:]]).decode()
            removed.append(chars)
        new = {"text": pa.array(texts, pa.string()), "removed": pa.array(removed, kind)}
        yield pa.record_batch([new.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)], batch.schema.names)


def remove_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """``docs`` without the later occurrences of repeated passages.

    All rows and columns stay; ``text`` lacks the removed passages, and the new
    column ``removed`` lists where they were in the original text, as ``start``
    and ``stop`` in characters.  White space around a passage stays.

    Null texts stay null and empty texts empty.  Rows with equal ``doc_id`` and
    text are the same document and keep the same passages; rows without
    ``doc_id`` rank last.  A column of ``docs`` called ``removed`` is replaced.
    """
    columns = [c for c in docs.columns if c != "removed"]
    docs = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_id"))
    spans = repeated_spans(docs.select("row_id", F.col("doc.doc_id").cast("long").alias("doc_id"),
                                       F.col("doc.text").cast("string").alias("text")), min_words)
    joined = docs.join(spans, "row_id", "left").select("doc.*", F.col("spans").alias("removed"))
    return joined.mapInArrow(_cut, joined.schema)


def remove_repeated_passages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents, each repeated passage only in its first place."""
    docs = read_text_table(spark, tables_dir, "documents")
    return remove_repeated_passages(docs).select("doc_id", "text", "removed")
