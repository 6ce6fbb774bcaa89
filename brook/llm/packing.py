"""Harmonic packing of tokenized documents into sequences of one length.

A sequence of ``capacity`` tokens is divided into k equal slots, for k = 1, 2, 3
and so on.  A document is cut into pieces that fill a slot exactly; what is left
at the end takes the smallest slot that holds it.  Since k pieces of class k
always fill one sequence, every worker fills its sequences by counting pieces,
without knowing what other workers have.

Each worker has fewer than k pieces left over in each class.  These are counted
through class by class; the last few of each class, whose number doesn't depend
on the input, go where they fit.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.pieces import read_tokenizer, task_encoder, text_groups
from brook.llm.tables import read_text_table, stored

#: A document's last tokens are cut no further than to this many-th of a sequence.
FINEST_CUT = 16

_PIECES = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, "
           "slots int, sequence_id long, offset long")
# Sequence ids: workers number theirs from (partition << 32); the two later steps start here.
_BY_CLASS, _LAST = 1 << 60, 1 << 61


def cuts(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document of ``tokens`` tokens."""
    found, start = [], 0
    while tokens - start > capacity // FINEST_CUT:
        length = capacity // -(-capacity // (tokens - start))
        found.append((start, length))
        start += length
    return found + [(start, tokens - start)] * (start < tokens)


class _Classes:
    """Fills sequences with pieces of one class each; unfilled ones wait for the next batch."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self._capacity, self._next, self._waiting = capacity, first_sequence, defaultdict(list)
        self._done: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, tokens: int) -> None:
        slots = self._capacity // len(ids)
        pieces = self._waiting[slots]
        pieces.append((doc_id, start, len(ids), ids, tokens, slots))
        if len(pieces) == slots:
            offset = 0
            for piece in pieces:
                self._done.append((*piece, self._next, offset))
                offset += piece[2]
            self._next += 1
            pieces.clear()

    def filled(self) -> pa.RecordBatch:
        """Pieces in sequences filled since the last call."""
        done, self._done = self._done, []
        for pieces in self._waiting.values():  # without the arrays of their batch
            pieces[:] = [(*piece[:3], piece[3].copy(), *piece[4:]) for piece in pieces]
        return _batch_of(done)

    def unfilled(self) -> pa.RecordBatch:
        return _batch_of([(*piece, None, None) for pieces in self._waiting.values() for piece in pieces])


def _batch_of(pieces: list[tuple]) -> pa.RecordBatch:
    doc, start, length, ids, tokens, slots, sequence, offset = zip(*pieces) if pieces else [()] * 8
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))
    return pa.record_batch(
        [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), lists, pa.array(tokens, pa.int64()),
         pa.array(slots, pa.int32()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
        ["doc_id", "start", "length", "ids", "doc_tokens", "slots", "sequence_id", "offset"])


def _pack_batches(sent, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _Classes(capacity, TaskContext.get().partitionId() << 32)
        with task_encoder(sent.value) as encoder:
            for batch in batches:
                doc_ids, texts = batch.column("doc_id"), batch.column("text").fill_null("")
                for first, last in text_groups(texts):
                    lists = encoder.encode(texts.slice(first, last - first))
                    ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                    for i, doc_id in enumerate(doc_ids.slice(first, last - first).to_pylist()):
                        own = np.append(ids[ends[i]:ends[i + 1]], np.int32(end_id))
                        for at, n in cuts(len(own), capacity):
                            classes.add(doc_id, at, own[at:at + n], len(own))
                    yield classes.filled()
        yield classes.unfilled()
    return run


def _fit_last(capacity: int):
    """Largest first, each piece to the first sequence with room for it."""
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        filled = np.zeros(len(pieces), np.int64)
        sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for i, n in enumerate(pieces.column("length").to_pylist()):
            at = int(np.argmax(filled <= capacity - n))
            sequence[i], offset[i] = _LAST + at, filled[at]
            filled[at] += n
        for name, values in (("sequence_id", sequence), ("offset", offset)):
            pieces = pieces.set_column(pieces.schema.get_field_index(name), name, pa.array(values))
        return pieces
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold every token of ``docs`` once.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, its ``ids``, ``doc_tokens`` (all of the document's, ``end_id``
    after its text included), ``sequence_id`` and ``offset``, its place there.
    Pieces of a sequence follow each other without gaps.

    A null or empty text is the single token ``end_id``.  Repeated rows are packed
    as often as they come; columns other than ``doc_id`` and ``text`` are ignored;
    an empty table gives no sequence.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sent = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    packed = stored(docs.mapInArrow(_pack_batches(sent, capacity, end_id), _PIECES), "packing")
    full, left = packed.where("sequence_id is not null"), packed.where("sequence_id is null")
    of_class = Window.partitionBy("slots")
    left = (left.withColumn("at", F.row_number().over(of_class.orderBy("doc_id", "start")) - 1)
            .withColumn("full", F.floor(F.count("*").over(of_class) / F.col("slots")) * F.col("slots"))
            .withColumn("bin", F.floor(F.col("at") / F.col("slots"))))
    before = Window.partitionBy("slots", "bin").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = (left.where("at < full")
               .withColumn("sequence_id", F.lit(_BY_CLASS) + F.col("slots").cast("long") * (1 << 40) + F.col("bin"))
               .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
               .select(packed.columns))
    last = left.where("at >= full").select(packed.columns).groupBy(F.col("slots") * 0).applyInArrow(_fit_last(capacity), packed.schema)
    return full.unionByName(counted).unionByName(last).drop("slots")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        data, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        at = batch.schema.get_field_index("ids")
        columns = [pa.array(sums, pa.int64()) if i == at else c for i, c in enumerate(batch.columns)]
        yield pa.record_batch(columns, ["ids_crc32" if n == "ids" else n for n in batch.schema.names])


def packed_pieces_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_text_table(spark, tables_dir, "documents"), path)
    return packed.mapInArrow(_digests, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                       "sequence_id long, offset long")
