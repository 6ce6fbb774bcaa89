"""Choose documents that resemble a target collection: importance resampling over hashed word n-grams.

A feature is a word or two neighbouring words joined by a space; its bucket is a
checksum of its bytes.  Most words of a corpus are few, so an Aho-Corasick automaton
over the frequent ones reads each text once and emits, at every word, the checksum and the
length found for it before.  Checksums of neighbours are then combined to that
of the pair, for which its text is not needed again.  Words outside the automaton are
checksummed where they stand, so the choice of its words changes no result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.shingles import text_slices
from brook.llm.tables import read_text_table, sampled_texts, stored

#: Words in the automaton, at most; a node takes some 60 bytes in every worker.
AUTOMATON_WORDS = 50_000
#: Texts and characters from which these words are taken.
SAMPLED_TEXTS, SAMPLED_CHARS = 2_000, 4_000_000

_DELIMITERS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Every byte as it counts: A-Z in lower case, other ASCII characters outside words as spaces.
_PLAIN = np.frombuffer(bytes(range(256)).translate(bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))), np.uint8).copy()
_PLAIN[65:91] = np.arange(97, 123)


def _byte_steps() -> np.ndarray:
    """What each value of a checksum's low byte turns into when one more zero byte is read."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


def _shifts() -> list[np.ndarray]:
    """Tables that move checksums on by 1, 2, 4, ... bytes: one row for each of their four bytes."""
    steps, one = _byte_steps(), np.arange(256, dtype=np.uint32)
    rows = [one << np.uint32(8 * i) for i in range(4)]
    tables = [np.stack([steps[row & np.uint32(255)] ^ (row >> np.uint32(8)) for row in rows])]
    while len(tables) < 40:
        tables.append(np.stack([_moved(row, tables[-1]) for row in tables[-1]]))
    return tables


def _moved(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    low = np.uint32(255)
    return (table[0][sums & low] ^ table[1][(sums >> np.uint32(8)) & low] ^ table[2][(sums >> np.uint32(16)) & low]
            ^ table[3][sums >> np.uint32(24)])


_TABLES = _shifts()


def joined_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together from two, given both checksums and the second's length in bytes."""
    moved = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero((length >> bit) & 1)
        moved[at] = _moved(moved[at], _TABLES[bit])
    return moved ^ second


class WordReader:
    """Reads texts with an automaton whose words carry their checksum and length."""

    def __init__(self, words: list[bytes]) -> None:
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)  # integers of 64 bits
        for word in words:
            # one character for each byte; the spaces keep parts of longer words out
            self._automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
        self._automaton.make_automaton()

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(words, text, checksum)`` in groups of texts: the number of words of each, and every
        feature's text, counted from the group's first, with its checksum."""
        for _, _, data, text_start in text_slices(texts):
            data = np.append(_PLAIN[data], np.uint8(32))
            edge = np.flatnonzero(np.diff((data != 32).view(np.int8)))
            start, end = edge[::2] + 1, edge[1::2] + 1
            payload = np.zeros(len(data), np.int64)
            if len(self._automaton) and len(start):
                found = np.fromiter((x for pair in self._automaton.iter(data.tobytes().decode("latin-1")) for x in pair), np.int64)
                payload[found[::2]] = found[1::2]
            own = payload[end]
            for i in np.flatnonzero(own == 0):
                word = data[start[i]:end[i]].tobytes()
                own[i] = len(word) << 32 | zlib.crc32(word)
            checksum, length = (own & 0xFFFFFFFF).astype(np.uint32), own >> 32
            text = np.searchsorted(text_start, start, side="right") - 1
            space = np.uint32(zlib.crc32(b" "))
            pairs = np.flatnonzero(text[1:] == text[:-1])
            spaced = joined_checksums(checksum[pairs], np.full(len(pairs), space), np.ones(len(pairs), np.int64))
            both = joined_checksums(spaced, checksum[pairs + 1], length[pairs + 1])
            yield (np.bincount(text, minlength=len(text_start)), np.concatenate([text, text[pairs]]), np.concatenate([checksum, both]))


@lru_cache(maxsize=1)
def _worker_reader(words: bytes) -> WordReader:
    return WordReader(words.split(b" ") if words else [])


def frequent_words(texts: list[str], most: int = AUTOMATON_WORDS) -> bytes:
    """The most frequent words of some texts, joined by spaces."""
    data = np.frombuffer(b" ".join(t.encode() for t in texts), np.uint8)
    return b" ".join(word for word, _ in Counter(_PLAIN[data].tobytes().split()).most_common(most))


def bucket_counts(texts: DataFrame, words: bytes, buckets: int) -> np.ndarray:
    """How often the features of all ``texts`` (``text``) fall in each bucket."""
    sent = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, checksum in _worker_reader(sent.value).read(batch.column("text")):
                counts += np.bincount(checksum % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():  # one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier it is in the target, rounded down."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def feature_weights(docs: DataFrame, words: bytes, gains: np.ndarray) -> DataFrame:
    """Per document ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down (0 without any)."""
    sent = docs.sparkSession.sparkContext.broadcast((words, gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, gains = sent.value
        for batch in batches:
            parts = []
            for n_words, text, checksum in _worker_reader(words).read(batch.column("text")):
                total = np.zeros(len(n_words), np.int64)
                order = np.argsort(text, kind="stable")
                n = np.bincount(text, minlength=len(n_words))
                sums = np.concatenate([[0], np.cumsum(gains[checksum[order] % len(gains)])])
                ends = np.cumsum(n)
                total = sums[ends] - sums[ends - n]
                parts.append((n_words, n, total // np.maximum(n, 1)))
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) with ``least_words`` or more, likelier the more
    their n-grams resemble the texts of ``target``.

    Returns each document's ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus random noise
    that makes the highest scores a sample without replacement) and ``rank`` among the drawn ones,
    null for others.  Ties go to the smaller ``doc_id``.  Null texts have no features; repeated rows
    count and stay.  Noise depends on ``doc_id`` and ``seed`` alone.
    """
    short = docs.select(F.col("text").cast("string")).where(F.length("text").between(1, SAMPLED_CHARS // SAMPLED_TEXTS))
    words = frequent_words(sampled_texts(short, short.count(), SAMPLED_TEXTS))
    gains = bucket_gains(bucket_counts(docs, words, buckets), bucket_counts(target, words, buckets))
    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(feature_weights(docs, words, gains).withColumn("score", F.col("weight") + noise), "resampling-scores")
    long_enough = F.col("n_words") >= least_words
    # scores are whole numbers in a narrow range, whatever the number of documents
    by_score = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy(F.lit(0)).orderBy(F.desc("score"))
    offsets = by_score.select("score", F.sum("n").over(ahead).alias("upto"), "n", F.sum("n").over(Window.partitionBy(F.lit(0))).alias("all"))
    offsets = offsets.select("score", (F.col("upto") - F.col("n")).alias("ahead"), F.floor(F.col("all") * percent / 100).alias("wanted"))
    placed = scored.withColumn("place", F.row_number().over(Window.partitionBy("score", long_enough).orderBy("doc_id")))
    rank = F.col("place") + F.col("ahead")
    return placed.join(offsets, "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(long_enough & (rank <= F.col("wanted")), rank).cast("long").alias("rank"))


def resample_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the stored documents, drawn to resemble the stored benchmark."""
    return resample(read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "benchmark"))
