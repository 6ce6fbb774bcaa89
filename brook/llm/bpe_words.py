"""Byte-pair encoding and decoding of a corpus through a table of its words.

Texts are split into words in Spark, and each distinct word is encoded once.
The ids are joined back to the word positions of every text.  Decoding joins the
ids with the vocabulary's pieces.

The word table travels to every executor, so its size is bounded: it holds the
most frequent words.  A word beyond the bound is encoded where it occurs, with
the same result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.pieces import TextEncoder, load_tokenizer, read_tokenizer
from brook.llm.tables import read_text_table, stored

#: Words that the broadcast table holds at most (about 250 bytes each in every worker).
TABLE_WORDS = 200_000
#: Other words that a task keeps.
RARE_WORDS = 300_000


def _encode_words(content: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(content, most=RARE_WORDS)
        for batch in batches:
            pieces = [" " + w if encoder.splitter.spaced else w for w in batch.column("word").to_pylist()]
            yield pa.record_batch([pa.array(pieces, pa.string()), pa.array(encoder.ids_of(pieces), pa.binary())], ["piece", "ids"])
    return run


def word_table(docs: DataFrame, content: str, most: int = TABLE_WORDS) -> DataFrame:
    """``(piece, ids)`` of the most frequent distinct words of ``docs``, ``most`` at most."""
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
    # frequencies in steps of about a tenth, of which there are a few hundred
    words = stored(words.withColumn("step", F.floor(F.log2("count") * 8).cast("int")), "word-counts")
    least, total = 1 << 30, 0
    for row in sorted(words.groupBy("step").agg(F.count("*").alias("n")).collect(), reverse=True):
        total += row.n
        if total > most:
            break
        least = row.step
    return words.where(F.col("step") >= least).select("word").mapInArrow(_encode_words(content), "piece string, ids binary")


def _encode_texts(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, table = sent.value
        encoder = TextEncoder(content, table, RARE_WORDS)
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), encoder.encode(batch.column("text"))], ["doc_id", "ids"])
    return run


def encode_texts(docs: DataFrame, tokenizer_path: str, most: int = TABLE_WORDS) -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs``: the ids that the tokenizers library gives
    for the whole text without added special tokens.

    A null text counts as empty and has no ids; repeated rows stay repeated;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    content = read_tokenizer(tokenizer_path)
    found = word_table(docs, content, most).toArrow()
    table = dict(zip(found.column("piece").to_pylist(), found.column("ids").to_pylist()))
    sent = docs.sparkSession.sparkContext.broadcast((content, table))
    return docs.mapInArrow(_encode_texts(sent), "doc_id long, ids array<int>")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself
    if it is printable Latin-1, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def id_pieces(content: str) -> pa.Array:
    """The bytes of every id of a byte-level vocabulary."""
    byte_of = byte_characters()
    tokenizer = load_tokenizer(content)
    pieces = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)
    for piece, i in json.loads(content)["model"]["vocab"].items():
        pieces[i] = bytes(byte_of[c] for c in piece)
    for i, token in tokenizer.get_added_tokens_decoder().items():
        pieces[i] = token.content.encode()
    return pa.array(pieces, pa.binary())


def _decode_ids(content: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = id_pieces(content)
        for batch in batches:
            ids = batch.column("ids").fill_null([]) if batch.column("ids").null_count else batch.column("ids")
            joined = pieces.take(ids.flatten())
            lengths = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
            ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int32)
            data = joined.buffers()[2] or pa.py_buffer(b"")
            texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends[lengths].tobytes()), data])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # ids cut inside a character
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "text"])
    return run


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids)`` with the decoded ``text``, special tokens included.  Null ids
    give an empty text; bytes that are no UTF-8 become replacement characters."""
    return (encoded.select("doc_id", "ids")
            .mapInArrow(_decode_ids(read_tokenizer(tokenizer_path)), "doc_id long, ids array<int>, text string"))


def encoding_digests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the stored documents, decode them again, and digest both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = decode_ids(encode_texts(read_text_table(spark, tables_dir, "documents"), path), path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
