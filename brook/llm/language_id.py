"""Language of a text from Bloom filters of character n-grams, all languages in one table.

Each language is known by the n-grams that are typical of it.  A Bloom filter per
language would take one look each; here the filters are sliced the other way: a
slot of the table holds one bit for each language, so an n-gram's few slots, combined
by AND, give every language that has it at once.  For each language the bits
of a text's n-grams are counted and freed of those that a filter of its fill sets
by mistake; the language with most of the n-grams wins.

N-grams are four bytes of UTF-8 text in lower case, in which everything but letters is a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.shingles import mix, text_slices
from brook.llm.tables import read_text_table, sampled_texts

#: Texts learned from for each language at most, and the characters of one such text.
TEXTS_EACH, LEAST_CHARS, MOST_CHARS = 500, 100, 8_000
#: One bit for each language in a slot.
MOST_LANGUAGES = 64
SLOTS, HASHES = 1 << 20, 3
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    slots: np.ndarray  # bit i: language i
    mistaken: np.ndarray  # per language, the chance that an n-gram it lacks seems to be in it


def text_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(texts, text, ngram)`` in groups of texts: how many there are, and every n-gram with its text in the group."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.string()).fill_null("")), r"[^\pL\pM]+", " ")
    for first, last, data, start in text_slices(plain):
        wide = np.append(data, np.full(4, 32, np.uint8)).astype(np.uint32)
        ngram = wide[:-4] | wide[1:-3] << np.uint32(8) | wide[2:-2] << np.uint32(16) | wide[3:-1] << np.uint32(24)
        begins = np.append(start - 1, len(data))
        length = np.diff(begins)
        text = np.repeat(np.arange(last - first), length)
        # those inside one text, with one space at most
        inside = np.arange(len(data)) + 4 <= begins[1:][text]
        spaces = np.concatenate([[0], np.cumsum(wide == 32)])
        keep = inside & (spaces[4:-1] - spaces[:-5] <= 1)
        yield last - first, text[keep], ngram[keep]


def _places(ngram: np.ndarray) -> Iterator[np.ndarray]:
    hashed = mix(ngram.astype(np.uint64) + np.uint64(1))
    for i in range(HASHES):
        yield (hashed >> np.uint64(20 * i)) % np.uint64(SLOTS)


def fit(texts: list[str], languages: list[str]) -> Model:
    """Filters of the n-grams that make up a larger share of their language's texts than of most others."""
    names = sorted(set(languages))
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"{len(names)} languages; a slot has room for {MOST_LANGUAGES}")
    found = []
    for name in names:
        own = pa.array([t for t, language in zip(texts, languages) if language == name], pa.string())
        found.append(np.unique(np.concatenate([g for _, _, g in text_ngrams(own)] or [np.zeros(0, np.uint32)]), return_counts=True))
    known = np.unique(np.concatenate([g for g, _ in found] or [np.zeros(0, np.uint32)]))
    share = np.zeros((len(names), len(known)))
    for i, (ngram, n) in enumerate(found):
        share[i, np.searchsorted(known, ngram)] = n / max(n.sum(), 1)
    typical = (share > 0) & (share >= share.max(axis=0, initial=0) / 2)
    slots = np.zeros(SLOTS, np.uint64)
    for i in range(len(names)):
        for place in _places(known[typical[i]]):
            slots[place] |= np.uint64(1 << i)
    filled = np.array([np.count_nonzero(slots & np.uint64(1 << i)) / SLOTS for i in range(len(names))])
    return Model(names, slots, filled ** HASHES)


def predict(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of every text and a score from 0 to 1, how far it is ahead of the others.

    ``und`` with score 0 for texts without a letter.  A text with letters but no
    known n-gram gets the first language, with score 0.
    """
    lettered = pc.fill_null(pc.match_substring_regex(texts.cast(pa.string()), r"\pL"), False).to_numpy(zero_copy_only=False)
    best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
    for n, text, ngram in text_ngrams(texts):
        bits = np.full(len(ngram), np.uint64(2 ** 64 - 1))
        for place in _places(ngram):
            bits &= model.slots[place]
        total = np.bincount(text, minlength=n)
        hits = np.stack([np.bincount(text, (bits >> np.uint64(i)) & np.uint64(1), n) for i in range(len(model.languages))]
                        or [np.zeros(n)])
        true = np.maximum(hits - total * model.mistaken[:, None], 0) / (1 - model.mistaken[:, None]) if model.languages else hits
        ranked = np.sort(true, axis=0)
        best.append(true.argmax(axis=0))
        score.append((ranked[-1] - (ranked[-2] if len(ranked) > 1 else 0)) / np.maximum(ranked[-1], 1e-9))
    best, score = np.concatenate(best), np.concatenate(score)
    known = lettered & bool(model.languages)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score.clip(0, 1), 0.0)


def train_languages(docs: DataFrame, texts_each: int = TEXTS_EACH) -> Model:
    """A model from ``docs`` with ``text`` and ``lang``.

    Up to ``texts_each`` texts of 100 to 8000 characters are taken for each language, in the order of a hash; if a
    language has none of that length, it is not learned.  Rows without a text or language are not used.
    """
    usable = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        F.col("lang").isNotNull() & F.length("text").between(LEAST_CHARS, MOST_CHARS))
    counts = usable.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    rows = [(text, row.lang) for row in counts for text in sampled_texts(usable.where(F.col("lang") == row.lang), row["count"], texts_each)]
    return fit([text for text, _ in rows], [name for _, name in rows])


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (with ``text``) and per row ``lang_pred`` and ``score``; columns of these names are replaced.

    All rows stay, repeated ones too.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            names, score = predict(sent.value, columns["text"])
            columns |= {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score)}
            yield pa.record_batch(list(columns.values()), list(columns))

    rows = (docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
            .withColumn("lang_pred", F.lit(None).cast("string")).withColumn("score", F.lit(None).cast("double")))
    return rows.mapInArrow(run, rows.schema)


def languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the stored documents, learned from three quarters of them."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
