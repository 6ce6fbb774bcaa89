"""Toxicity scores from subword embeddings.

A word is the bag of itself and its character n-grams; its vector is their mean, a text's
vector the mean over its words, and a linear softmax tells the two classes apart.
Embeddings and softmax are trained together.  Misspelt words share most n-grams
with the word they come from, so they get a similar vector without being in the
training texts.

Training takes a sample of labelled texts of bounded size to the driver.  For
scoring, every n-gram's embedding is reduced to what it adds to the logit, and
every distinct word of a batch is looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.shingles import mix
from brook.llm.tables import read_text_table

#: Labelled texts used for training at most, and their characters together.
MAX_TRAINING_TEXTS, MAX_TRAINING_CHARS = 2500, 4_000_000
#: Characters of the texts taken first: shorter ones vary too much, longer ones add little each.
TRAINING_LENGTHS = (600, 2500)
#: Character n-grams of 3 to 6 letters, word ends included, in this many rows of embeddings.
SHORTEST, LONGEST, BUCKETS = 3, 6, 1 << 18
#: An n-gram takes part in training if three texts have it, and if the toxic ones among them are
#: this many standard deviations more or fewer than by chance.
LEAST_DEVIATION = 5
#: Words whose n-grams are in memory together when texts are scored.
WORDS_AT_ONCE = 20_000
DIMENSIONS, STEPS, RATE, DECAY = 4, 80, 0.02, 1e-3


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``(offsets, codes, words)``: the words of text i are
    ``words[c] for c in codes[offsets[i]:offsets[i + 1]]``, without case."""
    lists = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.string()).fill_null("")), r"[\s\pP\pS]+", " "), " ")
    coded = lists.values.dictionary_encode()
    return lists.offsets.to_numpy(), coded.indices.to_numpy(), coded.dictionary.to_pylist()


def word_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(word, bucket)`` of every character n-gram of every word, and of the word itself."""
    chars = np.frombuffer((" " + " ".join(words) + " " * LONGEST).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.cumsum(chars == 32) - 1
    hashed, found = chars, []
    for n in range(2, LONGEST + 1):
        hashed = mix(hashed[:-1] * np.uint64(3) + chars[n - 1:])
        if n >= SHORTEST:
            # inside one word with the space on either side: no space in between
            spaces = np.concatenate([[0], np.cumsum(chars == 32)])
            inside = spaces[n - 1:-1] == spaces[1:len(spaces) - n + 1]
            at = np.flatnonzero(inside)
            found.append((word[at], (hashed[at] % np.uint64(BUCKETS)).astype(np.int64)))
    # the whole word, as a sum over its letters and their places
    at = np.flatnonzero(chars != 32)
    if len(at):
        first = np.flatnonzero(np.append(True, word[at][1:] != word[at][:-1]))
        place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        sums = np.add.reduceat(mix(chars[at] + (place.astype(np.uint64) << np.uint64(32))), first)
        found.append((word[at][first], (mix(sums) % np.uint64(BUCKETS)).astype(np.int64)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _text_means(texts: pa.Array, of_word) -> np.ndarray:
    """Mean over each text's words of ``of_word(words)``; 0 without words."""
    offsets, codes, words = distinct_words(texts)
    values, letters = of_word(words)
    sums = np.concatenate([[0.0], np.cumsum(np.where(letters, values, 0.0)[codes])])
    counts = np.concatenate([[0], np.cumsum(letters[codes])])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(counts[offsets[1:]] - counts[offsets[:-1]], 1)


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse text by n-gram matrix ``(text, bucket, weight)`` of the mean of word means."""
    offsets, codes, words = distinct_words(texts)
    word, bucket = word_ngrams(words)
    order = np.argsort(word, kind="stable")
    bucket, size = bucket[order], np.bincount(word, minlength=len(words))
    first = np.concatenate([[0], np.cumsum(size)])
    text, used = np.repeat(np.arange(len(texts)), np.diff(offsets)), size[codes]
    at = np.arange(used.sum()) - np.repeat(np.cumsum(used) - used - first[codes], used)
    n_words = np.maximum(np.bincount(text[used > 0], minlength=len(texts)), 1)
    key, where = np.unique(np.repeat(text, used) * BUCKETS + bucket[at], return_inverse=True)
    weight = np.bincount(where, np.repeat(1 / (np.maximum(used, 1) * n_words[text]), used), len(key))
    return key // BUCKETS, key % BUCKETS, weight.astype(np.float32)


class Model(NamedTuple):
    """What each n-gram adds to the logit of "toxic", and the constant."""

    adds: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of "toxic" for every text; null counts as empty."""
        def of_word(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            values, sizes = np.zeros(len(words)), np.zeros(len(words), np.int64)
            for first in range(0, len(words), WORDS_AT_ONCE):
                some = words[first:first + WORDS_AT_ONCE]
                word, bucket = word_ngrams(some)
                part = slice(first, first + len(some))
                sizes[part] = np.bincount(word, minlength=len(some))
                values[part] = np.bincount(word, self.adds[bucket], len(some)) / np.maximum(sizes[part], 1)
            return values, sizes > 0

        return 1 / (1 + np.exp(-np.clip(_text_means(texts, of_word) + self.constant, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray, seed: int = 1) -> Model:
    """Train embeddings and softmax together by gradient descent over all texts."""
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    by_rate = Model(np.zeros(BUCKETS, np.float32), float(np.log(rate / (1 - rate))))
    if len(set(toxic.tolist())) < 2:
        return by_rate

    def bags() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for first in range(0, len(texts), 50):
            text, bucket, weight = _bags(pa.array(texts[first:first + 50], pa.string()))
            yield text + first, bucket, weight

    # once to count and once to keep, so that only the telling n-grams are held in memory
    seen, in_toxic = np.zeros((2, BUCKETS))
    for text, bucket, _ in bags():
        seen += np.bincount(bucket, minlength=BUCKETS)
        in_toxic += np.bincount(bucket, toxic[text], minlength=BUCKETS)
    expected = seen * toxic.mean()
    by_chance = np.sqrt(expected * (1 - toxic.mean()) * (1 - seen / (len(texts) + 1)))
    telling = (seen >= 3) & (np.abs(in_toxic - expected) >= LEAST_DEVIATION * by_chance)
    if not telling.any():
        return by_rate
    kept = [[x[telling[bucket]] for x in (text, bucket, weight)] for text, bucket, weight in bags()]
    text, bucket, weight = (np.concatenate(x) for x in zip(*kept))
    used, column = np.flatnonzero(telling), (np.cumsum(telling) - 1)[bucket]
    # equal spread for all n-grams, so that frequent ones don't learn much faster
    spread = np.sqrt(np.bincount(column, weight.astype(float) ** 2, len(used)))
    weight = weight / spread[column]
    mean = np.bincount(column, weight, len(used)) / len(texts)
    rnd = np.random.default_rng(seed)
    embeddings = rnd.normal(0, 0.01, (DIMENSIONS, len(used)))
    softmax, constants = rnd.normal(0, 0.3, (2, DIMENSIONS)), np.zeros(2)
    target = np.stack([1 - toxic, toxic]).astype(float)
    share = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)  # both classes count alike
    weights = (embeddings, softmax, constants)
    moments = [[np.zeros_like(x), 0.0] for x in weights]
    for step in range(1, STEPS + 1):
        vectors = np.stack([np.bincount(text, weight * e[column], len(texts)) - mean @ e for e in embeddings])
        logits = softmax @ vectors + constants[:, None]
        odds = np.exp(logits - logits.max(axis=0))
        error = (odds / odds.sum(axis=0) - target) * share
        back = softmax.T @ error
        gradients = (np.stack([np.bincount(column, weight * b[text], len(used)) - mean * b.sum() for b in back]) + DECAY * embeddings,
                     error @ vectors.T + DECAY * softmax, error.sum(axis=1))
        for x, gradient, moment in zip(weights, gradients, moments):
            moment[0] += 0.1 * (gradient - moment[0])
            # one rate for all n-grams: what few texts have stays small
            moment[1] += 0.02 * ((gradient ** 2).mean() - moment[1])
            x -= RATE * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.98 ** step)) + 1e-12)
    adds = np.zeros(BUCKETS, np.float32)
    slope = (softmax[1] - softmax[0]) @ embeddings
    adds[used] = slope / spread
    return Model(adds, float(constants[1] - constants[0] - mean @ slope))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_TEXTS) -> Model:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Five times ``most`` labels are drawn in the order of a hash of their id; of
    these texts ``most`` are taken, those of middle length first, up to 4 million
    characters.  Without labelled texts every score is one half.
    """
    order = F.xxhash64("doc_id")
    sample = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(order, "doc_id").limit(5 * most))
    rows = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
            .orderBy(~F.coalesce(F.length("text"), F.lit(0)).between(*TRAINING_LENGTHS), order, "doc_id", "text").limit(most).toArrow())
    chars = np.cumsum(pc.utf8_length(rows.column("text").fill_null("")).to_numpy().astype(np.int64))
    rows = rows.slice(0, max(1, int(np.searchsorted(chars, MAX_TRAINING_CHARS, side="right"))))
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_numpy().astype(np.int64))


def _score_batches(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            columns["score"] = pa.array(sent.value.scores(columns["text"]))
            yield pa.record_batch(list(columns.values()), list(columns))
    return run


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic, from 0 to 1.

    Null texts count as empty; texts without words get the score that words
    without weight would have.  All rows and columns stay, but a column called
    ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score").withColumn("text", F.col("text").cast("string")).withColumn("score", F.lit(0.0))
    return rows.mapInArrow(_score_batches(sent), rows.schema)


def toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the stored documents; a fifth of the labels is held out of training."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, read_text_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
