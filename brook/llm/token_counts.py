"""Token counts of texts without tokenizing most words.

Many words are one token.  Which vocabulary strings encode alone as exactly one
token is proved once, before the job; such pre-tokens count as one without a
merge, and only the rest goes through the merge rules.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.pieces import Kept, PieceSplitter, load_tokenizer, read_tokenizer, text_groups
from brook.llm.tables import read_text_table


def whole_tokens(content: str) -> frozenset[str]:
    """The pre-tokens that the merge rules turn into a single token."""
    model, suffix = load_tokenizer(content).model, json.loads(content)["model"].get("end_of_word_suffix") or ""
    words = (token.removesuffix(suffix) for token in json.loads(content)["model"]["vocab"] if token.endswith(suffix))
    return frozenset(word for word in words if word and len(model.tokenize(word)) == 1)


class TokenCounter:
    """Counts tokens per text; keeps the counts of pieces it has seen."""

    def __init__(self, content: str, single: frozenset[str]) -> None:
        self._tokenizer, self._single = load_tokenizer(content), single
        self._splitter = PieceSplitter(self._tokenizer)
        self.kept = Kept()

    def _count(self, piece: str) -> int:
        if "<" in piece and pc.match_substring_regex(pa.scalar(piece), self._splitter.special).as_py():
            return len(self._tokenizer.encode(piece, add_special_tokens=False))
        tokenizer, single = self._tokenizer, self._single
        text = tokenizer.normalizer.normalize_str(piece) if tokenizer.normalizer else piece
        return sum(1 if word in single else len(tokenizer.model.tokenize(word))
                   for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _counts(self, pieces: list[str]) -> np.ndarray:
        for piece in self.kept.new(pieces):
            self.kept[piece] = self._count(piece)
        return np.fromiter(map(self.kept.__getitem__, pieces), np.int64, len(pieces))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; null texts count as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not len(texts):
            return np.zeros(0, np.int64)
        groups = text_groups(texts)
        if len(groups) > 1:
            return np.concatenate([self.count(texts.slice(first, last - first)) for first, last in groups])
        whole = self._splitter.whole(texts).to_numpy(zero_copy_only=False)
        offsets, pieces = self._splitter.split(texts)
        coded = pieces.dictionary_encode()
        codes, words = coded.indices.to_numpy().copy(), coded.dictionary.to_pylist()
        if self._splitter.spaced:
            first, where = np.unique(codes[offsets[:-1]], return_inverse=True)
            codes[offsets[:-1]] = len(words) + where
            words = [" " + w for w in words] + [words[i] for i in first]
        sums = np.concatenate([[0], np.cumsum(self._counts(words)[codes])])
        found = sums[offsets[1:]] - sums[offsets[:-1]]
        for i in np.flatnonzero(whole):
            found[i] = len(self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False))
        return found


@lru_cache(maxsize=2)
def _worker_counter(content: str, single: frozenset[str]) -> TokenCounter:
    return TokenCounter(content, single)


def _count_batches(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(*sent.value)
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter.count(batch.column("text")))],
                                  ["doc_id", "n_bytes", "n_tokens"])
        counter.kept.forget()
    return run


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes`` of the text
    in UTF-8, ``n_tokens``, and ``over_limit``, whether it has more than ``limit``.

    Counts are those of the tokenizers library for the whole text, without added
    special tokens.  A null text counts as empty; repeated rows stay repeated;
    other columns are ignored.
    """
    content = read_tokenizer(tokenizer_path)
    sent = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(content)))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
            .mapInArrow(_count_batches(sent), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the stored documents for the lower-case word vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_text_table(spark, tables_dir, "documents"), path)
