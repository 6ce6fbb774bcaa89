"""Token ids, counts and decoded texts against the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from brook.llm import bpe_words, token_counts

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER_CASE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up for the tests: runs of white space, special strings, scripts, marks.
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  ", "a  b", "a   b", "a \n b", "a\n\n  b\n", "\n", " \n ", "\ta\t b", "it's we'll 'tis ' s",
    "a b   c", "a  b", "x <|endoftext|> y", "x  <|endoftext|>  y", "<|EndOfText|> Z", "<|startoftext|>a", "J̌ T̈ é ́x",
    "ΑΣ ΣΑΣ. İstanbul", "İ, İ. aİ! ADİ; İ", "漢字 かな 12345 1a2b", "🙂🙂 👩‍👩‍👧", "a\x1c b \x1c c \x00d", "Hello, world! Hello,  world!...", "word " * 3000, "x" * 5000,
]


def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def texts(spark, small_tables_dir):
    stored = [r.text for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").select("text").collect()]
    return ODD_TEXTS + stored


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


def test_counts_equal_the_library(docs, texts):
    tokenizer = library(LOWER_CASE)
    for row in token_counts.token_counts(docs, LOWER_CASE, 100).collect():
        text = texts[row.doc_id] or ""
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 100), text[:40]


@pytest.mark.parametrize("most", [0, 50, 400_000])
def test_ids_and_decoded_texts_equal_the_library(docs, texts, most):
    tokenizer = library(BYTE_LEVEL)
    rows = bpe_words.decode_ids(bpe_words.encode_texts(docs, BYTE_LEVEL, most), BYTE_LEVEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, (texts[row.doc_id] or "")[:40]
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_ids_cut_inside_a_character_and_null_ids(spark):
    tokenizer = library(BYTE_LEVEL)
    ids = tokenizer.encode("🙂", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in bpe_words.decode_ids(rows, BYTE_LEVEL).collect()} == {1: tokenizer.decode(ids), 2: ""}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(empty, LOWER_CASE).count() == 0
    assert bpe_words.encode_texts(empty, BYTE_LEVEL).count() == 0
