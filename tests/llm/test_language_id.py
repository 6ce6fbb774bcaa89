"""Languages of held-out documents, and odd texts."""

import numpy as np
import pyarrow as pa

from brook.llm.language_id import _places, fit, identify_languages, languages_from_tables, predict, text_ngrams, train_languages


def plain_ngrams(text):
    data = (" " + " ".join("".join(c if c.isalpha() else " " for c in (text or "").lower()).split(" "))).encode()
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    grams = [data[i:i + 4] for i in range(len(data) - 3)]
    return sorted(int.from_bytes(g, "little") for g in grams if g.count(b" ") <= 1)


def test_ngrams():
    texts = ["Été, à la mer", None, "", "ab", "x1y2 long words here", "漢字"]
    for n, text, ngram in text_ngrams(pa.array(texts, pa.string())):
        assert n == len(texts)
        for i, t in enumerate(texts):
            assert sorted(ngram[text == i].tolist()) == plain_ngrams(t)


def test_filters_hold_every_typical_ngram():
    model = fit(["the house and the garden " * 5, "das haus und der garten " * 5], ["en", "de"])
    assert model.languages == ["de", "en"]
    for _, _, ngram in text_ngrams(pa.array(["the garden"])):
        bits = np.bitwise_and.reduce([model.slots[p] for p in _places(ngram)])
        assert (bits & np.uint64(2)).all()


def test_odd_texts_and_columns(spark):
    model = fit(["the house and the garden " * 5, "das haus und der garten " * 5], ["en", "de"])
    texts = [None, "", "123 ... !", "the garden", "haus und garten", "the garden", "漢字漢字", "der garten " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, score string")
    got = {r.n: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 7)] == ["und", "und", "und", "en", "de", "en", "de"]
    assert got[6].lang_pred in model.languages and all(0 <= r.score <= 1 for r in got.values())
    nothing = train_languages(spark.createDataFrame([], "text string, lang string"))
    assert predict(nothing, pa.array(["some text", None]))[0] == ["und", "und"]


def test_held_out_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    got = languages_from_tables(spark, tables_dir).where("held_out").join(docs, "doc_id").where("lang is not null").collect()
    right = sum(r.lang == r.lang_pred for r in got)
    assert len(got) > 150 and right >= 0.97 * len(got)
