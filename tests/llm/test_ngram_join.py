"""The n-gram join against a comparison of all pairs."""

import random
import re

import pytest

from brook.llm import ngram_join


def grams(text, n=5):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def all_pairs(rows, percent=75):
    sets = [(i, grams(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def made_up_texts(seed):
    """Invented texts: copies, edited copies in long chains, and a shared passage."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rnd.choices(words, k=30))
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "A  b\nc d e", "é É ü"]
    for _ in range(25):
        base = rnd.choices(words, k=rnd.randint(5, 90))
        for _ in range(rnd.choice([1, 1, 2, 8])):
            base = list(base)
            for _ in range(rnd.randint(0, 3)):
                base[rnd.randrange(len(base))] = rnd.choice(words)
            texts.append(" ".join(base))
    texts += [shared + " " + " ".join(rnd.choices(words, k=rnd.randint(0, 14))) for _ in range(40)]
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("many, tile_grams", [(3, 250_000), (4, 300), (64, 250_000)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, many, tile_grams):
    monkeypatch.setattr(ngram_join, "MANY", many)
    monkeypatch.setattr(ngram_join, "TILE_GRAMS", tile_grams)
    rows = made_up_texts(many)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == all_pairs(rows)


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, node string, grams int, component_id string"
    assert ngram_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(4, "a b", "x", 1, "y"), (4, "a b", "x", 1, "y"), (2, "A b", None, None, None)], schema)
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect())) == [(2, 1, 2), (4, 1, 2), (4, 1, 2)]
    kept = ngram_join.one_of_each_class(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]


def test_one_row_of_each_class_also_without_ids_or_repeated(spark):
    rows = [(None, "a b c"), (None, "d e f"), (None, "D e f"), (3, "a b c"), (5, "g h"), (5, "g h"), (6, "G h"), (7, None), (8, "")]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], "doc_id long, text string, row_key string, doc string")
    kept = ngram_join.one_of_each_class(docs).collect()
    assert all(r.row_key == r.doc == "own" for r in kept)
    assert sorted((str(r.doc_id), (r.text or "").lower()) for r in kept) == [("3", "a b c"), ("5", "g h"), ("7", ""), ("8", ""), ("None", "d e f")]


def test_counters_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "COUNTER_BYTES", 8)
    monkeypatch.setattr(ngram_join, "LEAST_COUNTER_BITS", 6)
    rows = made_up_texts(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text_bytes = sum(len((text or "").encode()) for _, text in rows)
    assert text_bytes / 8 <= 1 << ngram_join._counter_bits(docs) <= text_bytes / 4
    assert ngram_join._counter_bits(docs.limit(0)) == 6
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == all_pairs(rows)


def test_tiles_of_a_family_grow_before_their_number(spark):
    tiles = lambda grams: spark.sql(f"select {ngram_join._tiles(f'{grams}L')}").first()[0]
    assert [tiles(n * ngram_join.TILE_GRAMS) for n in (0, 3, 8, 100, 1600)] == [1, 4, 9, 9, 101]
