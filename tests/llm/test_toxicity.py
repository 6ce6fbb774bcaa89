"""Held-out accuracy on invented words, misspellings and odd rows."""

import random

import numpy as np
import pyarrow as pa

from brook.llm import toxicity

# invented stand-ins for insults, made up for this test
BAD = ["grumplox", "snarvik", "blethorn"]


def made_up(rnd, toxic, words=None):
    text = ["".join(rnd.choices(["ka", "lo", "mi", "ten", "ur"], k=rnd.randint(1, 4))) for _ in range(rnd.randint(20, 80))]
    for _ in range(max(1, len(text) // 25) * toxic):
        text[rnd.randrange(len(text))] = rnd.choice(words or BAD)
    return " ".join(text)


def test_held_out_texts_and_misspellings(spark):
    rnd = random.Random(2)
    rows = [(i, made_up(rnd, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert np.mean([(scored[i] >= 0.5) == bool(y) for i, _, y in held_out]) > 0.95
    misspelt = [made_up(rnd, True, ["grumpplox", "snarviks", "bletthorn"]) for _ in range(60)]
    assert (model.scores(pa.array(misspelt)) >= 0.5).mean() > 0.8


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " .\n"), (None, "a"), (4, "b " * 50_000), (4, "b")], schema)
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, None), (None, 1), (4, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        model = toxicity.train_toxicity(docs, some)
        assert all(0 <= r.score <= 1 for r in toxicity.toxicity_scores(docs, model).collect())
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_scores_equal_the_sparse_product():
    rnd = random.Random(3)
    texts = pa.array([made_up(rnd, True) for _ in range(20)] + ["", None])
    model = toxicity.Model(np.random.default_rng(1).normal(size=toxicity.BUCKETS).astype(np.float32), 0.5)
    text, bucket, weight = toxicity._bags(texts)
    logits = np.bincount(text, weight * model.adds[bucket], len(texts)) + 0.5
    assert np.allclose(model.scores(texts), 1 / (1 + np.exp(-logits)), atol=1e-5)
