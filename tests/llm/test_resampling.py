"""Resampling against a plain version with the text of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from brook.llm.resampling import WordReader, frequent_words, joined_checksums, resample

TEXTS = ["The cat, the CAT  and the dog.", None, "", "...", "Été à Zürich: 3 cafés\x7f{x}", "naïve " * 30, "a", "İstanbul 漢字 the end",
         *(f"word{i} the cat sat on mat number {i} " * (i % 4 + 1) for i in range(60)), "x" * 5000 + " the cat"]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def plain_resample(rows, target, percent=25, least=20, buckets=10_000):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t)[1])
    s, t = counts(text for _, text in rows), counts(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    result = []
    for doc_id, text in rows:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
                 for b in (zlib.crc32(f.encode()) % buckets for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        result.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    able = sorted((r for r in result if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in result)


def test_equal_to_the_plain_version(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    target = ["the cat sat on the mat", "cat naps", None]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain_resample(rows, target)
    assert got.where("rank is not null").count() > 5
    empty = docs.limit(0)
    assert resample(empty, empty).count() == 0


def test_features_do_not_depend_on_the_automaton():
    texts = pa.array(TEXTS, pa.string())
    for words in ([], frequent_words([t for t in TEXTS if t]).split(b" "), [b"the", b"cat"]):
        (n_words, text, checksum), = WordReader(words).read(texts)
        assert n_words.tolist() == [len(features(t)[0]) for t in TEXTS]
        for i, t in enumerate(TEXTS):
            assert sorted(checksum[text == i].tolist()) == sorted(zlib.crc32(f.encode()) for f in features(t)[1])


def test_joined_checksums():
    parts = [(b"", b"a"), (b"ab", b""), (b"x" * 7, b"y" * 70_000), (b"\xc3\xa9", b" b")]
    crc = [np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in (0, 1)]
    assert joined_checksums(*crc, np.array([len(b) for _, b in parts])).tolist() == [zlib.crc32(a + b) for a, b in parts]
