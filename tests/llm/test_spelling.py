"""Spelling variants against all pairs of words."""

import random
import re
import zlib

from brook.llm.spelling import choose_pivots, corpus_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed=4):
    """Made-up words with repeated letters and accents, and words one or two edits from them."""
    rng = random.Random(seed)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "abababab", "bababab", "ababababa", "éàéàéàé", "éàéàéà"}
    for _ in range(250):
        words.add("".join(rng.choice("abcdeé") for _ in range(rng.randrange(7, 12))))
    for word in sorted(words)[:200]:
        for _ in range(rng.randrange(3)):
            i, c = rng.randrange(len(word)), rng.choice("abcdeéü")
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + c + word[i:], word[:i] + c + word[i + 1:]])
        words.add(word)
    return sorted(w for w in words if len(w) >= 5)


def test_every_pair_one_edit_apart_is_found(spark):
    words = made_up_words()
    found = {(r.word, r.near) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)} and len(found) > 100


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(1)
    for _ in range(300):
        places = [(p, rng.randrange(9)) for p in sorted(rng.sample(range(12), rng.randrange(3, 8)))]
        cost = dict(places)
        a, b = choose_pivots(places)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[i] + cost[j] for i, _ in places for j, _ in places if j - i >= 2)


def test_forms_and_roots(spark):
    counts = {"language": 2000, "langage": 200, "langagé": 20, "lngagé": 2, "languages": 300, "alone": 5, "langague": 2000}
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(got) == set(counts)
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        assert (got[word].form, got[word].n_near, got[word].form_n) == (form, len(near), counts.get(form))
    assert got["lngagé"].root == "langague" and got["alone"].root == "alone"  # a tie goes to the first in order
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_a_corpus(spark):
    texts = ["Straße éclairé ÉCLAIRÉ langueur", None, "", "× langueur-langueur abcdefghijk " * 40, "Langueurs, language4languages"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "language language", "x")]
    counts = {}
    for doc_id, text, _ in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32((f"{doc_id}:" if doc_id is not None else "").encode() + word.encode())
            if h % 5 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            if len(word) >= 7:
                counts[word] = counts.get(word, 0) + 1
    got = corpus_words(spark.createDataFrame(rows, "doc_id long, text string, word string"), misspelt=5)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in counts.items() if n >= 2}
