"""Repeated passages against a plain-Python version with the same rule."""

import random
import re

from brook.llm.passages import remove_repeated_passages


def units(text):
    """Sentences of each line, with their places."""
    for line in re.finditer(r"[^\n]+", text):
        for m in re.finditer(r"[^\x20\x09-\x0D](?:.*?[.!?](?=[\x20\x09-\x0D]|$)|.*[^\x20\x09-\x0D]|)", line[0], re.S):
            yield line.start() + m.start(), line.start() + m.end()


def expected(rows, min_words):
    seen, windows, found = {}, {}, {}
    for key, text in sorted(rows):
        places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
        words = [text[a:b].lower() for a, b in places]
        repeated = set()
        for a, b in units(text or ""):
            own = [i for i, (start, _) in enumerate(places) if a <= start < b]
            if seen.setdefault(tuple(words[i] for i in own), (key, a)) != (key, a):
                repeated.update(own)
        for i in range(len(words) - min_words + 1):
            first = windows.setdefault(tuple(words[i:i + min_words]), (key, i))
            if first[0] != key or i >= first[1] + min_words:
                repeated.update(range(i, i + min_words))
        heads = [i for i in sorted(repeated) if i - 1 not in repeated]
        runs = [(i, next(j for j in range(i, len(words) + 1) if j not in repeated)) for i in heads]
        found[key] = [(places[i][0], places[j - 1][1]) for i, j in runs if j - i >= min_words]
    return found


def test_equals_plain_version(spark):
    rnd = random.Random(5)
    # invented sentences with marks and letters of two bytes
    sentences = [" ".join(rnd.choices(["ab", "Cé", "ü", "d,", "x.y"], k=rnd.randint(1, 7))) + rnd.choice([".", "!", "?", ""]) for _ in range(60)]
    passage = "\n".join(rnd.sample(sentences, 8))
    rows = []
    for i in range(60):
        parts = rnd.choices(sentences, k=rnd.randint(0, 12))
        if i % 3 == 0:
            parts.insert(rnd.randint(0, len(parts)), passage)
        rows.append((i, rnd.choice([" ", "\n", "  \n\n"]).join(parts)))
    frame = spark.createDataFrame([(i, t, "x", "y", "r", "s") for i, t in rows],
                                  "doc_id long, text string, digest string, removed string, row_id string, spans string").repartition(3)
    spans, texts = expected(rows, 10), dict(rows)
    assert sum(map(len, spans.values())) > 20
    for row in remove_repeated_passages(frame, 10).collect():
        assert [tuple(s) for s in row.removed] == spans[row.doc_id]
        left, at = "", 0
        for a, b in spans[row.doc_id]:
            left, at = left + texts[row.doc_id][at:a], b
        assert row.text == left + texts[row.doc_id][at:] and (row.digest, row.row_id, row.spans) == ("x", "r", "s")


def test_odd_rows(spark):
    long = "one two three four five six seven eight nine ten."
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (4, long), (None, long), (5, long + " " + long)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    assert sorted((str(r.doc_id), r.text, [tuple(s) for s in r.removed]) for r in found if r.text is not None) == [
        ("2", "", []), ("3", " \n", []), ("4", long, []), ("4", long, []), ("5", "", [(0, 99)]), ("None", "", [(0, 49)])]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passage_inside_longer_sentences(spark):
    # invented words; the passage has no whole sentence in the first text
    passage = " ".join(f"p{i}" for i in range(20)) + ". " + " ".join(f"q{i}" for i in range(20))
    rows = [(1, f"one {passage} two."), (2, f"Three\nfour {passage} five six."), (3, "a " * 100)]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Three\nfour  five six.", 3: "a " * 30 + " "}
