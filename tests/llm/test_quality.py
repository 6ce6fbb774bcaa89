"""Text statistics against plain Python, and verdicts on made-up junk."""

import random
import re

from pyspark.sql import functions as F

from brook.llm.quality import FEATURES, judge_quality, robust_estimates


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    base = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), base)


def test_statistics_and_verdicts(spark):
    rnd = random.Random(4)
    sentence = lambda n: " ".join("".join(rnd.choices("aeinorst", k=rnd.randint(2, 8))) for _ in range(n)).capitalize() + "."
    texts = [None, "", " \n\n", "é", "a b " * 40, ("x y z\n" * 30), "🙂 " * 25, "one two three four five six seven eight " * 2]
    clean = ["\n".join(sentence(rnd.randint(3, 20)) for _ in range(rnd.randint(4, 12))) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in t.split()) for t in clean[:6]] + [t.replace(" ", " | ") for t in clean[6:12]]
    repeated = [clean[0] + "\n" + clean[0][:120]]
    rows = [(i, t, "en", None if i % 2 else "s", "x", "y", 7) for i, t in enumerate(texts + clean + junk + repeated)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, group string, line_counts string, n_words int").repartition(3)
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text, *_ in rows:
        r = found[i]
        assert (r.group, r.line_counts) == ("x", "y")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == statistics(text), text
    kept = [found[i].kept for i, *_ in rows]
    first_junk = len(texts) + len(clean)
    assert not any(kept[:8]) and all(k or found[8 + i].base_failed for i, k in enumerate(kept[8:first_junk]))
    assert not any(kept[first_junk:first_junk + len(junk)])


def test_few_rows_and_missing_columns(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (1, "word " * 30), (2, "a b c d e f g h i j k l m n o p q r s t")], "doc_id long, text string")
    assert sorted((r.doc_id, r.kept) for r in judge_quality(docs).collect()) == [(1, False), (1, False), (2, True)]
    assert judge_quality(docs.limit(0)).count() == 0


def test_spread_of_normal_data_is_found_whole(spark):
    # the core alone would give about two thirds of each variance
    rows = spark.range(40_000, numPartitions=4).select(F.lit("g").alias("group"), *(F.randn(i).alias(n) for i, n in enumerate(FEATURES)))
    found = robust_estimates(rows).first()
    for i in range(len(FEATURES)):
        assert abs(found[f"c_{i}_{i}"] - 1) < 0.1 and abs(found[f"m_{i}"]) < 0.05
