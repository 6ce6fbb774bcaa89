"""Groups of spelling variants: words one edit apart, and the frequent form behind each.

Two words one edit apart share most of their bigrams.  Of a word's bigrams, ranked
from rare to frequent over the vocabulary, its *prefix* holds the three rarest and
its two *pivots* are disjoint members of the prefix.  One edit cannot touch both
pivots, and the one it leaves alone is in the prefix of the other word, provided that
other prefix reaches at least as far up the ranking.  So a join of pivots with
prefixes finds every pair.  Two limits on positions keep that join narrow: of three parts of
the words only one has the edit and the others are equal, and an untouched pivot stands at the
same place in both words, counted from their start or from their end.  Every pair that is left gets verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import lower_ascii
from brook.llm.tables import read_text_table, stored

#: One edit touches two neighbouring bigrams at most, so three always hold two disjoint ones.
PREFIX = 3


def choose_pivots(places: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams that don't overlap and are rarest together.

    ``places`` are ``(place, frequency)`` in order of place.  The best partner of a
    bigram is the rarest that ends before it, which is carried along.
    """
    rarest, waiting, best = None, [], None
    for place, frequency in places:
        while waiting and waiting[0][1] <= place - 2:
            rarest = min(filter(None, [rarest, waiting.pop(0)]))
        if rarest and (best is None or rarest[0] + frequency < best[0]):
            best = rarest[0] + frequency, rarest[1], place
        waiting.append((frequency, place))
    return best[1:]


def _grams(frequency: dict[str, int]):
    """Per word: its prefix bigrams with their places, and which of them are pivots."""
    rank = {gram: i for i, gram in enumerate(sorted(frequency, key=lambda g: (frequency[g], g)))}

    def of_word(word: str) -> Iterator[tuple]:
        grams = [word[i:i + 2] for i in range(len(word) - 1)]
        reach = sorted(rank[g] for g in grams)[PREFIX - 1]
        places = [i for i, g in enumerate(grams) if rank[g] <= reach]  # all places of the last gram too
        pivots = choose_pivots([(i, frequency[grams[i]]) for i in places])
        letters = reduce(or_, (1 << ord(c) % 63 for c in word))  # an edit changes two bits at most
        return ((word, grams[i], i, reach, i in pivots, letters) for i in places)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for word in batch["word"] for row in of_word(word)]
            yield pd.DataFrame(rows, columns=["word", "gram", "place", "reach", "pivot", "letters"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, near)`` of different words exactly one insertion, deletion or
    replacement of a character apart, each pair both ways.

    ``words`` has one distinct ``word`` a row, of four characters or more.
    """
    bigrams = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2))))
    # as many rows as there are pairs of letters, however many words
    frequency = {r.gram: r["count"] for r in words.select(bigrams.alias("gram")).groupBy("gram").count().collect()}
    grams = stored(words.select("word").mapInPandas(
        _grams(frequency), "word string, gram string, place int, reach int, pivot boolean, letters long"), "word-bigrams")
    length = F.length("word")
    # all but one part, for either length that the shorter of the two words may have
    equal = []
    for shorter in (length, length - 1):
        ends = [F.floor(shorter * part / 3).cast("int") for part in range(4)]
        equal += [F.xxhash64("gram", shorter, F.lit(part), F.left("word", ends[part]), F.right("word", shorter - ends[part + 1]))
                  for part in range(3)]
    grams = grams.select("word", "place", (length - F.col("place")).alias("rest"), "reach", "pivot", "letters",
                         F.explode(F.array(*equal)).alias("equal"))
    pivots, others = grams.where("pivot").alias("p"), grams.alias("o")
    # six rows a bigram: the stored table is small enough to be broadcast, its rows here are not
    pairs = pivots.hint("merge").join(others, (F.col("p.equal") == F.col("o.equal")) & (F.col("p.reach") <= F.col("o.reach"))
                        & ((F.col("p.place") == F.col("o.place")) | (F.col("p.rest") == F.col("o.rest")))
                        & (F.bit_count(F.col("p.letters").bitwiseXOR(F.col("o.letters"))) <= 2)
                        & (F.col("p.word") != F.col("o.word")) & (F.levenshtein("p.word", "o.word", 1) == 1))
    found = pairs.select(F.least("p.word", "o.word").alias("a"), F.greatest("p.word", "o.word").alias("b")).distinct()
    return found.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("x")).select("x.*")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per row of ``words`` (distinct ``word``, its number of occurrences ``n``): ``form``,
    the most frequent word one edit away if it occurs ``ratio`` times as often or more
    (ties: the first in code-point order), ``root``, where following forms ends, ``n_near``
    and ``form_n``.  Words without a form are their own root.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    accepted = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.when(accepted, F.col("best.near")).alias("form"), F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(accepted, -F.col("best.less")).alias("form_n")), "word-forms")
    # each step multiplies the frequency by the ratio, so chains are short
    links = forms.where("form is not null").select("word", "form")
    following = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = links.withColumnRenamed("form", "root")
    while not roots.join(following, "root", "left_semi").isEmpty():
        roots = stored(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, misspelt: int | None = None) -> DataFrame:
    """Distinct words of ``docs`` (``doc_id``, ``text``) with their number of occurrences ``n``.

    A word is a run of Latin letters up to U+00FF.  Null texts have none.  With ``misspelt``, one word in that
    many, chosen by a checksum of document and word, loses one character, as a typist
    might; shorter and rarer results than asked for are left out.
    """
    # only runs that are long enough; a longer match is never cut
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_length},}}+"), F.lit(0))).alias("run"))
    words = runs.select("doc_id", lower_ascii("run").alias("word"))
    if misspelt:
        checksum = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word"))
        cut = (checksum % F.length("word")).cast("int")
        shorter = F.concat(F.col("word").substr(F.lit(1), cut), F.col("word").substr(cut + 2, F.length("word")))
        words = words.select(F.when(checksum % misspelt == 0, shorter).otherwise(F.col("word")).alias("word"))
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def spelling_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the words of all stored documents, one in 31 of which is misspelt first."""
    return spelling_variants(corpus_words(read_text_table(spark, tables_dir, "documents"), misspelt=31))
