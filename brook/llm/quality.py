"""Quality rules: fixed limits, and outliers among texts of one language and source.

Every text is described by a few statistics.  For each language and source, centre
and covariance of the transformed statistics are estimated from the three quarters
of its texts that lie closest together (minimum covariance determinant), so junk
doesn't widen its own limits.  Texts too far from the centre by Mahalanobis
distance are rejected.  All work is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.tables import read_text_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
VERDICTS = ("base_failed", "kept", "outlier_distance")
#: The transformed statistics, with the spread below which a difference means nothing.
FEATURES = {"word_length": 0.06, "symbols": 0.25, "repeated_lines": 0.10, "repeated_words": 0.08}
#: Share of a group's texts that estimates are taken from, and steps towards them.
CORE, STEPS = 0.75, 4
#: Squared distance beyond which a text is an outlier: one in 10,000 of normal data with 4 features.
FURTHEST = 23.5
#: Covariance of normal data over that of its closest three quarters, with 4 features: the share
#: 0.75 over the chi-square probability with 6 degrees of freedom of 5.385, the limit of these quarters.
CONSISTENCY = 0.75 / 0.5046
#: Smaller groups are judged with their language, or with all texts.
SMALLEST_GROUP = 100


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_windows(hashes: Column) -> Column:
    """Positions of window hashes that occur more than once, ascending."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | (F.get(s, i + 1)["h"] == x["h"])
    return _let(ordered, lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: F.coalesce(same(s, x, i), F.lit(False))), lambda x: x["i"])))


def _words_covered(starts: Column) -> Column:
    """Words in the union of the windows that begin at ``starts``."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars`` (their characters), ``n_symbols`` (of
    ``# * $ % & | < >``), ``n_lines``, ``n_dup_lines`` (lines with a word that equal an
    earlier one) and ``n_repeat_words`` (words in runs of eight that come twice).
    Columns of ``docs`` with these names are replaced; all others stay."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    window = lambda h, i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))
    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)),
                  lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))), lambda _, i: window(h, i)))
    covered = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
        _let(_repeated_windows(h), _words_covered))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return docs.select(
        F.struct(*(c for c in docs.columns if c not in STATISTICS)).alias("doc"),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        _let(hashes, covered).alias("n_repeat_words"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("lines"),
    ).select("doc.*", "n_words", "word_chars", "n_symbols", F.col("lines.n").alias("n_lines"),
             (F.col("lines.n") - F.col("lines.distinct")).alias("n_dup_lines"), "n_repeat_words")


def _features() -> dict[str, Column]:
    """The statistics as numbers that are about normal in clean text.  Short texts
    are drawn towards usual values, as theirs vary by chance."""
    words = F.col("n_words") + 50
    return {
        "word_length": F.log((F.col("word_chars") + 50 * 5) / words),
        "symbols": F.asinh(F.col("n_symbols") * 20 / words),
        "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 5),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the centre ``m_i`` with covariance ``c_i_j``,
    by forward substitution with its Cholesky factor ``l_i_j``."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = reduce(lambda x, j: x - F.col(f"l_{i}_{j}") * solved[j], range(i), F.col(name) - F.col(f"m_{i}"))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda x, y: x + y, [z * z for z in solved])


def _with_factor(groups: DataFrame, names: list[str]) -> DataFrame:
    """Cholesky factor of each group's covariance, widened by the least spreads."""
    for i, name in enumerate(names):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") + (FEATURES[name] ** 2 if i == j else 0.0)
            value = reduce(lambda x, k: x - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), value)
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}"))
    return groups


def _estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Centre and covariance per group, from its core."""
    means = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)]
    products = [(F.covar_pop(names[i], names[j]) * CONSISTENCY).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    return _with_factor(rows.groupBy("group").agg(*means, *products), names)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``group`` of ``rows``.

    The first core lies closest to the medians, in units of the median deviation.
    Each step estimates centre and covariance from the core and takes the texts
    closest by these as the next, which never raises the determinant.
    """
    names = list(FEATURES)
    medians = rows.groupBy("group").agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(names)))
    off = rows.join(medians, "group")
    spreads = off.groupBy("group").agg(*(F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))), *(
        F.pow(1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{i}")), 0.5, 1000), 2).alias(f"c_{i}_{i}")
        for i, n in enumerate(names)))
    zeros = {f"c_{i}_{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}
    groups = _with_factor(spreads.withColumns(zeros), names)
    for _ in range(STEPS):
        near = rows.join(groups, "group").select("group", *names, _distance(names).alias("distance"))
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        groups = stored(_estimates(near.join(limits, "group").where("distance <= limit"), names), "quality-groups")
    return groups


def judge_statistics(described: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``outlier_distance`` to rows that
    ``text_statistics`` has described; see ``judge_quality``."""
    others = [c for c in described.columns if c not in (*STATISTICS, *VERDICTS)]
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    value_of = lambda *names: F.to_json(F.struct(*(
        (F.col(n).cast("string") if n in others else F.lit("")).alias(n) for n in names)))
    table = stored(described.select(F.struct(*others).alias("doc"), *STATISTICS, failed.alias("base_failed"),
                                    value_of("lang", "source").alias("by_source"), value_of("lang").alias("by_lang"),
                                    *(value.alias(name) for name, value in _features().items())), "quality-statistics")
    rows = table.where("not base_failed").select("by_source", "by_lang", *FEATURES)
    sizes = rows.groupBy("by_lang", "by_source").count()
    in_lang = sizes.groupBy("by_lang").agg(F.sum("count").alias("in_lang"))
    group = (F.when(F.col("count") >= SMALLEST_GROUP, F.col("by_source"))
             .when(F.col("in_lang") >= SMALLEST_GROUP, F.col("by_lang")).otherwise("all"))
    groups = stored(sizes.join(in_lang, "by_lang").select("by_source", group.alias("group")), "quality-groups")
    levels = rows.select(F.explode(F.array("by_source", "by_lang", F.lit("all"))).alias("group"), *FEATURES)
    limits = robust_estimates(levels.join(groups.select("group").distinct(), "group", "left_semi"))
    judged = (table.join(groups, "by_source", "left").join(limits, "group", "left")
              .withColumn("outlier_distance", _distance(list(FEATURES))))
    kept = ~F.col("base_failed") & (F.coalesce("outlier_distance", F.lit(0.0)) <= FURTHEST)
    return judged.select("doc.*", *STATISTICS, "base_failed", kept.alias("kept"), "outlier_distance")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``kept`` and ``outlier_distance``.

    ``base_failed``: fewer than 20 words, or more than 30 % of them repeated in runs.
    ``kept``: passes that rule and is no outlier for its language and source.

    All rows and columns stay; columns with the names of results are replaced.
    Null texts count as empty and fail.  Null languages and sources, or missing
    columns ``lang`` and ``source``, are values of their own.  Groups of fewer than
    100 texts are judged with all texts of their language, and those with all texts.
    """
    return judge_statistics(text_statistics(docs))


def judge_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on the stored documents."""
    described = text_statistics(read_text_table(spark, tables_dir, "documents")).drop("text")
    return judge_statistics(described).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "outlier_distance")
