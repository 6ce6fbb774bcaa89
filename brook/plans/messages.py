"""Jobs over broker messages: line filters, tokenizers and word counts.

A message is identified by (topic, partition, offset); redelivered copies are
counted once.  Its *line* is the value decoded as UTF-8 with one trailing
carriage return removed; null values (tombstones) have no line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import nonempty_space_tokens, split_like_java, strip_one_cr, utf8_text
from brook.tables import read_table

PREFIX = "N"
ID = ["topic", "partition", "offset"]


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages as delivered (copies included)."""
    return read_table(spark, tables_dir, "message_log")


def with_text(msgs: DataFrame) -> DataFrame:
    """Add ``text`` (decoded value, unchanged) and ``line`` (one trailing CR removed)."""
    text = utf8_text("value")
    return msgs.withColumn("text", text).withColumn("line", strip_one_cr(text))


def _once(rows: DataFrame) -> DataFrame:
    """One row per message.  Jobs filter and project first, so the shuffle that
    drops copies moves only the messages and columns they keep."""
    return rows.dropDuplicates(ID)


def filter_not_null(msgs: DataFrame) -> DataFrame:
    """Messages whose value is not null; empty and all-space values pass."""
    return _once(with_text(msgs).where(F.col("value").isNotNull()).select(*ID, "text"))


def filter_prefix(msgs: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Messages whose line starts with ``prefix`` (exact code points)."""
    return _once(with_text(msgs).where(F.col("line").startswith(prefix)).select(*ID, "line"))


def project_with_constant(msgs: DataFrame) -> DataFrame:
    """Each message line with a constant count seed of one."""
    kept = _once(with_text(msgs).where(F.col("line").isNotNull()).select(*ID, "line"))
    return kept.select(*ID, "line", F.lit(1).alias("one"))


def prefix_line_count(msgs: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """How often each whole line starting with ``prefix`` occurs; lines are not split."""
    kept = _once(with_text(msgs).where(F.col("line").startswith(prefix)).select(*ID, "line"))
    return kept.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def line_count(msgs: DataFrame) -> DataFrame:
    """Number of messages per distinct non-null line (empty lines included)."""
    kept = _once(with_text(msgs).where(F.col("line").isNotNull()).select(*ID, "line"))
    return kept.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def _lines(msgs: DataFrame, *extra: str) -> DataFrame:
    return _once(with_text(msgs).where(F.col("line").isNotNull()).select(*ID, "line", "text", *extra))


def tokenize_nonempty(msgs: DataFrame) -> DataFrame:
    """Non-empty space-separated tokens of each line with 1-based positions."""
    t = _lines(msgs)
    return t.select(*ID, F.posexplode(nonempty_space_tokens("line")).alias("pos", "token")) \
        .select(*ID, (F.col("pos") + 1).alias("pos"), "token")


def tokenize_keep_empty(msgs: DataFrame) -> DataFrame:
    """Tokens of each value split like ``String.split(" ")``, with positions."""
    t = _lines(msgs)
    return t.select(*ID, F.posexplode(split_like_java("text")).alias("pos", "token")) \
        .select(*ID, (F.col("pos") + 1).alias("pos"), "token")


def word_count_total(msgs: DataFrame) -> DataFrame:
    """Occurrences of every non-empty space-separated word."""
    words = _lines(msgs).select(F.explode(nonempty_space_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def java_split_word_count(msgs: DataFrame) -> DataFrame:
    """Occurrences of every token of the values split like ``String.split(" ")``.

    The empty token counts; a trailing carriage return stays in the last token.
    """
    words = _lines(msgs).select(F.explode(split_like_java("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_windowed(msgs: DataFrame, window: str = "1 hour") -> DataFrame:
    """Word occurrences per tumbling window of message time."""
    words = _lines(msgs, "timestamp").select(
        F.window("timestamp", window).alias("w"), F.explode(nonempty_space_tokens("line")).alias("word"))
    return (words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"))


def top_words(msgs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are exact: a distributed ``groupBy`` with map-side combining
    followed by a per-partition top-k merge, so the error bound of an
    approximate counter is met with zero error and no sketch to tune.
    """
    counts = word_count_total(msgs)
    return counts.orderBy(F.col("n").desc(), F.col("word")).limit(k).select(
        "word", F.col("n").alias("est_count"))


_LINES = r"""(SELECT topic, "partition", "offset", "timestamp", value,
                     regexp_replace(decode(value), '\r$', '') AS line
              FROM (SELECT DISTINCT * FROM message_log))"""

FILTER_NOT_NULL_SQL = """
SELECT topic, "partition", "offset", decode(value) AS text FROM (SELECT DISTINCT * FROM message_log)
WHERE value IS NOT NULL
"""

FILTER_PREFIX_SQL = f"""SELECT topic, "partition", "offset", line FROM {_LINES} WHERE starts_with(line, 'N')"""

PROJECT_WITH_CONSTANT_SQL = f"""SELECT topic, "partition", "offset", line, 1 AS one FROM {_LINES} WHERE line IS NOT NULL"""

PREFIX_LINE_COUNT_SQL = f"""SELECT line, COUNT(*) AS n FROM {_LINES} WHERE starts_with(line, 'N') GROUP BY line"""

LINE_COUNT_SQL = f"""SELECT line, COUNT(*) AS n FROM {_LINES} WHERE line IS NOT NULL GROUP BY line"""

TOKENIZE_NONEMPTY_SQL = f"""
SELECT topic, "partition", "offset", CAST(ROW_NUMBER() OVER (PARTITION BY topic, "partition", "offset" ORDER BY i) AS INTEGER) AS pos, token
FROM (SELECT topic, "partition", "offset", UNNEST(string_split(line, ' ')) AS token,
             UNNEST(range(1, len(string_split(line, ' ')) + 1)) AS i
      FROM {_LINES} WHERE line IS NOT NULL)
WHERE length(token) > 0
"""

WORD_COUNT_TOTAL_SQL = f"""
SELECT token AS word, COUNT(*) AS n
FROM (SELECT UNNEST(string_split(line, ' ')) AS token FROM {_LINES} WHERE line IS NOT NULL)
WHERE length(token) > 0 GROUP BY token
"""

WORD_COUNT_WINDOWED_SQL = f"""
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       token AS word, COUNT(*) AS n
FROM (SELECT epoch_us("timestamp") // 3600000000 AS h, UNNEST(string_split(line, ' ')) AS token
      FROM {_LINES} WHERE line IS NOT NULL)
WHERE length(token) > 0 GROUP BY h, token
"""


def filter_not_null_from_tables(spark, tables_dir):
    return filter_not_null(messages(spark, tables_dir))


def filter_prefix_from_tables(spark, tables_dir):
    return filter_prefix(messages(spark, tables_dir))


def project_with_constant_from_tables(spark, tables_dir):
    return project_with_constant(messages(spark, tables_dir))


def prefix_line_count_from_tables(spark, tables_dir):
    return prefix_line_count(messages(spark, tables_dir))


def tokenize_nonempty_from_tables(spark, tables_dir):
    return tokenize_nonempty(messages(spark, tables_dir))


def tokenize_keep_empty_from_tables(spark, tables_dir):
    return tokenize_keep_empty(messages(spark, tables_dir))


def word_count_total_from_tables(spark, tables_dir):
    return word_count_total(messages(spark, tables_dir))


def word_count_windowed_from_tables(spark, tables_dir):
    return word_count_windowed(messages(spark, tables_dir))


def top_words_approx_from_tables(spark, tables_dir):
    return top_words(messages(spark, tables_dir))
