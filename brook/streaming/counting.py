"""Streaming counts with checkpointed state: per line, per token, per window.

Redelivered messages (same topic, partition and offset) are dropped by a
streaming deduplication before counting.  Without ``dedupe_lateness`` that
deduplication remembers every message id it has seen (exact, state grows
with the log); with it, ids are forgotten once the message-time watermark
passes them, which bounds the state for logs whose copies arrive close
together.

Counts run in update mode: each micro-batch emits the new count of every
key it touched, written through an exactly-once changelog; the current
counts are the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.text import nonempty_space_tokens, split_like_java, strip_one_cr, utf8_text
from brook.streaming.runner import changelog_batch_writer, read_changelog_latest, run_available
from brook.tables import read_stream_table

_ID = ["topic", "partition", "offset"]


def dedupe_messages(records: DataFrame, dedupe_lateness: str | None = None) -> DataFrame:
    if dedupe_lateness:
        return records.withWatermark("timestamp", dedupe_lateness).dropDuplicatesWithinWatermark(_ID)
    return records.dropDuplicates(_ID)


def line_counts(records: DataFrame, dedupe_lateness: str | None = None) -> DataFrame:
    """Running count per distinct non-null line (one trailing CR removed)."""
    lines = dedupe_messages(records, dedupe_lateness).where(F.col("value").isNotNull()).select(
        strip_one_cr(utf8_text("value")).alias("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def word_counts(records: DataFrame, dedupe_lateness: str | None = None) -> DataFrame:
    """Running count per token of the values split like ``String.split(" ")``."""
    words = dedupe_messages(records, dedupe_lateness).where(F.col("value").isNotNull()).select(
        F.explode(split_like_java(utf8_text("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def windowed_word_counts(records: DataFrame, window: str = "1 hour",
                         dedupe_lateness: str | None = None) -> DataFrame:
    """Count per (message-time window, non-empty word)."""
    msgs = dedupe_messages(records, dedupe_lateness).where(F.col("value").isNotNull())
    words = msgs.select(F.window("timestamp", window).alias("w"),
                        F.explode(nonempty_space_tokens(strip_one_cr(utf8_text("value")))).alias("word"))
    return (words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"))


LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType()), T.StructField("n", T.LongType())])
WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
WINDOW_WORD_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def _run(counts: DataFrame, output_path: str, checkpoint_path: str):
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(changelog_batch_writer(output_path)))
    return run_available(writer)


def run_line_count(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Count lines of a stored message log read as a stream; returns the current counts."""
    _run(line_counts(read_stream_table(spark, source_path, "message_log", max_files_per_trigger)),
         output_path, checkpoint_path)
    return read_changelog_latest(spark, output_path, LINE_SCHEMA, ["line"])


def run_word_count(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Count tokens of a stored message log read as a stream; returns the current counts."""
    _run(word_counts(read_stream_table(spark, source_path, "message_log", max_files_per_trigger)),
         output_path, checkpoint_path)
    return read_changelog_latest(spark, output_path, WORD_SCHEMA, ["word"])


def run_windowed_word_count(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                            window: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts per message-time window over a stored log read as a stream."""
    _run(windowed_word_counts(read_stream_table(spark, source_path, "message_log", max_files_per_trigger),
                              window), output_path, checkpoint_path)
    return read_changelog_latest(spark, output_path, WINDOW_WORD_SCHEMA, ["window_start", "word"])
