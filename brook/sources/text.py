"""Plain-text folders and landing feeds, read as batch frames or streams.

Lines are split on ``\\n`` only; a carriage return directly before the
newline belongs to the terminator and is removed, any other carriage return
stays in the text.  Empty and all-space lines are rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import strip_one_cr


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, one row each (column ``line``)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(strip_one_cr("value").alias("line"))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the text files landing in ``path``, as a stream."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(strip_one_cr("value").alias("line"))


def stream_landing_feed(spark: SparkSession, path: str, arrival_times: DataFrame | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous ingest of landing files whose lines are ``seq<TAB>line``.

    ``line`` is everything after the first tab, a trailing carriage return
    included.  A line that doesn't begin so stays whole, with a null ``seq``, for the
    quarantine.  Each row is stamped with its arrival time: looked up by
    ``seq`` in ``arrival_times`` (``seq``, ``arrival_ts``) when replaying a
    stored feed, otherwise the micro-batch's processing time.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(path)
    tab = F.instr("value", "\t")
    seq = F.when(tab > 0, F.expr("try_cast(substring(value, 1, instr(value, '\t') - 1) AS bigint)"))
    parsed = raw.select(seq.alias("seq"), F.when(seq.isNull(), F.col("value")).otherwise(
        F.expr("substring(value, instr(value, '\t') + 1)")).alias("line"))
    if arrival_times is None:
        return parsed.withColumn("arrival_ts", F.current_timestamp())
    times = arrival_times.select("seq", "arrival_ts").dropDuplicates(["seq"])
    return parsed.join(times, "seq", "left")
