"""Text sinks: delimited lines, tuple lines and hour-bucketed rolling files.

Lines are rendered with column expressions and written with the text
writer, so there is no header, quoting or trimming: a value ending in a space
keeps it, and a null is an empty field (delimited) or ``null`` (tuples).
Timestamps are written as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.text import tuple_text
from brook.functions.time import utc_text


def _plain(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, T.TimestampType):
        return utc_text(F.col(name))
    return F.col(name).cast("string")


def delimited_line(df: DataFrame, sep: str = ",") -> Column:
    """Each row as one delimited line, fields in column order, null as empty."""
    return F.concat_ws(sep, *[F.coalesce(_plain(df, c), F.lit("")) for c in df.columns])


def write_delimited(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n",
                    mode: str = "overwrite") -> None:
    """Write rows as delimited text without header or quoting."""
    df.select(delimited_line(df, sep).alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read text files back as rows of ``line``."""
    return spark.read.option("lineSep", line_sep).text(path).select(F.col("value").alias("line"))


def write_tuple_text(df: DataFrame, path: str, writers: int | None = None) -> None:
    """Write rows as ``(a,b,c)`` lines; ``writers`` fixes the number of files."""
    lines = df.select(tuple_text(*df.columns).alias("value"))
    if writers:
        lines = lines.repartition(writers)
    lines.write.mode("overwrite").text(path)
