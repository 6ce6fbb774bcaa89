"""Streams whose results follow the order of the data, not the order of its landing.

Rows may land late, twice, or in any order; a row that belongs further back has
to correct what was written for its time.  The jobs built on this module cut
their order (``seq`` or a time) into *ranges* and keep one folder per range:

* ``LandedRows``: every row that has landed.  A micro-batch adds its own files, so
  a batch that is replayed after a failure only writes the same files again.
* ``RangedTable``: results or summaries that follow from the landed rows.  A
  micro-batch works out the ranges it touched anew and replaces their folders.  If
  the job dies halfway, the replayed batch replaces them again.

A range bounds the rows that one batch has to look at again, so its length is a
trade between short batches and few folders.  Both tables are plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.time import floor_div
from brook.sources.fs import child_names, matching_names


def seq_range(rows_per_range: int) -> Column:
    return floor_div(F.col("seq"), rows_per_range)


def time_range(ts: str, span_us: int) -> Column:
    return floor_div(F.unix_micros(ts), span_us)


class RangedTable:
    """A Parquet table in folders ``range=N``, replaced range by range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def ranges(self) -> list[int]:
        return sorted(int(name[6:]) for name in child_names(self.spark, self.path) if name.startswith("range="))

    def read(self, ranges: list[int], schema: T.StructType | str) -> DataFrame:
        """Rows of the given ranges, with their ``range``; those that the table doesn't have are empty."""
        stored = sorted(set(ranges) & set(self.ranges()))
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        full = T.StructType([f for f in schema if f.name != "range"] + [T.StructField("range", T.LongType())])
        if not stored:
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", self.path)
                .parquet(*[f"{self.path}/range={n}" for n in stored]))

    def replace(self, rows: DataFrame, ranges: list[int]) -> None:
        """Make ``rows`` (with their ``range``) all that the table holds for ``ranges``."""
        seen = Observation()
        (rows.hint("rebalance", "range").observe(seen, F.collect_set("range").alias("ranges"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("range").parquet(self.path))
        for emptied in set(ranges) & set(self.ranges()) - set(seen.get["ranges"]):
            rows.drop("range").limit(0).write.mode("overwrite").parquet(f"{self.path}/range={emptied}")


class LandedRows(RangedTable):
    """All rows that a stream has landed, in folders ``range=N/batch_id=M``."""

    def add(self, rows: DataFrame, batch_id: int) -> list[int]:
        """Store a micro-batch's ``rows`` (with their ``range``); the ranges they fall in."""
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("compression", "zstd")
         .option("partitionOverwriteMode", "dynamic").partitionBy("range", "batch_id").parquet(self.path))
        return sorted(int(name.split("/")[-2][6:]) for name in
                      matching_names(self.spark, f"{self.path}/range=*/batch_id={batch_id}"))

    def once(self, ranges: list[int], schema: T.StructType | str) -> DataFrame:
        """Rows of the given ranges, each ``seq`` once."""
        return self.read(ranges, schema).dropDuplicates(["range", "seq"])
