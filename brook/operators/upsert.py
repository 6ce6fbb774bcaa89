"""Keyed tables maintained by merging batches of new rows.

Two merge rules cover the jobs:

* ``insert_new_keys``: rows whose key is not yet stored are appended; a
  redelivered or older batch changes nothing.  Only the key column of the
  stored table is read (column pruning), and the table only ever grows by
  appended files, so a merge costs one anti join.
* ``latest_wins``: one row per key, the greatest by a ranking; the table is a
  snapshot rewritten per merge.  Used for watch lists, whose size is bounded
  by the number of listed keys, not by the feed.

A ``SnapshotTable`` stores each merge result as the next numbered folder and
reads the newest complete one, so a failed merge never exposes a half-written
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.sources.fs import child_names, exists


def insert_new_keys(spark: SparkSession, table_path: str, batch: DataFrame, keys: list[str],
                    partition_by: tuple[str, ...] = ()) -> None:
    """Append the batch rows whose key is not stored yet."""
    fresh = batch.dropDuplicates(keys)
    if exists(spark, table_path):
        stored = spark.read.parquet(table_path).select(*keys)
        fresh = fresh.join(stored, keys, "left_anti")
    fresh.write.mode("append").partitionBy(*partition_by).parquet(table_path)


def read_keyed(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)


def latest_wins(current: DataFrame | None, updates: DataFrame, keys: list[str], rank: list[str],
                carried: list[str], count_col: str) -> DataFrame:
    """Merge ``updates`` (one input row each) into ``current`` (rows with a count).

    The kept row per key is the greatest ``struct(rank..., carried...)``;
    structs order field by field with nulls lowest.  ``count_col`` counts the
    input rows ever merged for the key.
    """
    upd = updates.select(*keys, *rank, *[c for c in carried if c not in rank],
                         F.lit(1).cast("long").alias(count_col))
    rows = upd if current is None else current.select(*upd.columns).unionByName(upd)
    best = F.max(F.struct(*rank, *[c for c in carried if c not in rank])).alias("_best")
    merged = rows.groupBy(*keys).agg(best, F.sum(count_col).alias(count_col))
    return merged.select(*keys, "_best.*", count_col)


class SnapshotTable:
    """A table kept as numbered snapshot folders ``v=000001``, ``v=000002``, ..."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _snapshots(self) -> list[str]:
        """Names of the complete snapshots, oldest first."""
        return [name for name in child_names(self.spark, self.path)
                if name.startswith("v=") and exists(self.spark, f"{self.path}/{name}/_SUCCESS")]

    def current(self) -> DataFrame | None:
        names = self._snapshots()
        return self.spark.read.parquet(f"{self.path}/{names[-1]}") if names else None

    def has_merged(self, mark: str) -> bool:
        """Whether a snapshot was written under this ``mark``."""
        return any(name[8:] == f"-{mark}" for name in self._snapshots())

    def replace(self, df: DataFrame, mark: str | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot and return it.  ``mark`` names the
        input merged into it and becomes part of the snapshot's name."""
        names = self._snapshots()
        number = int(names[-1][2:8]) + 1 if names else 1
        target = f"{self.path}/v={number:06d}" + (f"-{mark}" if mark else "")
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)
