"""Small file-system queries through the session's Hadoop configuration, so
they work on any cluster file system (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full names of the files and folders that match a glob pattern."""
    p, fs = _fs(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [])
