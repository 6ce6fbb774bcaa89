"""Routing: tag rows with labels and send each row to every route it carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_labels(df: DataFrame, rules: list[tuple[str, Column]], name: str = "labels") -> DataFrame:
    """Add an array of the labels whose predicate holds (none, one or several)."""
    tagged = F.array(*[F.when(pred, F.lit(label)) for label, pred in rules])
    return df.withColumn(name, F.array_compact(tagged))


def even_odd_rules(value: str = "value") -> list[tuple[str, Column]]:
    """``even`` when divisible by 2, otherwise ``odd`` (negative odd values are odd)."""
    v = F.col(value)
    return [("even", (v % 2) == 0), ("odd", (v % 2) != 0)]


def select_route(df: DataFrame, labels: str = "labels", route: str = "route") -> DataFrame:
    """One row per (label, row): every route a row carries, in one pass."""
    return df.select(F.explode(labels).alias(route), *[c for c in df.columns if c != labels])


def write_routes(df: DataFrame, path: str, route: str = "route") -> None:
    """Write routed rows with one output folder per route."""
    df.write.mode("overwrite").partitionBy(route).parquet(path)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of same-shaped frames (matched by column name), duplicates kept."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
