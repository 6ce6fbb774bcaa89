"""Count windows: fire every n-th row of a key, cumulative, evicting or resetting.

All three are defined on a key's row number in order.  Row numbers come from
the bucketed running count, and the per-firing reduction is then a plain
``groupBy`` on (key, firing), so no key is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.running import Measure, running_aggregate


def with_row_number(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                    name: str = "rn", dedupe_on: list[str] | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key."""
    return running_aggregate(df, keys, order, bucket, [Measure(name, "count", F.lit(1))], dedupe_on)


def count_batches(df: DataFrame, keys: list[str], order: str, bucket: Column, size: int,
                  aggs: list[Column], dedupe_on: list[str] | None = None) -> DataFrame:
    """Cut each key's rows into consecutive groups of ``size`` and reduce full groups.

    Returns one row per full group: the keys, ``batch_no`` (1, 2, ...),
    ``last_order`` (the order value of its last row) and ``aggs``.  A last
    group with fewer than ``size`` rows gives nothing, like a keyed counter
    that only emits when it reaches ``size`` and then resets.
    """
    numbered = with_row_number(df, keys, [order], bucket, dedupe_on=dedupe_on)
    grouped = (numbered.withColumn("batch_no", F.floor((F.col("rn") - 1) / size).cast("long") + 1)
               .groupBy(*keys, "batch_no")
               .agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias("last_order"), *aggs))
    return grouped.where(F.col("_n") == size).drop("_n")


def count_trigger_evict(df: DataFrame, keys: list[str], order: str, bucket: Column,
                        every: int, keep: int, aggs: list[Column],
                        dedupe_on: list[str] | None = None) -> DataFrame:
    """Every ``every``-th row of a key, reduce only the key's last ``keep`` rows.

    A row with position ``rn`` belongs to each firing position ``f`` (a
    multiple of ``every``) with ``f - keep < rn <= f``.  Rows are expanded to
    their firings and reduced with ``groupBy``; a firing exists only when its
    own row does.  Returns keys, ``fire_no``, ``fire_order`` and ``aggs``.
    """
    if every < 1 or keep < 1:
        raise ValueError("every and keep must be positive")
    numbered = with_row_number(df, keys, [order], bucket, dedupe_on=dedupe_on)
    first_fire = F.ceil(F.col("rn") / every).cast("long") * every
    span = (keep - 1) // every + 1
    fires = F.filter(F.transform(F.sequence(F.lit(0), F.lit(span - 1)),
                                 lambda j: first_fire + j * every),
                     lambda f: (f - F.col("rn")) < keep)
    expanded = numbered.withColumn("_fire", F.explode(fires))
    grouped = (expanded.groupBy(*keys, "_fire")
               .agg(F.max(F.struct("rn", order)).alias("_last"), *aggs))
    return (grouped.where(F.col("_last.rn") == F.col("_fire"))
            .withColumn("fire_no", (F.col("_fire") / every).cast("long"))
            .withColumn("fire_order", F.col(f"_last.{order}"))
            .drop("_fire", "_last"))
