"""Watch-list lookups: semi joins and as-of joins against a list.

How a list reaches the rows is the planner's choice, so one that outgrows memory
is shuffled instead.  A caller who asks for replication gets it, or an error that
names the list's measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_REPLICATED_BYTES = 512 << 20


class ReplicationError(ValueError):
    """A side is too large to be copied to every task."""


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df``: text and binary by length, others as eight."""
    sizes = [F.octet_length(c) if kind in ("string", "binary") else F.lit(8) for c, kind in df.dtypes]
    row = sum((F.coalesce(size, F.lit(0)) for size in sizes), F.lit(8).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def replicated(df: DataFrame, max_bytes: int = MAX_REPLICATED_BYTES) -> DataFrame:
    """``df`` marked to be copied whole to every task; an error if it is too large."""
    size = measured_bytes(df)
    if size > max_bytes:
        raise ReplicationError(f"cannot replicate a side of {size} bytes; the limit is {max_bytes}")
    return F.broadcast(df)


def semi_lookup(probe: DataFrame, listing: DataFrame, probe_key: str, list_key: str,
                replicate: bool = False) -> DataFrame:
    """Rows of ``probe`` whose key equals (exactly) some key of ``listing``.

    Each probe row appears at most once however often its key is listed;
    null keys never match.  ``replicate`` asks for the list in every task.
    """
    keys = listing.where(F.col(list_key).isNotNull()).select(F.col(list_key).alias("_lk")).distinct()
    if replicate:
        keys = replicated(keys)
    return probe.join(keys, probe[probe_key] == keys["_lk"], "left_semi")


def earliest_listing(listing: DataFrame, key: str, at: str) -> DataFrame:
    """Per key, the earliest ``at`` with null meaning "before the feed began".

    Returns ``key``, ``at`` (null when any listing is null) and ``_listed``.
    """
    return (listing.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(F.col(at).isNull()).alias("_any_null"), F.min(at).alias("_min"))
            .select(key, F.when(F.col("_any_null"), F.lit(None)).otherwise(F.col("_min"))
                    .cast("timestamp").alias(at), F.lit(True).alias("_listed")))


def as_of_lookup(probe: DataFrame, listing: DataFrame, key: str, at: str, probe_time: str) -> DataFrame:
    """Probe rows whose key was listed at or before the row's ``probe_time``.

    A list that only grows (last write wins, nothing deleted) is listed from
    its earliest entry on, so later re-listings never remove a listing.  The
    matched listing time is added as column ``at``.
    """
    first = earliest_listing(listing, key, at).drop("_listed")
    joined = probe.join(first.withColumnRenamed(key, "_lk"), probe[key] == F.col("_lk"), "inner")
    cond: Column = F.col(at).isNull() | (F.col(at) <= F.col(probe_time))
    return joined.where(cond).drop("_lk")
