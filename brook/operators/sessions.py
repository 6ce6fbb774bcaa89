"""Gap-based sessions without sorting a whole key in one task.

A row starts a new session when it is the key's first row or comes more than
``gap`` after the previous row.  Session numbers are a running count of those
starts, computed in one bucketed pass (``running_transitions``), so a hot key
is spread over time buckets; each session is then reduced with ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.running import running_transitions, time_bucket


def sessionize(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_us: int,
               bucket_us: int = 3_600_000_000, dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``session_no``: sessions of a key numbered 1, 2, ... in time order.

    A session starts on a key's first row and on every row more than ``gap``
    after the previous one, so the number is a running count of those
    transitions.  Rows exactly ``gap`` apart share a session.  ``tiebreak``
    makes the order unique within a key.
    """
    def starts(prev: Column, cur: Column) -> Column:
        return prev.isNull() | ((F.unix_micros(cur) - F.unix_micros(prev)) > gap_us)

    out = running_transitions(df, keys, [ts, tiebreak], time_bucket(ts, bucket_us), F.col(ts), starts,
                              "session_no", dedupe_on)
    return out.drop("prev_session_no")


def session_reduce(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_us: int,
                   aggs: list[Column], bucket_us: int = 3_600_000_000,
                   dedupe_on: list[str] | None = None) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` (last + gap) and ``aggs``."""
    sessions = sessionize(df, keys, ts, tiebreak, gap_us, bucket_us, dedupe_on)
    return (sessions.groupBy(*keys, "session_no")
            .agg(F.min(ts).alias("session_start"),
                 F.timestamp_micros(F.unix_micros(F.max(ts)) + F.lit(gap_us)).alias("session_end"),
                 *aggs)
            .drop("session_no"))
