"""Single-key equi-joins with an explicit strategy request, and plan checks.

The strategy names follow the classic batch join hints: let the planner
choose, replicate (broadcast) one side, repartition both and hash one side,
or repartition, sort and merge.  A request that cannot keep the join's
semantics, such as replicating the side whose unmatched rows an outer join
must keep, raises ``JoinStrategyError`` instead of running another way.

A side that is to be replicated is measured first; one of more than
``max_replicated_bytes`` raises ``ReplicationError``.

Outer joins mark which side each row has with boolean columns, so a missing
side is never confused with a real null payload.
"""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.lookup import MAX_REPLICATED_BYTES, replicated

STRATEGIES = ("auto", "broadcast_left", "broadcast_right", "shuffle_hash_left", "shuffle_hash_right",
              "sort_merge")

# Join types for which each side can be the replicated (build) side.
_CAN_REPLICATE_LEFT = {"inner", "right"}
_CAN_REPLICATE_RIGHT = {"inner", "left"}


class JoinStrategyError(ValueError):
    """The requested strategy cannot compute the requested join."""


def keyed_join(left: DataFrame, right: DataFrame, key: str, how: str, strategy: str = "auto",
               max_replicated_bytes: int = MAX_REPLICATED_BYTES) -> DataFrame:
    """Join on ``left[key] == right[key]`` (null keys never match).

    Output: ``key`` (from the left for inner and left joins, the right for
    right joins, whichever exists for full joins), the other columns of both
    sides, and ``_has_left`` / ``_has_right`` markers.  A request to replicate a
    side of more than ``max_replicated_bytes`` is an error.
    """
    if strategy not in STRATEGIES:
        raise JoinStrategyError(f"unknown join strategy {strategy!r}")
    if how not in ("inner", "left", "right", "full"):
        raise JoinStrategyError(f"unknown join type {how!r}")
    if strategy == "broadcast_left" and how not in _CAN_REPLICATE_LEFT:
        raise JoinStrategyError(f"cannot replicate the left side of a {how} outer join")
    if strategy == "broadcast_right" and how not in _CAN_REPLICATE_RIGHT:
        raise JoinStrategyError(f"cannot replicate the right side of a {how} outer join")

    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns], F.lit(True).alias("_has_left"))
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns], F.lit(True).alias("_has_right"))
    on = F.col(f"l_{key}") == F.col(f"r_{key}")
    if how != "inner" and not strategy.startswith("broadcast"):
        # rows without a key match nothing but are kept: dealt out by their content, they don't meet in one task
        l = l.withColumn("l__deal", _deal(f"l_{key}", l.columns))
        r = r.withColumn("r__deal", _deal(f"r_{key}", r.columns))
        on = on & (F.col("l__deal") == F.col("r__deal"))
    if strategy == "broadcast_left":
        l = replicated(l, max_replicated_bytes)
    elif strategy == "broadcast_right":
        r = replicated(r, max_replicated_bytes)
    elif strategy == "shuffle_hash_left":
        l = l.hint("shuffle_hash")
    elif strategy == "shuffle_hash_right":
        r = r.hint("shuffle_hash")
    elif strategy == "sort_merge":
        l = l.hint("merge")
    joined = l.join(r, on, {"full": "full_outer"}.get(how, how))
    if how in ("inner", "left"):
        key_col = F.col(f"l_{key}")
    elif how == "right":
        key_col = F.col(f"r_{key}")
    else:
        key_col = F.coalesce(F.col(f"l_{key}"), F.col(f"r_{key}"))
    others = [F.col(f"l_{c}").alias(c) for c in left.columns if c != key] + \
             [F.col(f"r_{c}").alias(c) for c in right.columns if c != key]
    return joined.select(key_col.alias(key), *others,
                         F.coalesce("_has_left", F.lit(False)).alias("_has_left"),
                         F.coalesce("_has_right", F.lit(False)).alias("_has_right"))


def _deal(key: str, columns: list[str]) -> Column:
    return F.when(F.col(key).isNull(), F.xxhash64(*columns)).otherwise(F.lit(0))


def plan_text(df: DataFrame) -> str:
    """The physical plan as printed by ``explain()`` (final once the frame has run)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def join_operators(df: DataFrame) -> list[tuple[str, str | None]]:
    """(join operator, build side) for each join in the plan.

    The build side is ``left`` / ``right`` for hash joins and ``None`` for
    sort-merge joins.
    """
    out = []
    for line in plan_text(df).splitlines():
        m = re.search(r"(BroadcastHashJoin|ShuffledHashJoin|SortMergeJoin|BroadcastNestedLoopJoin)\b", line)
        if not m:
            continue
        side = None
        if "BuildLeft" in line:
            side = "left"
        elif "BuildRight" in line:
            side = "right"
        out.append((m.group(1), side))
    return out


def assert_join_strategy(df: DataFrame, operator: str, build_side: str | None = None) -> None:
    """Raise unless the plan joins with ``operator`` (and ``build_side``)."""
    found = join_operators(df)
    if not any(op == operator and (build_side is None or side == build_side) for op, side in found):
        raise AssertionError(f"expected {operator} building {build_side}, plan has {found}")
