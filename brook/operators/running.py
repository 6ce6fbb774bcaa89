"""Keyed running (per-record) aggregates that scale past hot keys.

A running aggregate emits one row per input row: the aggregate over the
key's rows up to this one in a given order.  The direct form,
``agg.over(Window.partitionBy(key).orderBy(order))``, sorts every key in a
single task, so a key holding a third of the rows (or a feed with only
twelve month keys) runs on one core.

Here the order is cut into *buckets* by a caller-given expression that never
decreases along the order (a ``seq`` range, or a slice of arrival time):

1. the rows are hash-partitioned once by (key, bucket); copies of a
   delivery are dropped inside that partitioning;
2. within each (key, bucket), a running window gives the in-bucket value;
3. one summary row per (key, bucket) holds the bucket's total;
4. a running window over the summaries gives each bucket the total of all
   earlier buckets of its key (the summaries are small: one row per bucket);
5. joining that offset back and combining it with the in-bucket value gives
   the exact running aggregate.

Steps 2 and 5 reuse the partitioning of step 1 (keys are replaced by
non-null stand-ins so the join needs no other distribution), so a hot key is
spread over as many tasks as it has buckets and the wide rows are shuffled
once.  Spark derives the summaries of step 3 from a second, narrow pass over
the input (only the key, order and measure columns); after that only the
small summaries move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Measure:
    """One running measure.

    ``kind`` is one of:

    * ``sum``   sum of non-null values so far (null while there are none)
    * ``count`` number of non-null values so far
    * ``min`` / ``max``  least / greatest non-null value so far; structs
      compare field by field, which gives min-by and max-by
    * ``prev``  the value on the previous row (null on the key's first row)

    ``inclusive=False`` leaves the current row out of the frame (not for
    ``prev``, which never includes it).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


_BUCKET = "_rb"
_GROUP = "_rg"


def _null_safe_parts(df: DataFrame, key: str) -> list[Column]:
    """Non-null stand-ins for a key: its value with nulls replaced, and a null flag.

    Grouping, partitioning and joining on these with plain equality gives
    the same groups as the (nullable) key, and lets every step share one
    hash partitioning.
    """
    dtype = df.schema[key].dataType
    if isinstance(dtype, T.StringType):
        default = F.lit("")
    elif isinstance(dtype, (T.IntegralType, T.FractionalType, T.DecimalType)):
        default = F.lit(0).cast(dtype)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        default = F.lit(0).cast("timestamp").cast(dtype)
    elif isinstance(dtype, T.BooleanType):
        default = F.lit(False)
    else:
        return [F.col(key)]
    return [F.coalesce(F.col(key), default), F.col(key).isNull()]


def prepare(df: DataFrame, keys: list[str], bucket: Column, dedupe_on: list[str] | None = None,
            order: list[str] | None = None) -> DataFrame:
    """Add the bucket and group columns and hash-partition the rows by them once.

    With ``dedupe_on``, rows equal in those columns (copies, which are equal
    in every column and so share key and bucket) are dropped inside that
    same partitioning.  When the copies' columns are part of ``order`` they
    sit next to each other in the sort the running windows need anyway, so
    a ``lag`` over that sort finds them without another sort or shuffle.
    """
    d = _with_groups(df.withColumn(_BUCKET, bucket), keys)
    groups = _groups(d)
    d = d.repartition(*groups, _BUCKET)
    if dedupe_on and order and set(dedupe_on) <= set(order):
        ordered = Window.partitionBy(*groups, _BUCKET).orderBy(*order)
        same = [F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in dedupe_on]
        copy = same[0]
        for c in same[1:]:
            copy = copy & c
        d = d.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    elif dedupe_on:
        d = d.dropDuplicates([*groups, _BUCKET, *dedupe_on])
    return d


def _with_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    parts = {f"{_GROUP}{i}_{j}": part for i, k in enumerate(keys) for j, part in enumerate(_null_safe_parts(df, k))}
    return df.withColumns(parts) if parts else df


def _groups(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(_GROUP)]


def _frame_agg(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "prev": F.max}[kind](col)


def _offset_agg(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max, "prev": F.max}[kind](col)


def _combine(kind: str, inner: Column, offset: Column) -> Column:
    if kind == "sum":
        return (F.when(inner.isNull(), offset).when(offset.isNull(), inner)
                .otherwise(inner + offset))
    if kind == "count":
        return inner + F.coalesce(offset, F.lit(0).cast("long"))
    if kind == "min":
        return F.least(inner, offset)
    if kind == "max":
        return F.greatest(inner, offset)
    if kind == "prev":
        return F.coalesce(inner, offset)
    raise ValueError(f"unknown running measure kind {kind!r}")


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                      measures: list[Measure], dedupe_on: list[str] | None = None) -> DataFrame:
    """Add one column per measure holding its running value.

    ``keys`` may be empty (one running aggregate over all rows); null keys
    form their own group.  ``order`` must be unique within a key, and
    ``bucket`` must never decrease along ``order``.  ``prev`` measures must
    be structs whose leading fields are the order columns, so that the
    greatest one of a bucket is its last row.  ``dedupe_on`` drops copies
    first (see ``prepare``).
    """
    d = prepare(df, keys, bucket, dedupe_on, order)
    groups = _groups(d)
    user_cols = [c for c in d.columns if c != _BUCKET and c not in groups]
    for m in measures:
        d = d.withColumn(f"_v_{m.name}", m.expr)
    part = [*groups, _BUCKET]
    ordered = Window.partitionBy(*part).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    inner = []
    for m in measures:
        v = F.col(f"_v_{m.name}")
        if m.kind == "prev":
            inner.append(F.lag(v).over(ordered).alias(f"_i_{m.name}"))
        else:
            inner.append(_frame_agg(m.kind, v).over(upto if m.inclusive else before)
                         .alias(f"_i_{m.name}"))
    d = d.select("*", *inner)

    summary = d.groupBy(*part).agg(*[_frame_agg(m.kind, F.col(f"_v_{m.name}")).alias(f"_s_{m.name}")
                                     for m in measures])
    earlier = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))) \
        .orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *part, *[_offset_agg(m.kind, F.col(f"_s_{m.name}")).over(earlier).alias(f"_o_{m.name}")
                 for m in measures])

    joined = d.join(offsets, part, "inner")
    return joined.select(
        *[F.col(c) for c in user_cols],
        *[_combine(m.kind, F.col(f"_i_{m.name}"), F.col(f"_o_{m.name}")).alias(m.name)
          for m in measures])


def range_totals(rows: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Each measure's total per key and ``range``, as ``running_from_totals`` needs them."""
    return rows.groupBy("range", *keys).agg(*[_frame_agg(m.kind, m.expr).alias(m.name) for m in measures])


def running_from_totals(rows: DataFrame, totals: DataFrame, keys: list[str], order: list[str],
                        measures: list[Measure]) -> DataFrame:
    """Running measures of ``rows``, which have a column ``range``, continuing from all earlier ranges.

    ``totals`` holds the ``range_totals`` of every range up to the last one of
    ``rows``.  Earlier ranges are known by them alone, so none of their rows
    is read.  One task sorts a key's rows of one range at most.
    """
    d, known = _with_groups(rows, keys), _with_groups(totals, keys)
    groups = _groups(d)
    part = [*groups, "range"]
    ordered = Window.partitionBy(*part).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select("*", *[(F.lag(m.expr).over(ordered) if m.kind == "prev" else _frame_agg(m.kind, m.expr).over(upto))
                        .alias(f"_i_{m.name}") for m in measures])
    earlier = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = known.select(*part, *[_offset_agg(m.kind, F.col(m.name)).over(earlier).alias(f"_o_{m.name}") for m in measures])
    return d.join(offsets, part).select(
        *rows.columns, *[_combine(m.kind, F.col(f"_i_{m.name}"), F.col(f"_o_{m.name}")).alias(m.name) for m in measures])


def running_transitions(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: Column,
                        is_transition, name: str, dedupe_on: list[str] | None = None) -> DataFrame:
    """Count, row by row in order, the rows whose step from the previous row's
    value is a *transition*; ``is_transition(prev, cur)`` decides, with
    ``prev`` null on a key's first row.

    The count depends on the previous row, which for the first row of a
    bucket lies in an earlier bucket.  One pass handles it: per bucket the
    summary keeps its first and last value and its inner transitions; a
    window over the small summaries finds each bucket's previous value (the
    last value of the bucket before), decides the boundary transition and
    sums the earlier buckets' totals; one join brings that back.  Adds
    ``name`` (the running count) and ``prev_<name>``.
    """
    d = prepare(df, keys, bucket, dedupe_on, order)
    groups = _groups(d)
    user_cols = [c for c in d.columns if c != _BUCKET and c not in groups]
    part = [*groups, _BUCKET]
    d = d.withColumn("_tv", value)
    ordered = Window.partitionBy(*part).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (d.withColumn("_tprev", F.lag("_tv").over(ordered))
         .withColumn("_tfirst", F.row_number().over(ordered) == 1)
         .withColumn("_tflag", F.when(~F.col("_tfirst") & is_transition(F.col("_tprev"), F.col("_tv")), 1)
                     .otherwise(0))
         .withColumn("_trun", F.sum("_tflag").over(upto)))
    order_struct = F.struct(*[F.col(c) for c in order], F.col("_tv").alias("v"))
    summary = d.groupBy(*part).agg(F.min(order_struct).alias("_sfirst"), F.max(order_struct).alias("_slast"),
                                   F.sum("_tflag").alias("_sinner"))
    by_bucket = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    by_bucket = by_bucket.orderBy(_BUCKET)
    with_prev = summary.withColumn("_bprev", F.lag("_slast.v").over(by_bucket))
    with_edge = with_prev.withColumn(
        "_bedge", F.when(is_transition(F.col("_bprev"), F.col("_sfirst.v")), 1).otherwise(0))
    offsets = with_edge.withColumn(
        "_boff", F.coalesce(F.sum(F.col("_sinner") + F.col("_bedge"))
                            .over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = d.join(offsets.select(*part, "_bprev", "_bedge", "_boff"), part, "inner")
    return joined.select(
        *[F.col(c) for c in user_cols],
        (F.col("_boff") + F.col("_bedge") + F.col("_trun")).cast("long").alias(name),
        F.when(F.col("_tfirst"), F.col("_bprev")).otherwise(F.col("_tprev")).alias(f"prev_{name}"))


def seq_bucket(seq: str = "seq", rows_per_bucket: int = 1 << 20) -> Column:
    """Bucket a ``seq`` order into ranges of ``rows_per_bucket`` sequence numbers."""
    return F.floor(F.col(seq) / F.lit(rows_per_bucket)).cast("long")


def time_bucket(ts: str, micros_per_bucket: int) -> Column:
    """Bucket a time order into epoch-aligned slices of ``micros_per_bucket``."""
    us = F.unix_micros(F.col(ts))
    return ((us - F.pmod(us, F.lit(micros_per_bucket).cast("long")))
            / F.lit(micros_per_bucket)).cast("long")
