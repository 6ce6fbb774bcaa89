"""Keyed counter jobs over ``counter_feed``: routing by label, threshold
splits, keyed batches of ten, and bounded iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.counts import count_batches
from brook.operators.iterate import iterate_until
from brook.operators.routing import even_odd_rules, select_route, split_labels
from brook.operators.running import seq_bucket
from brook.tables import once_per_delivery, read_table

THRESHOLD = 10
BATCH_SIZE = 10
TARGET = 10


def counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter values, each ``seq`` once."""
    return once_per_delivery(read_table(spark, tables_dir, "counter_feed"), "counter_feed")


def split_even_odd(values: DataFrame) -> DataFrame:
    return split_labels(values, even_odd_rules("value")).select("seq", "value", "labels")


def route_even_odd(values: DataFrame) -> DataFrame:
    return select_route(split_even_odd(values)).select("route", "seq", "value")


def filter_compare(values: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Each value with ``is_equal`` (== threshold) and ``is_above`` (> threshold)."""
    return values.select("seq", "value", (F.col("value") == threshold).alias("is_equal"),
                         (F.col("value") > threshold).alias("is_above"))


def count_batch_sum(values: DataFrame, size: int = BATCH_SIZE, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Per key, the sum of every ``size`` values in ``seq`` order; partial groups emit nothing.

    Copies of a ``seq`` may be present; they are dropped inside the row
    numbering's partitioning.
    """
    out = count_batches(values, ["counter_key"], "seq", seq_bucket("seq", rows_per_bucket), size,
                        [F.sum("value").alias("value_sum")], dedupe_on=["seq"])
    return out.select("counter_key", "batch_no", F.col("last_order").alias("last_seq"), "value_sum")


def steps_to_target(starts: DataFrame, target: int = TARGET, max_rounds: int = 1000) -> DataFrame:
    """Add one to each ``start`` until it reaches ``target``, counting the steps.

    A start above the target never finishes, so the job stops with an error
    at the round limit instead of returning rows.
    """
    out = iterate_until(starts, "start", lambda v: v + 1, lambda v: v == target, max_rounds)
    return out.select("seq", "start", "final_value", "steps")


SPLIT_LABELS_SQL = """
SELECT seq, value, CASE WHEN value % 2 = 0 THEN ['even'] ELSE ['odd'] END AS labels
FROM (SELECT DISTINCT * FROM counter_feed)
"""

SELECT_ROUTE_SQL = """
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS route, seq, value
FROM (SELECT DISTINCT * FROM counter_feed)
"""

FILTER_COMPARE_SQL = """
SELECT seq, value, value = 10 AS is_equal, value > 10 AS is_above FROM (SELECT DISTINCT * FROM counter_feed)
"""

COUNT_BATCH_SUM_SQL = """
SELECT counter_key, CAST(b + 1 AS BIGINT) AS batch_no, MAX(seq) AS last_seq, CAST(SUM(value) AS BIGINT) AS value_sum
FROM (SELECT *, (ROW_NUMBER() OVER (PARTITION BY counter_key ORDER BY seq) - 1) // 10 AS b
      FROM (SELECT DISTINCT * FROM counter_feed))
GROUP BY counter_key, b HAVING COUNT(*) = 10
"""


def split_labels_from_tables(spark, tables_dir):
    return split_even_odd(counters(spark, tables_dir))


def select_route_from_tables(spark, tables_dir):
    return route_even_odd(counters(spark, tables_dir))


def filter_compare_from_tables(spark, tables_dir):
    return filter_compare(counters(spark, tables_dir))


def count_batch_sum_from_tables(spark, tables_dir):
    return count_batch_sum(read_table(spark, tables_dir, "counter_feed"))
