"""Sales-feed jobs: per-record running aggregates, count windows, arrival-time
windows and totals over ``profit_feed``.

The feed is keyed by its ``month`` text exactly as given (not by the sale
date, whose year is sometimes mistyped) or by ``category``, and ordered by
``seq``, the arrival order.  Each ``seq`` is used once: redelivered copies
are equal in every column, so each job drops them inside its own first
shuffle instead of shuffling the whole feed by ``seq`` up front.  Nulls follow SQL: a null profit adds nothing but
still gives its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.counts import count_trigger_evict, with_row_number
from brook.operators.running import Measure, running_aggregate, seq_bucket
from brook.operators.sessions import session_reduce
from brook.tables import read_table

ROWS_PER_BUCKET = 1 << 20


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales feed as delivered (copies included)."""
    return read_table(spark, tables_dir, "profit_feed")


ONCE = ["seq"]


def _bucket(rows_per_bucket: int) -> Column:
    return seq_bucket("seq", rows_per_bucket)


def first_row() -> Measure:
    return Measure("_first", "min", F.struct("seq", "category", "product"))


def profit_sum() -> Measure:
    return Measure("profit_sum", "sum", F.col("profit").cast("long"))


def profit_count() -> Measure:
    return Measure("profit_count", "count", F.col("profit"))


# ---------------------------------------------------------------- totals

def group_sum(feed: DataFrame, key: str = "month") -> DataFrame:
    """Total non-null profit per key (null when all are null)."""
    return feed.dropDuplicates(ONCE).groupBy(key).agg(F.sum(F.col("profit").cast("long")).alias("profit_sum"))


GROUP_SUM_SQL = """
SELECT month, CAST(SUM(profit) AS BIGINT) AS profit_sum
FROM (SELECT DISTINCT * FROM profit_feed) GROUP BY month
"""


def month_category_totals(feed: DataFrame) -> DataFrame:
    """Profit total and row count per (month, category)."""
    return feed.dropDuplicates(ONCE).groupBy("month", "category").agg(
        F.sum(F.col("profit").cast("long")).alias("profit_sum"),
        F.count(F.lit(1)).alias("row_count"))


MONTH_CATEGORY_TOTALS_SQL = """
SELECT month, category, CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS row_count
FROM (SELECT DISTINCT * FROM profit_feed) GROUP BY month, category
"""

# ---------------------------------------------------------------- running

def running_sum(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running profit total per month, carrying the month's first category and product."""
    out = running_aggregate(feed, ["month"], ["seq"], _bucket(rows_per_bucket),
                            [first_row(), Measure("running_sum", "sum", F.col("profit").cast("long"))], ONCE)
    return out.select("seq", "month", F.col("_first.category").alias("category"),
                      F.col("_first.product").alias("product"), "running_sum")


def running_count(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running row count per month: 1, 2, 3, ..."""
    out = with_row_number(feed, ["month"], ["seq"], _bucket(rows_per_bucket), "running_count", ONCE)
    return out.select("seq", "month", "running_count")


def _running_extreme(feed: DataFrame, kind: str, rows_per_bucket: int) -> DataFrame:
    name = f"running_{kind}"
    out = running_aggregate(feed, ["month"], ["seq"], _bucket(rows_per_bucket),
                            [first_row(), Measure(name, kind, F.col("profit"))], ONCE)
    return out.select("seq", "month", F.col("_first.category").alias("category"),
                      F.col("_first.product").alias("product"), name)


def running_min(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Least profit so far per month, with the month's first row's other fields."""
    return _running_extreme(feed, "min", rows_per_bucket)


def running_max(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Greatest profit so far per month, with the month's first row's other fields."""
    return _running_extreme(feed, "max", rows_per_bucket)


def _running_best(feed: DataFrame, lowest: bool, rows_per_bucket: int) -> DataFrame:
    has = F.col("profit").isNotNull()
    if lowest:
        best = Measure("_best", "min", F.when(has, F.struct("profit", "seq", "category", "product")))
    else:
        best = Measure("_best", "max", F.when(has, F.struct(
            "profit", (-F.col("seq")).alias("neg_seq"), "seq", "category", "product")))
    out = running_aggregate(feed, ["month"], ["seq"], _bucket(rows_per_bucket), [best], ONCE)
    return out.select("seq", "month", F.col("_best.seq").alias("best_seq"),
                      F.col("_best.category").alias("category"),
                      F.col("_best.product").alias("product"), F.col("_best.profit").alias("profit"))


def running_min_by(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The whole row with the lowest profit so far per month; the earliest wins ties."""
    return _running_best(feed, True, rows_per_bucket)


def running_max_by(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The whole row with the highest profit so far per month; the earliest wins ties."""
    return _running_best(feed, False, rows_per_bucket)


def running_reduce(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running profit total and count per month, carrying the first row's fields."""
    out = running_aggregate(feed, ["month"], ["seq"], _bucket(rows_per_bucket),
                            [first_row(), profit_sum(), profit_count()], ONCE)
    return out.select("seq", "month", F.col("_first.category").alias("category"),
                      F.col("_first.product").alias("product"), "profit_sum", "profit_count")


def running_fold(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Seeded running total and count per category, carrying the latest row's month
    and product.  The seed is an empty month and product, sum 0 and count 0."""
    out = running_aggregate(feed, ["category"], ["seq"], _bucket(rows_per_bucket),
                            [profit_sum(), profit_count()], ONCE)
    return out.select("seq", "category", "month", "product",
                      (F.lit(0).cast("long") + F.coalesce("profit_sum", F.lit(0).cast("long")))
                      .alias("profit_sum"), "profit_count")


def running_avg(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running average of non-null profit per month (null while there is none)."""
    out = running_aggregate(feed, ["month"], ["seq"], _bucket(rows_per_bucket),
                            [profit_sum(), profit_count()], ONCE)
    return out.select("seq", "month", F.when(
        F.col("profit_count") > 0,
        F.col("profit_sum").cast("double") / F.col("profit_count").cast("double")).alias("avg_profit"))


RUNNING_AVG_SQL = """
SELECT seq, month,
       CAST(SUM(profit) OVER w AS DOUBLE) / NULLIF(COUNT(profit) OVER w, 0) AS avg_profit
FROM (SELECT DISTINCT * FROM profit_feed)
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_inverse_ratio(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``(profit_count * 0.1) / profit_sum`` per record and month, in doubles.

    Not an average: it is the ratio the classic "average profit" example
    actually computes.  Null when the sum is null or zero.
    """
    red = running_reduce(feed, rows_per_bucket)
    ratio = F.when(F.col("profit_sum").isNotNull() & (F.col("profit_sum") != 0),
                   (F.col("profit_count").cast("double") * F.lit(0.1)) / F.col("profit_sum").cast("double"))
    return red.select("seq", "month", ratio.alias("ratio"))


def running_scaled_avg(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """A tenth of the running category average, labelled with the latest row's month."""
    fold = running_fold(feed, rows_per_bucket)
    scaled = F.when(F.col("profit_count") > 0,
                    (F.col("profit_sum").cast("double") * F.lit(0.1)) / F.col("profit_count").cast("double"))
    return fold.select("seq", "category", "month", scaled.alias("scaled_avg"))


RUNNING_SUM_SQL = """
SELECT seq, month,
       FIRST(category ORDER BY seq) OVER w AS category, FIRST(product ORDER BY seq) OVER w AS product,
       CAST(SUM(profit) OVER w AS BIGINT) AS running_sum
FROM (SELECT DISTINCT * FROM profit_feed)
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_COUNT_SQL = """
SELECT seq, month, CAST(COUNT(*) OVER (PARTITION BY month ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_count
FROM (SELECT DISTINCT * FROM profit_feed)
"""

RUNNING_MIN_SQL = """
SELECT seq, month, FIRST_VALUE(category) OVER w AS category, FIRST_VALUE(product) OVER w AS product,
       MIN(profit) OVER w AS running_min
FROM (SELECT DISTINCT * FROM profit_feed)
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_SQL = RUNNING_MIN_SQL.replace("MIN(profit)", "MAX(profit)").replace("running_min", "running_max")

RUNNING_REDUCE_SQL = """
SELECT seq, month, FIRST_VALUE(category) OVER w AS category, FIRST_VALUE(product) OVER w AS product,
       CAST(SUM(profit) OVER w AS BIGINT) AS profit_sum, COUNT(profit) OVER w AS profit_count
FROM (SELECT DISTINCT * FROM profit_feed)
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_FOLD_SQL = """
SELECT seq, category, month, product,
       CAST(COALESCE(SUM(profit) OVER w, 0) AS BIGINT) AS profit_sum, COUNT(profit) OVER w AS profit_count
FROM (SELECT DISTINCT * FROM profit_feed)
WINDOW w AS (PARTITION BY category ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_INVERSE_RATIO_SQL = """
SELECT seq, month,
       CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE (CAST(c AS DOUBLE) * 0.1::DOUBLE) / CAST(s AS DOUBLE) END AS ratio
FROM (SELECT seq, month, SUM(profit) OVER w AS s, COUNT(profit) OVER w AS c
      FROM (SELECT DISTINCT * FROM profit_feed)
      WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

RUNNING_SCALED_AVG_SQL = """
SELECT seq, category, month,
       CASE WHEN c = 0 THEN NULL ELSE (CAST(COALESCE(s, 0) AS DOUBLE) * 0.1::DOUBLE) / CAST(c AS DOUBLE) END AS scaled_avg
FROM (SELECT seq, category, month, SUM(profit) OVER w AS s, COUNT(profit) OVER w AS c
      FROM (SELECT DISTINCT * FROM profit_feed)
      WINDOW w AS (PARTITION BY category ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

RUNNING_MIN_BY_SQL = """
WITH p AS (SELECT DISTINCT * FROM profit_feed),
b AS (SELECT a.seq, a.month, ARG_MIN(struct_pack(seq := x.seq, category := x.category, product := x.product,
             profit := x.profit), (x.profit, x.seq)) AS best
      FROM p a JOIN p x ON a.month = x.month AND x.seq <= a.seq AND x.profit IS NOT NULL
      GROUP BY a.seq, a.month)
SELECT p.seq, p.month, b.best.seq AS best_seq, b.best.category AS category, b.best.product AS product,
       b.best.profit AS profit
FROM p LEFT JOIN b ON p.seq = b.seq
"""

RUNNING_MAX_BY_SQL = RUNNING_MIN_BY_SQL.replace("ARG_MIN", "ARG_MAX").replace("(x.profit, x.seq)", "(x.profit, -x.seq)")

# ---------------------------------------------------------------- count windows

def count_trigger_cumulative(feed: DataFrame, every: int = 5,
                             rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """At each key's ``every``-th, 2x``every``-th ... row, the cumulative total so far.

    A count trigger that never purges: counts are 5, 10, 15, ...  A last
    group of fewer than ``every`` rows emits nothing.
    """
    out = running_aggregate(feed, ["month"], ["seq"], _bucket(rows_per_bucket),
                            [first_row(), profit_sum(), Measure("row_count", "count", F.lit(1))], ONCE)
    fired = out.where(F.col("row_count") % every == 0)
    return fired.select("month", (F.col("row_count") / every).cast("long").alias("fire_no"),
                        F.col("seq").alias("fire_seq"), F.col("_first.category").alias("category"),
                        F.col("_first.product").alias("product"), "profit_sum", "row_count")


COUNT_TRIGGER_CUMULATIVE_SQL = """
SELECT month, CAST(rn / 5 AS BIGINT) AS fire_no, seq AS fire_seq, category, product, profit_sum,
       rn AS row_count
FROM (SELECT seq, month, FIRST_VALUE(category) OVER w AS category, FIRST_VALUE(product) OVER w AS product,
             CAST(SUM(profit) OVER w AS BIGINT) AS profit_sum, COUNT(*) OVER w AS rn
      FROM (SELECT DISTINCT * FROM profit_feed)
      WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn % 5 = 0
"""


def count_trigger_evict_job(feed: DataFrame, every: int = 5, keep: int = 2,
                            rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """At each key's ``every``-th row, reduce only its last ``keep`` rows.

    Category and product come from the oldest kept row.
    """
    out = count_trigger_evict(
        feed, ["month"], "seq", _bucket(rows_per_bucket), every, keep,
        [F.min(F.struct("seq", "category", "product")).alias("_oldest"),
         F.sum(F.col("profit").cast("long")).alias("profit_sum"),
         F.count(F.lit(1)).alias("row_count")], ONCE)
    return out.select("month", "fire_no", F.col("fire_order").alias("fire_seq"),
                      F.col("_oldest.category").alias("category"),
                      F.col("_oldest.product").alias("product"), "profit_sum", "row_count")


COUNT_TRIGGER_EVICT_SQL = """
WITH n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY seq) AS rn
           FROM (SELECT DISTINCT * FROM profit_feed)),
f AS (SELECT * FROM n WHERE rn % 5 = 0)
SELECT f.month, CAST(f.rn / 5 AS BIGINT) AS fire_no, f.seq AS fire_seq,
       ARG_MIN(x.category, x.seq) AS category, ARG_MIN(x.product, x.seq) AS product,
       CAST(SUM(x.profit) AS BIGINT) AS profit_sum, COUNT(*) AS row_count
FROM f JOIN n x ON x.month = f.month AND x.rn > f.rn - 2 AND x.rn <= f.rn
GROUP BY f.month, f.rn, f.seq
"""

# ---------------------------------------------------------------- arrival windows

def _window_reduce(feed: DataFrame, window: Column) -> DataFrame:
    out = (feed.dropDuplicates(ONCE).groupBy("month", window.alias("w"))
           .agg(F.min(F.struct("seq", "category", "product")).alias("_first"),
                F.sum(F.col("profit").cast("long")).alias("profit_sum"),
                F.count(F.lit(1)).alias("row_count")))
    return out.select("month", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("_first.category").alias("category"), F.col("_first.product").alias("product"),
                      "profit_sum", "row_count")


def window_tumbling_keyed(feed: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per month and tumbling arrival window: first row's category and product, total, count."""
    return _window_reduce(feed, F.window("arrival_ts", size))


def window_sliding_keyed(feed: DataFrame, size: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """Per month and sliding arrival window: first row's category and product, total, count."""
    return _window_reduce(feed, F.window("arrival_ts", size, slide))


WINDOW_TUMBLING_KEYED_SQL = """
SELECT month, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       ARG_MIN(category, seq) AS category, ARG_MIN(product, seq) AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS row_count
FROM (SELECT *, epoch_us(arrival_ts) // 5000000 AS w FROM (SELECT DISTINCT * FROM profit_feed))
GROUP BY month, w
"""


WINDOW_SLIDING_KEYED_SQL = """
SELECT month, make_timestamp((s - k) * 1000000) AS window_start, make_timestamp((s - k + 2) * 1000000) AS window_end,
       ARG_MIN(category, seq) AS category, ARG_MIN(product, seq) AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS row_count
FROM (SELECT *, epoch_us(arrival_ts) // 1000000 AS s FROM (SELECT DISTINCT * FROM profit_feed)), range(0, 2) r(k)
GROUP BY month, s - k
"""


def window_session_keyed(feed: DataFrame, gap_us: int = 1_000_000) -> DataFrame:
    """Per month, arrival sessions split by more than ``gap``, each reduced."""
    out = session_reduce(feed, ["month"], "arrival_ts", "seq", gap_us,
                         [F.min(F.struct("seq", "category", "product")).alias("_first"),
                          F.sum(F.col("profit").cast("long")).alias("profit_sum"),
                          F.count(F.lit(1)).alias("row_count")], dedupe_on=ONCE)
    return out.select("month", "session_start", "session_end",
                      F.col("_first.category").alias("category"), F.col("_first.product").alias("product"),
                      "profit_sum", "row_count")


WINDOW_SESSION_KEYED_SQL = """
WITH p AS (SELECT DISTINCT * FROM profit_feed),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(arrival_ts) - epoch_us(prev) > 1000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY month ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, LAG(arrival_ts) OVER (PARTITION BY month ORDER BY arrival_ts, seq) AS prev FROM p))
SELECT month, MIN(arrival_ts) AS session_start, MAX(arrival_ts) + INTERVAL 1 SECOND AS session_end,
       ARG_MIN(category, seq) AS category, ARG_MIN(product, seq) AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS row_count
FROM s GROUP BY month, sid
"""

SALES_WINDOWS_SQL = f"""
SELECT 'tumbling' AS kind, * FROM ({WINDOW_TUMBLING_KEYED_SQL}) UNION ALL SELECT 'sliding', * FROM ({WINDOW_SLIDING_KEYED_SQL})
UNION ALL SELECT 'session', * FROM ({WINDOW_SESSION_KEYED_SQL})
"""

SALES_COUNT_TRIGGERS_SQL = f"""
SELECT c.month, c.fire_no, c.fire_seq, c.category, c.product, c.profit_sum, c.row_count, e.profit_sum AS last_two_sum
FROM ({COUNT_TRIGGER_CUMULATIVE_SQL}) c JOIN ({COUNT_TRIGGER_EVICT_SQL}) e ON c.month = e.month AND c.fire_no = e.fire_no
"""

SALES_RUNNING_SQL = f"""
SELECT p.seq, p.month, p.category, r.category AS first_category, r.product AS first_product, r.profit_sum AS running_sum,
       r.profit_count, lo.running_min, hi.running_max, least.best_seq AS min_seq, most.best_seq AS max_seq,
       f.profit_sum AS category_sum, f.profit_count AS category_count
FROM (SELECT DISTINCT * FROM profit_feed) p JOIN ({RUNNING_REDUCE_SQL}) r ON p.seq = r.seq
JOIN ({RUNNING_MIN_SQL}) lo ON p.seq = lo.seq JOIN ({RUNNING_MAX_SQL}) hi ON p.seq = hi.seq
JOIN ({RUNNING_MIN_BY_SQL}) least ON p.seq = least.seq JOIN ({RUNNING_MAX_BY_SQL}) most ON p.seq = most.seq
JOIN ({RUNNING_FOLD_SQL}) f ON p.seq = f.seq
"""

# ---------------------------------------------------------------- entry points over stored tables

def group_sum_from_tables(spark, tables_dir):
    return group_sum(sales(spark, tables_dir))


def month_category_totals_from_tables(spark, tables_dir):
    return month_category_totals(sales(spark, tables_dir))


def running_sum_from_tables(spark, tables_dir):
    return running_sum(sales(spark, tables_dir))


def running_count_from_tables(spark, tables_dir):
    return running_count(sales(spark, tables_dir))


def running_min_from_tables(spark, tables_dir):
    return running_min(sales(spark, tables_dir))


def running_max_from_tables(spark, tables_dir):
    return running_max(sales(spark, tables_dir))


def running_min_by_from_tables(spark, tables_dir):
    return running_min_by(sales(spark, tables_dir))


def running_max_by_from_tables(spark, tables_dir):
    return running_max_by(sales(spark, tables_dir))


def running_reduce_from_tables(spark, tables_dir):
    return running_reduce(sales(spark, tables_dir))


def running_fold_from_tables(spark, tables_dir):
    return running_fold(sales(spark, tables_dir))


def running_avg_from_tables(spark, tables_dir):
    return running_avg(sales(spark, tables_dir))


def running_inverse_ratio_from_tables(spark, tables_dir):
    return running_inverse_ratio(sales(spark, tables_dir))


def running_scaled_avg_from_tables(spark, tables_dir):
    return running_scaled_avg(sales(spark, tables_dir))


def count_trigger_cumulative_from_tables(spark, tables_dir):
    return count_trigger_cumulative(sales(spark, tables_dir))


def count_trigger_evict_from_tables(spark, tables_dir):
    return count_trigger_evict_job(sales(spark, tables_dir))


def window_tumbling_keyed_from_tables(spark, tables_dir):
    return window_tumbling_keyed(sales(spark, tables_dir))


def window_sliding_keyed_from_tables(spark, tables_dir):
    return window_sliding_keyed(sales(spark, tables_dir))


def window_session_keyed_from_tables(spark, tables_dir):
    return window_session_keyed(sales(spark, tables_dir))
