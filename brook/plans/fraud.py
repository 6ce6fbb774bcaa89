"""Card-fraud detection over the transaction feed and two watch lists.

Four rules, each a Spark job over the used lines of ``txn_lines`` (exactly
seven fields, each ``seq`` once, re-sent lines counted again):

* ``alarmed_customer``: the customer is on the alarm list (any listing);
* ``lost_card``: the card is on the lost-card list (exact text);
* ``velocity``: more than ``limit`` transactions by one customer in one
  tumbling arrival window (10 s, more than 10 by default);
* ``city_change``: within a customer's one-minute arrival window, the row
  making the second city change and every later row.

The job that runs all four (``alert_details``) parses each line once, marks it by
both lists and shuffles it once, by (customer, one-minute arrival window): a
velocity window (10 s) lies inside one minute, and the city walk is defined per
minute.  Redelivered copies share their customer and minute, so they are
dropped there too.  A customer holding a large share of the feed is spread over
its minutes; one (customer, minute) group is bounded by that customer's arrival rate.

Each alert keeps its row's raw line and arrival time, so the text form and the
daily counts need no join back to the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.text import strip_one_cr
from brook.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, bucket_start, floor_div, utc_day
from brook.functions.txn import TXN_FIELDS
from brook.operators.lookup import as_of_lookup, semi_lookup
from brook.operators.ranges import RangedTable, time_range
from brook.plans.transactions import used_transactions
from brook.tables import ALARMED_CUSTOMERS, LOST_CARDS, TXN_LINES, read_table

VELOCITY_WINDOW = "10 seconds"
VELOCITY_LIMIT = 10
#: Sliding windows are counted by customer and the span of time in which they start.
SLIDING_SPAN_US = 10 * 60 * MICROS_PER_SECOND
CITY_WINDOW = "1 minute"
CITY_CHANGES = 2

# The text form of an alert, by rule: the text before "C,L" (customer and line; for
# velocity "C,L,count") and the text after it.
ALERT_TEXT = {
    "alarmed_customer": ("(___ALARM___,Transaction: (", ") is by an ALARMED customer)"),
    "lost_card": ("(__ALARM__,Transaction: (", ") issued via LOST card)"),
    "velocity": ("(__ALARM__,(", ") marked for >10 TXNs)"),
    "city_change": ("(___ALARM___,(", ") marked for FREQUENT city changes)"),
}


def customer_minutes(used: DataFrame, window: str = CITY_WINDOW) -> DataFrame:
    """Used lines partitioned by (customer_id, minute): seq, arrival_ts, line,
    customer_id and minute (the start of the line's arrival window)."""
    return (used.select("seq", "arrival_ts", "line", "customer_id",
                        F.window("arrival_ts", window).start.alias("minute"))
            .repartition("customer_id", "minute"))


def _field(name: str) -> Column:
    """A field of the raw line, re-read after the shared exchange."""
    return F.get(F.split(strip_one_cr("line"), ",", -1), TXN_FIELDS.index(name))


def _once(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["customer_id", "minute", "seq"])


def fraud_alarmed_customer(used: DataFrame, alarmed: DataFrame) -> DataFrame:
    """Used rows whose customer_id is on the alarm list (exact, case-sensitive)."""
    return semi_lookup(used, alarmed, "customer_id", "customer_id").select("seq", "customer_id", "txn_id").dropDuplicates(["seq"])


def fraud_lost_card(used: DataFrame, lost: DataFrame) -> DataFrame:
    """Used rows paid with a card on the lost list (exact text, no trimming)."""
    return semi_lookup(used, lost, "card_id", "card_id").select("seq", "card_id", "customer_id", "txn_id").dropDuplicates(["seq"])


def velocity_in_minutes(parts: DataFrame, window_s: int = 10, limit: int = VELOCITY_LIMIT) -> DataFrame:
    """Velocity windows (``window_s`` seconds, nested in the minute) with more than
    ``limit`` rows: the count and the first row (arrival, seq, line)."""
    if 60 % window_s:
        raise ValueError("the velocity window must divide one minute")
    rows = _once(parts).withColumn("w", F.window("arrival_ts", f"{window_s} seconds"))
    agg = (rows.groupBy("customer_id", "minute", "w")
           .agg(F.count(F.lit(1)).alias("txn_count"),
                F.min(F.struct("arrival_ts", "seq", "line")).alias("_first")))
    return agg.where(F.col("txn_count") > limit)


def sliding_velocity_windows(used: DataFrame, window: str, slide: str, limit: int) -> DataFrame:
    """Per (customer, sliding arrival window) with more than ``limit`` rows: the count and
    the window's first row (arrival, seq) in arrival order.

    Rows travel once, by customer and the span of arrival time in which their windows
    start; the few near the start of a span also go to the one before.  Only rows
    with ``limit`` others close enough for one window are then put into their windows.
    """
    span = lambda ts: floor_div(F.unix_micros(ts), SLIDING_SPAN_US)
    earlier = F.expr(f"arrival_ts - interval {window}")
    rows = (used.select("customer_id", "seq", "arrival_ts", F.explode(F.sequence(span(earlier), span("arrival_ts"))).alias("span"))
            .repartition("customer_id", "span"))
    ordered = Window.partitionBy("customer_id", "span").orderBy("arrival_ts", "seq")
    rows = rows.withColumn("_copy", F.coalesce(F.lag("seq").over(ordered) == F.col("seq"), F.lit(False))).where("not _copy")
    rows = rows.withColumn("_ends_run", F.lag("arrival_ts", limit).over(ordered) > earlier)
    crowded = rows.withColumn("_crowded", F.max("_ends_run").over(ordered.rowsBetween(0, limit))).where("_crowded")
    windows = crowded.withColumn("w", F.window("arrival_ts", window, slide)).where(span("w.start") == F.col("span"))
    return (windows.groupBy("customer_id", "span", "w")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.min(F.struct("arrival_ts", "seq")).alias("_first"))
            .where(F.col("txn_count") > limit))


def fraud_velocity(used: DataFrame, window_s: int = 10, limit: int = VELOCITY_LIMIT) -> DataFrame:
    """One alert per (customer, tumbling arrival window) with more than ``limit`` rows."""
    hot = velocity_in_minutes(customer_minutes(used), window_s, limit)
    return hot.select("customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "txn_count", F.col("_first.seq").alias("first_seq"))


def fraud_velocity_sliding(used: DataFrame, window: str = VELOCITY_WINDOW, slide: str = "1 second",
                           limit: int = VELOCITY_LIMIT) -> DataFrame:
    """The velocity rule over sliding arrival windows (which cross minute boundaries)."""
    hot = sliding_velocity_windows(used, window, slide, limit)
    return hot.select("customer_id", F.col("w.start").alias("window_start"), "txn_count",
                      F.col("_first.seq").alias("first_seq"))


def city_changes_in_minutes(parts: DataFrame) -> DataFrame:
    """City changes per customer and minute, row by row in arrival order.

    The walk keeps the last city; an empty last city means "unset", so
    leaving it is not a change.  The last city after a row is always that
    row's city, so a row is a change exactly when the previous row's city is
    non-empty and differs from this one (compared lower-cased, untrimmed).
    Copies sit next to each other in the arrival sort and are skipped there.
    """
    ordered = Window.partitionBy("customer_id", "minute").orderBy("arrival_ts", "seq")
    rows = parts.withColumn("_copy", F.coalesce(F.lag("seq").over(ordered) == F.col("seq"), F.lit(False)))
    rows = rows.where(~F.col("_copy")).drop("_copy").withColumn("city_lc", F.lower(_field("city")))
    rows = rows.withColumn("_prev", F.lag("city_lc").over(ordered))
    prev = F.col("_prev")
    change = F.when(prev.isNotNull() & (prev != "") & (F.col("city_lc") != prev), 1).otherwise(0)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = rows.withColumn("_change", change)
    return (flagged.withColumn("change_count", F.sum("_change").over(running).cast("long"))
            .drop("_change", "_prev"))


def running_change_count(used: DataFrame) -> DataFrame:
    """Every used row with its window, lower-cased city and change count so far."""
    return city_changes_in_minutes(customer_minutes(used)).select(
        "seq", "customer_id", F.col("minute").alias("window_start"), F.col("city_lc").alias("city"),
        "change_count")


def fraud_city_change(used: DataFrame, changes: int = CITY_CHANGES) -> DataFrame:
    """Rows from the ``changes``-th city change on, within each customer's minute."""
    counted = city_changes_in_minutes(customer_minutes(used))
    return counted.where(F.col("change_count") >= changes).select(
        "seq", "customer_id", F.col("minute").alias("window_start"), "change_count")


ALERT_COLUMNS = ["rule", "seq", "customer_id", "window_start", "metric"]


def _listed(rows: DataFrame, listing: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``, which is true where ``listing`` has their ``key``."""
    keys = listing.select(F.col(key).alias("_listed")).where("_listed is not null").distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, rows[key] == keys["_listed"], "left").drop("_listed")


def alert_details(used: DataFrame, alarmed: DataFrame, lost: DataFrame, limit: int = VELOCITY_LIMIT,
                  changes: int = CITY_CHANGES) -> DataFrame:
    """All four rules as one frame, each alert with its row's ``line`` and ``arrival_ts``."""
    rows = used.select("seq", "arrival_ts", "line", "customer_id", "card_id", F.lower("city").alias("city"),
                       bucket_start("arrival_ts", 60 * MICROS_PER_SECOND).alias("minute"),
                       bucket_start("arrival_ts", 10 * MICROS_PER_SECOND).alias("slot"))
    rows = _listed(_listed(rows, alarmed, "customer_id", "alarmed"), lost, "card_id", "lost").drop("card_id")
    rows = rows.repartition("customer_id", "minute")
    # both windows need the same sort: slots follow each other within a minute
    in_minute = Window.partitionBy("customer_id", "minute").orderBy("slot", "arrival_ts", "seq")
    in_slot = Window.partitionBy("customer_id", "minute", "slot").orderBy("arrival_ts", "seq")
    rows = rows.withColumn("copy", F.lag("seq").over(in_minute).eqNullSafe(F.col("seq"))).where("not copy")
    before = F.lag("city").over(in_minute)
    rows = rows.withColumn("change", ((before != "") & (before != F.col("city"))).cast("long"))
    rows = (rows.withColumn("changes", F.coalesce(F.sum("change").over(in_minute), F.lit(0).cast("long")))
            .withColumn("place", F.row_number().over(in_slot))
            .withColumn("n", F.count(F.lit(1)).over(in_slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))

    def alert(rule: str, holds: Column, window: Column | None = None, metric: Column | None = None) -> Column:
        window = F.lit(None).cast("timestamp") if window is None else window
        metric = F.lit(None).cast("long") if metric is None else metric
        return F.when(holds, F.struct(F.lit(rule).alias("rule"), window.alias("window_start"), metric.alias("metric")))

    alerts = F.array(alert("alarmed_customer", F.col("alarmed")), alert("lost_card", F.col("lost")),
                     alert("velocity", (F.col("place") == 1) & (F.col("n") > limit), F.col("slot"), F.col("n")),
                     alert("city_change", F.col("changes") >= changes, F.col("minute"), F.col("changes")))
    found = rows.select("seq", "customer_id", "line", "arrival_ts", F.explode(F.array_compact(alerts)).alias("a"))
    return found.select("a.rule", "seq", "customer_id", "a.window_start", "a.metric", "line", "arrival_ts")


def fraud_alerts(used: DataFrame, alarmed: DataFrame, lost: DataFrame) -> DataFrame:
    """All four rules as one frame: rule, seq, customer_id, window_start, metric."""
    return alert_details(used, alarmed, lost).select(*ALERT_COLUMNS)


def fraud_alert_text(details: DataFrame) -> DataFrame:
    """Each alert (from ``alert_details``) as its tagged text line.

    ``L`` is the alert row's line without one trailing carriage return and
    ``C`` the alert's customer.
    """
    body = F.concat_ws(",", F.col("customer_id"), strip_one_cr("line"),
                       F.when(F.col("rule") == "velocity", F.col("metric").cast("string")))
    text = None
    for rule, (before, after) in ALERT_TEXT.items():
        piece = F.concat(F.lit(before), body, F.lit(after))
        text = F.when(F.col("rule") == rule, piece) if text is None else text.when(F.col("rule") == rule, piece)
    return details.select("rule", "seq", text.alias("text"))


def alert_counts_daily(details: DataFrame) -> DataFrame:
    """Per rule and UTC day of the alert row's arrival: alerts and distinct customers."""
    return (details.groupBy("rule", utc_day("arrival_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("customer_id").alias("customers")))


def lookup_as_of_arrival(used: DataFrame, alarmed: DataFrame) -> DataFrame:
    """Alarmed-customer hits only when the earliest listing precedes the arrival."""
    hits = as_of_lookup(used, alarmed, "customer_id", "listed_at", "arrival_ts").dropDuplicates(["seq"])
    return hits.select("seq", "customer_id", "listed_at")


def run_fraud_alerts(spark: SparkSession, feed_path: str, alarmed_path: str, lost_path: str,
                     output_path: str, text_path: str | None = None) -> None:
    """Batch job: check the stored feed against both lists and write all alerts, each with
    its line, and their text lines to ``text_path`` if it is given.

    Alerts lie in one folder per arrival day.  A run replaces the days that its feed has, so on a
    longer feed it neither repeats alerts nor leaves them with an old count.
    """
    lines = spark.read.schema(TXN_LINES).parquet(feed_path)
    alarmed = spark.read.schema(ALARMED_CUSTOMERS).parquet(alarmed_path)
    lost = spark.read.schema(LOST_CARDS).parquet(lost_path)
    day = time_range("arrival_ts", MICROS_PER_DAY)
    days = [row[0] for row in lines.select(day).distinct().collect()]
    RangedTable(spark, output_path).replace(alert_details(used_transactions(lines), alarmed, lost).withColumn("range", day), days)
    if text_path:
        fraud_alert_text(spark.read.parquet(output_path)).select("text").write.mode("overwrite").text(text_path)


USED_SQL = r"""(SELECT seq, arrival_ts, line, f[1] AS txn_id, f[3] AS city, f[4] AS customer_id, f[6] AS card_id
   FROM (SELECT seq, arrival_ts, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
         FROM (SELECT DISTINCT * FROM txn_lines)) WHERE len(f) = 7)"""

FRAUD_ALARMED_CUSTOMER_SQL = f"""
SELECT seq, customer_id, txn_id FROM {USED_SQL} u
WHERE customer_id IN (SELECT customer_id FROM alarmed_customers WHERE customer_id IS NOT NULL)
"""

FRAUD_LOST_CARD_SQL = f"""
SELECT seq, card_id, customer_id, txn_id FROM {USED_SQL} u
WHERE card_id IN (SELECT card_id FROM lost_cards WHERE card_id IS NOT NULL)
"""

FRAUD_VELOCITY_SQL = f"""
SELECT customer_id, make_timestamp(w * 10000000) AS window_start, make_timestamp((w + 1) * 10000000) AS window_end,
       COUNT(*) AS txn_count, ARG_MIN(seq, (arrival_ts, seq)) AS first_seq
FROM (SELECT *, epoch_us(arrival_ts) // 10000000 AS w FROM {USED_SQL})
GROUP BY customer_id, w HAVING COUNT(*) > 10
"""

FRAUD_VELOCITY_SLIDING_SQL = f"""
SELECT customer_id, make_timestamp(ws * 1000000) AS window_start, COUNT(*) AS txn_count,
       ARG_MIN(seq, (arrival_ts, seq)) AS first_seq
FROM (SELECT u.*, s + k AS ws FROM (SELECT *, epoch_us(arrival_ts) // 1000000 - 9 AS s FROM {USED_SQL}) u,
      range(0, 10) r(k))
GROUP BY customer_id, ws HAVING COUNT(*) > 10
"""

RUNNING_CHANGE_COUNT_SQL = f"""
WITH r AS (SELECT *, make_timestamp((epoch_us(arrival_ts) // 60000000) * 60000000) AS window_start,
                  lower(city) AS city_lc FROM {USED_SQL}),
l AS (SELECT *, LAG(city_lc) OVER (PARTITION BY customer_id, window_start ORDER BY arrival_ts, seq) AS prev FROM r)
SELECT seq, customer_id, window_start, city_lc AS city,
       CAST(SUM(CASE WHEN prev IS NOT NULL AND prev <> '' AND city_lc <> prev THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id, window_start ORDER BY arrival_ts, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS change_count
FROM l
"""

FRAUD_CITY_CHANGE_SQL = f"""
SELECT seq, customer_id, window_start, change_count FROM ({RUNNING_CHANGE_COUNT_SQL}) WHERE change_count >= 2
"""

FRAUD_ALERTS_SQL = f"""
SELECT 'alarmed_customer' AS rule, seq, customer_id, CAST(NULL AS TIMESTAMP) AS window_start, CAST(NULL AS BIGINT) AS metric
FROM ({FRAUD_ALARMED_CUSTOMER_SQL})
UNION ALL SELECT 'lost_card', seq, customer_id, NULL, NULL FROM ({FRAUD_LOST_CARD_SQL})
UNION ALL SELECT 'velocity', first_seq, customer_id, window_start, txn_count FROM ({FRAUD_VELOCITY_SQL})
UNION ALL SELECT 'city_change', seq, customer_id, window_start, change_count FROM ({FRAUD_CITY_CHANGE_SQL})
"""

LOOKUP_AS_OF_ARRIVAL_SQL = f"""
WITH e AS (SELECT customer_id, CASE WHEN bool_or(listed_at IS NULL) THEN NULL ELSE MIN(listed_at) END AS listed_at
           FROM alarmed_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT u.seq, u.customer_id, e.listed_at FROM {USED_SQL} u JOIN e ON u.customer_id = e.customer_id
WHERE e.listed_at IS NULL OR e.listed_at <= u.arrival_ts
"""

WATCH_LISTS_SQL = rf"""
WITH r AS (SELECT card_id, CASE WHEN regexp_full_match(reported_at, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
                                THEN CAST(try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts FROM lost_cards),
e AS (SELECT card_id, CASE WHEN bool_or(ts IS NULL) THEN NULL ELSE MIN(ts) END AS ts FROM r GROUP BY card_id)
SELECT 'alarmed_customer' AS rule, a.seq, a.customer_id, u.card_id, a.listed_at AS effective_at
FROM ({LOOKUP_AS_OF_ARRIVAL_SQL}) a JOIN {USED_SQL} u ON a.seq = u.seq
UNION ALL SELECT 'lost_card', u.seq, u.customer_id, u.card_id, e.ts FROM {USED_SQL} u JOIN e ON u.card_id = e.card_id
WHERE e.ts IS NULL OR e.ts <= u.arrival_ts
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT a.rule, CAST(u.arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS alerts,
       COUNT(DISTINCT a.customer_id) AS customers
FROM ({FRAUD_ALERTS_SQL}) a JOIN {USED_SQL} u ON a.seq = u.seq GROUP BY 1, 2
"""


def _used(spark, tables_dir):
    return used_transactions(read_table(spark, tables_dir, "txn_lines"))


def _inputs(spark, tables_dir):
    used = _used(spark, tables_dir)
    return used, read_table(spark, tables_dir, "alarmed_customers"), read_table(spark, tables_dir, "lost_cards")


def fraud_alarmed_customer_from_tables(spark, tables_dir):
    used, alarmed, _ = _inputs(spark, tables_dir)
    return fraud_alarmed_customer(used, alarmed)


def fraud_lost_card_from_tables(spark, tables_dir):
    used, _, lost = _inputs(spark, tables_dir)
    return fraud_lost_card(used, lost)


def fraud_velocity_from_tables(spark, tables_dir):
    return fraud_velocity(_used(spark, tables_dir))


def fraud_velocity_sliding_from_tables(spark, tables_dir):
    return fraud_velocity_sliding(_used(spark, tables_dir))


def running_change_count_from_tables(spark, tables_dir):
    return running_change_count(_used(spark, tables_dir))


def fraud_city_change_from_tables(spark, tables_dir):
    return fraud_city_change(_used(spark, tables_dir))


def fraud_alerts_from_tables(spark, tables_dir):
    return fraud_alerts(*_inputs(spark, tables_dir))


def fraud_alert_text_from_tables(spark, tables_dir):
    return fraud_alert_text(alert_details(*_inputs(spark, tables_dir)))


def alert_counts_daily_from_tables(spark, tables_dir):
    return alert_counts_daily(alert_details(*_inputs(spark, tables_dir)))


def lookup_as_of_arrival_from_tables(spark, tables_dir):
    used, alarmed, _ = _inputs(spark, tables_dir)
    return lookup_as_of_arrival(used, alarmed)
