"""Reports over the stored feeds for investigators, feed operators and sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.text import lower_ascii
from brook.functions.time import MICROS_PER_SECOND, bucket_start, epoch_ms_to_ts, utc_day
from brook.operators.running import Measure, running_aggregate
from brook.plans.fraud import ALERT_TEXT, FRAUD_ALERTS_SQL, USED_SQL, alert_details
from brook.plans.lists import ALARM_LIST_UPSERT_SQL, LOST_CARD_RECORDS_SQL, lost_card_records, merge_alarm_listings
from brook.plans.meters import LATE_ROWS_DROPPED_SQL, with_lateness
from brook.plans.transactions import TXN_FEED_INGEST_SQL, classify, used_transactions
from brook.tables import ALARMED_CUSTOMERS, LOST_CARDS, TXN_LINES, read_table


def _rows() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- velocity limits

BACKTEST_WINDOWS_S = (10, 60)
BACKTEST_LIMITS = 20


def fraud_velocity_backtest(used: DataFrame, alarmed: DataFrame) -> DataFrame:
    """Alerts, customers and listed customers that the velocity rule would have with windows of
    10 and 60 seconds and every limit from 1 to 20.

    The feed is counted once, by slots of 10 seconds.  A window with n rows alerts under
    every limit below n, and a customer under every limit below their greatest window, so two
    small histograms give all limits.
    """
    slot = bucket_start("arrival_ts", 10 * MICROS_PER_SECOND)
    slots = (used.select("customer_id", bucket_start("arrival_ts", 60 * MICROS_PER_SECOND).alias("minute"), slot.alias("slot"), "seq")
             .distinct().groupBy("customer_id", "minute", "slot").agg(_rows().alias("n")))
    minutes = slots.groupBy("customer_id", "minute").agg(F.collect_list("n").alias("tens"), F.sum("n").alias("n"))
    sizes = F.concat(F.transform("tens", lambda n: F.struct(F.lit(10).alias("window_s"), n.alias("n"))),
                     F.array(F.struct(F.lit(60).alias("window_s"), F.col("n").alias("n"))))
    windows = (minutes.select("customer_id", F.explode(sizes).alias("w")).select("customer_id", "w.window_s", F.least("w.n", F.lit(BACKTEST_LIMITS + 1)).alias("n"))
               .groupBy("customer_id", "window_s", "n").agg(_rows().alias("alerts")))
    listed = alarmed.select("customer_id").distinct().withColumn("listed", F.lit(1))
    customers = windows.groupBy("customer_id", "window_s").agg(F.max("n").alias("n")).join(listed, "customer_id", "left")
    nothing = F.lit(0).cast("long")
    parts = (windows.select("window_s", "n", "alerts", nothing.alias("customers"), nothing.alias("listed_customers"))
             .unionByName(customers.select("window_s", "n", nothing.alias("alerts"), F.lit(1).cast("long").alias("customers"),
                                           F.coalesce("listed", F.lit(0)).cast("long").alias("listed_customers"))))
    sums = [F.sum(c).alias(c) for c in ("alerts", "customers", "listed_customers")]
    # each pair of window and limit is there even if nothing reaches it
    empty = used.sparkSession.createDataFrame([(s, BACKTEST_LIMITS + 1, 0, 0, 0) for s in BACKTEST_WINDOWS_S],
                                              "window_s int, n long, alerts long, customers long, listed_customers long")
    histogram = parts.groupBy("window_s", "n").agg(*sums).where("n > 1").unionByName(empty)
    return (histogram.withColumn("count_limit", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") - 1)))
            .groupBy("window_s", "count_limit").agg(*sums))


FRAUD_VELOCITY_BACKTEST_SQL = f"""
WITH w AS (SELECT s, customer_id, epoch_us(arrival_ts) // (s * 1000000) AS w, COUNT(*) AS n
           FROM {USED_SQL} u, (VALUES (10), (60)) x(s) GROUP BY ALL)
SELECT CAST(x.s AS INTEGER) AS window_s, CAST(l AS INTEGER) AS count_limit, COUNT(w.n) AS alerts, COUNT(DISTINCT w.customer_id) AS customers,
       COUNT(DISTINCT w.customer_id) FILTER (WHERE w.customer_id IN (SELECT customer_id FROM alarmed_customers)) AS listed_customers
FROM (VALUES (10), (60)) x(s) CROSS JOIN range(1, 21) r(l) LEFT JOIN w ON w.s = x.s AND w.n > l GROUP BY x.s, l
"""


# ---------------------------------------------------------------- feed quality

def gateway_quality_daily(lines: DataFrame) -> DataFrame:
    """Per gateway and UTC arrival day: deliveries, distinct lines, malformed and re-sent ones, and
    the mean delay of valid lines in seconds.

    A transaction's first valid line is not re-sent and all others are, so re-sent lines are the valid
    ones less the first ones of that gateway and day.
    """
    rows = classify(lines).select("seq", "source", utc_day("arrival_ts").alias("day"), "txn_id", F.col("reason").isNull().alias("valid"),
                                  (F.unix_micros("arrival_ts") - F.unix_micros("txn_ts")).alias("delay"))
    once = rows.drop("txn_id").groupBy("seq", "source", "day", "valid", "delay").agg(_rows().alias("copies"))
    valid = F.col("valid")
    days = once.groupBy("source", "day").agg(
        F.sum("copies").alias("deliveries"), _rows().alias("lines"), F.count(F.when(~valid, 1)).alias("invalid_lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"), (F.avg(F.when(valid, F.col("delay"))) / MICROS_PER_SECOND).alias("avg_delay_s"))
    first = rows.where("valid").groupBy("txn_id").agg(F.min(F.struct("seq", "source", "day")).alias("f"))
    firsts = first.groupBy("f.source", "f.day").agg(_rows().alias("first_lines"))
    return days.join(firsts, ["source", "day"], "left").select(
        "source", "day", "deliveries", "lines", "invalid_lines",
        (F.col("valid_lines") - F.coalesce("first_lines", F.lit(0))).alias("resent_lines"), "avg_delay_s")


GATEWAY_QUALITY_DAILY_SQL = f"""
WITH v AS ({TXN_FEED_INGEST_SQL}), f AS (SELECT txn_id, MIN(seq) AS first_seq FROM v GROUP BY txn_id)
SELECT t.source, CAST(t.arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(SUM(copies) AS BIGINT) AS deliveries, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE v.seq IS NULL) AS invalid_lines, COUNT(*) FILTER (WHERE v.seq > f.first_seq) AS resent_lines,
       AVG(epoch_us(v.arrival_ts) - epoch_us(v.txn_time)) / 1000000 AS avg_delay_s
FROM (SELECT seq, source, arrival_ts, COUNT(*) AS copies FROM txn_lines GROUP BY ALL) t
LEFT JOIN v ON t.seq = v.seq LEFT JOIN f ON v.txn_id = f.txn_id GROUP BY 1, 2
"""


# ---------------------------------------------------------------- lost cards

def lost_card_exposure(lines: DataFrame, lost: DataFrame) -> DataFrame:
    """Per card on the lost list: valid transactions and money before its first readable loss report and
    since, and its latest transaction time.  Without a readable report everything counts as since."""
    cards = lost_card_records(lost).groupBy("card_id").agg(F.min("reported_ts").alias("first_reported"))
    spent = (classify(lines).where("reason is null").join(cards.select("card_id"), "card_id", "left_semi")
             .select("seq", "card_id", "txn_ts", "amount_int").dropDuplicates(["seq"]))
    before, amount = F.col("txn_ts") < F.col("first_reported"), F.col("amount_int").cast("long")
    since, nothing = F.col("seq").isNotNull() & ~F.coalesce(before, F.lit(False)), F.lit(0).cast("long")
    return cards.join(spent, "card_id", "left").groupBy("card_id", "first_reported").agg(
        F.count(F.when(before, 1)).alias("txns_before"), F.coalesce(F.sum(F.when(before, amount)), nothing).alias("amount_before"),
        F.count(F.when(since, 1)).alias("txns_after"), F.coalesce(F.sum(F.when(since, amount)), nothing).alias("amount_after"),
        F.max("txn_ts").alias("last_txn_time"))


LOST_CARD_EXPOSURE_SQL = f"""
WITH c AS (SELECT card_id, MIN(reported_ts) AS first_reported FROM ({LOST_CARD_RECORDS_SQL}) GROUP BY card_id),
j AS (SELECT c.*, v.seq, v.txn_time, v.amount, COALESCE(v.txn_time < c.first_reported, false) AS early
      FROM c LEFT JOIN ({TXN_FEED_INGEST_SQL}) v ON v.card_id = c.card_id)
SELECT card_id, first_reported, COUNT(seq) FILTER (WHERE early) AS txns_before,
       CAST(COALESCE(SUM(amount) FILTER (WHERE early), 0) AS BIGINT) AS amount_before,
       COUNT(seq) FILTER (WHERE NOT early) AS txns_after, CAST(COALESCE(SUM(amount) FILTER (WHERE NOT early), 0) AS BIGINT) AS amount_after,
       MAX(txn_time) AS last_txn_time
FROM j GROUP BY 1, 2
"""


# ---------------------------------------------------------------- customers with alerts

def fraud_customer_report(details: DataFrame, alarmed: DataFrame) -> DataFrame:
    """Per customer with alerts (``details`` of ``fraud.alert_details``): alerts by rule, first and last
    time, the transactions behind them with their valid money, and why the customer is listed.

    Lines come with their alerts, so the feed is not read again for the money.
    """
    rules = list(ALERT_TEXT)
    parsed = classify(details.drop("customer_id"))
    flagged = parsed.groupBy("customer_id", "seq").agg(
        F.max("arrival_ts").alias("arrival_ts"), F.max(F.when(F.col("reason").isNull(), F.col("amount_int"))).alias("amount"),
        *[F.count(F.when(F.col("rule") == rule, 1)).alias(rule) for rule in rules])
    customers = flagged.groupBy("customer_id").agg(
        *[F.sum(rule).alias(rule) for rule in rules], F.min("arrival_ts").alias("first_alert_ts"), F.max("arrival_ts").alias("last_alert_ts"),
        _rows().alias("flagged_txns"), F.coalesce(F.sum(F.col("amount").cast("long")), F.lit(0).cast("long")).alias("flagged_amount"))
    reasons = merge_alarm_listings(None, alarmed).select("customer_id", F.col("reason").alias("alarm_reason"))
    return customers.join(reasons, "customer_id", "left")


def run_fraud_customer_report(spark: SparkSession, feed_path: str, alarmed_path: str, lost_path: str, output_path: str) -> DataFrame:
    """Write the report over a stored feed as a table and return it."""
    alarmed = spark.read.schema(ALARMED_CUSTOMERS).parquet(alarmed_path)
    used = used_transactions(spark.read.schema(TXN_LINES).parquet(feed_path))
    details = alert_details(used, alarmed, spark.read.schema(LOST_CARDS).parquet(lost_path))
    fraud_customer_report(details, alarmed).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


FRAUD_CUSTOMER_REPORT_SQL = f"""
WITH a AS (SELECT a.rule, a.seq, a.customer_id, u.arrival_ts FROM ({FRAUD_ALERTS_SQL}) a JOIN {USED_SQL} u ON a.seq = u.seq),
t AS (SELECT DISTINCT customer_id, seq FROM a),
m AS (SELECT t.customer_id, COUNT(*) AS flagged_txns, CAST(COALESCE(SUM(v.amount), 0) AS BIGINT) AS flagged_amount
      FROM t LEFT JOIN ({TXN_FEED_INGEST_SQL}) v ON t.seq = v.seq GROUP BY t.customer_id)
SELECT a.customer_id, COUNT(*) FILTER (WHERE rule = 'alarmed_customer') AS alarmed_customer, COUNT(*) FILTER (WHERE rule = 'lost_card') AS lost_card,
       COUNT(*) FILTER (WHERE rule = 'velocity') AS velocity, COUNT(*) FILTER (WHERE rule = 'city_change') AS city_change,
       MIN(arrival_ts) AS first_alert_ts, MAX(arrival_ts) AS last_alert_ts, ANY_VALUE(flagged_txns) AS flagged_txns,
       ANY_VALUE(flagged_amount) AS flagged_amount, ANY_VALUE(l.reason) AS alarm_reason
FROM a JOIN m ON a.customer_id = m.customer_id LEFT JOIN ({ALARM_LIST_UPSERT_SQL}) l ON a.customer_id = l.customer_id GROUP BY a.customer_id
"""


# ---------------------------------------------------------------- near misses

def watch_list_near_misses(used: DataFrame, alarmed: DataFrame, lost: DataFrame) -> DataFrame:
    """Ids in the feed that are not on a watch list, but would be with other letter case or without spaces around them."""
    def plain(name: str) -> Column:
        return lower_ascii(F.trim(name))

    def misses(name: str, listing: DataFrame, key: str) -> DataFrame:
        listed = listing.where(F.col(key).isNotNull())
        near = listed.groupBy(plain(key).alias("plain")).agg(F.min(key).alias("listed_id"))
        exact = listed.select(F.col(key).alias("feed_id")).distinct()
        rows = used.select("seq", F.col(key).alias("feed_id"), plain(key).alias("plain")).join(near, "plain").join(exact, "feed_id", "left_anti")
        return (rows.select("feed_id", "listed_id", "seq").distinct().groupBy("feed_id", "listed_id")
                .agg(_rows().alias("txns"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
                .select(F.lit(name).alias("list"), "*"))

    return misses("alarmed_customers", alarmed, "customer_id").unionByName(misses("lost_cards", lost, "card_id"))


def _near_miss_sql(name: str, key: str) -> str:
    plain = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"""
SELECT '{name}' AS list, u.{key} AS feed_id, MIN(l.{key}) AS listed_id, COUNT(DISTINCT u.seq) AS txns, MIN(u.seq) AS first_seq, MAX(u.seq) AS last_seq
FROM {USED_SQL} u JOIN {name} l ON {plain.format('u.' + key)} = {plain.format('l.' + key)}
WHERE u.{key} NOT IN (SELECT {key} FROM {name} WHERE {key} IS NOT NULL) GROUP BY u.{key}"""


WATCH_LIST_NEAR_MISSES_SQL = f"{_near_miss_sql('alarmed_customers', 'customer_id')} UNION ALL {_near_miss_sql('lost_cards', 'card_id')}"


# ---------------------------------------------------------------- meters and sales

def meter_health_report(readings: DataFrame) -> DataFrame:
    """Per meter: readings, missing values, late readings, the latest event time, and its longest silence
    between two readings with the time at which that began."""
    judged = with_lateness(readings).select("seq", "meter_id", "epoch_ms", "value", "is_late")
    hour = F.floor(F.col("epoch_ms") / 3_600_000)
    rows = running_aggregate(judged, ["meter_id"], ["epoch_ms", "seq"], hour, [Measure("before", "prev", F.struct("epoch_ms", "seq"))])
    silence = F.when(F.col("before").isNotNull(), F.struct((F.col("epoch_ms") - F.col("before.epoch_ms")).alias("ms"),
                                                          (-F.col("before.epoch_ms")).alias("earlier")))
    return (rows.groupBy("meter_id").agg(
        _rows().alias("readings"), F.count(F.when(F.col("value").isNull(), 1)).alias("missing_values"), F.count(F.when(F.col("is_late"), 1)).alias("late_readings"),
        epoch_ms_to_ts(F.max("epoch_ms")).alias("last_event_ts"), F.max(silence).alias("s"))
        .select("*", F.col("s.ms").alias("longest_silence_ms"), epoch_ms_to_ts(-F.col("s.earlier")).alias("silence_start")).drop("s"))


METER_HEALTH_REPORT_SQL = f"""
WITH t AS (SELECT *, LAG(epoch_ms) OVER (PARTITION BY meter_id ORDER BY epoch_ms, seq) AS before FROM (SELECT DISTINCT * FROM meter_ticks))
SELECT meter_id, COUNT(*) AS readings, COUNT(*) - COUNT(value) AS missing_values,
       COUNT(*) FILTER (WHERE seq IN (SELECT seq FROM ({LATE_ROWS_DROPPED_SQL}))) AS late_readings, make_timestamp(MAX(epoch_ms) * 1000) AS last_event_ts,
       MAX(epoch_ms - before) AS longest_silence_ms,
       make_timestamp(ARG_MAX(before, (epoch_ms - before, -before)) FILTER (WHERE before IS NOT NULL) * 1000) AS silence_start
FROM t GROUP BY meter_id
"""


def top_products_monthly(feed: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` profitable products of each month label; tied products share a rank."""
    sold = feed.select("seq", "month", F.trim("product").alias("product"), "profit").distinct().groupBy("month", "product").agg(
        F.coalesce(F.sum(F.col("profit").cast("long")), F.lit(0).cast("long")).alias("profit_sum"), _rows().alias("sales"))
    ranked = sold.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("profit_sum"))))
    return ranked.where(F.col("rank") <= most).select("month", "product", "rank", "profit_sum", "sales")


TOP_PRODUCTS_MONTHLY_SQL = """
SELECT month, product, CAST(rank AS INTEGER) AS rank, profit_sum, sales
FROM (SELECT *, RANK() OVER (PARTITION BY month ORDER BY profit_sum DESC) AS rank
      FROM (SELECT month, trim(product, ' ') AS product, CAST(COALESCE(SUM(profit), 0) AS BIGINT) AS profit_sum, COUNT(*) AS sales
            FROM (SELECT DISTINCT * FROM profit_feed) GROUP BY 1, 2)) WHERE rank <= 10
"""


# ---------------------------------------------------------------- entry points over stored tables

def _feed_and_lists(spark, tables_dir):
    return [read_table(spark, tables_dir, name) for name in ("txn_lines", "alarmed_customers", "lost_cards")]


def fraud_velocity_backtest_from_tables(spark, tables_dir):
    lines, alarmed, _ = _feed_and_lists(spark, tables_dir)
    return fraud_velocity_backtest(used_transactions(lines), alarmed)


def gateway_quality_daily_from_tables(spark, tables_dir):
    return gateway_quality_daily(read_table(spark, tables_dir, "txn_lines"))


def lost_card_exposure_from_tables(spark, tables_dir):
    lines, _, lost = _feed_and_lists(spark, tables_dir)
    return lost_card_exposure(lines, lost)


def fraud_customer_report_from_tables(spark, tables_dir):
    lines, alarmed, lost = _feed_and_lists(spark, tables_dir)
    return fraud_customer_report(alert_details(used_transactions(lines), alarmed, lost), alarmed)


def watch_list_near_misses_from_tables(spark, tables_dir):
    lines, alarmed, lost = _feed_and_lists(spark, tables_dir)
    return watch_list_near_misses(used_transactions(lines), alarmed, lost)


def meter_health_report_from_tables(spark, tables_dir):
    return meter_health_report(read_table(spark, tables_dir, "meter_ticks"))


def top_products_monthly_from_tables(spark, tables_dir):
    return top_products_monthly(read_table(spark, tables_dir, "profit_feed"))
