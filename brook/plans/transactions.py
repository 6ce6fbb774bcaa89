"""Card-transaction feed jobs: landing the raw feed as a typed table with a
quarantine, and reports over valid transactions.

``txn_lines`` rows carry ``seq`` (arrival order), ``arrival_ts``, ``source``
and the raw ``line``.  Rows repeating a ``seq`` are one delivery; a line
re-sent under a new ``seq`` is a separate row.

The reports parse and classify first and drop copies afterwards, on just the
columns they aggregate, so the shuffle that removes copies moves a few narrow
columns instead of raw lines; the validity filter runs after that
aggregation, where the line is split once per row (pushed below the split,
the filter would re-split the line for every field it tests).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.time import utc_day, utc_hour_start
from brook.functions.txn import is_used, rejection_reason, with_parsed_values, with_txn_fields
from brook.tables import once_per_delivery, read_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed, each ``seq`` once."""
    return once_per_delivery(read_table(spark, tables_dir, "txn_lines"), "txn_lines")


def used_transactions(lines: DataFrame) -> DataFrame:
    """Lines with exactly seven fields, with the fields as exact text."""
    return with_txn_fields(lines).where(is_used()).drop("n_fields")


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its fields, parsed values and ``reason`` (null when valid)."""
    return with_parsed_values(with_txn_fields(lines)).withColumn("reason", rejection_reason())


def valid_transactions(lines: DataFrame) -> DataFrame:
    """The typed table of valid lines."""
    typed = classify(lines).where(F.col("reason").isNull())
    return typed.select("seq", "arrival_ts", "source", "txn_id", F.col("txn_ts").alias("txn_time"), "city",
                        "customer_id", "account_id", "card_id", F.col("amount_int").alias("amount"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines failing the layout, with the first reason found."""
    return (classify(lines).where(F.col("reason").isNotNull())
            .select("seq", "arrival_ts", "source", "line", "reason"))


def each_seq_once(lines: DataFrame) -> DataFrame:
    """Lines without copies of a ``seq``; those without a ``seq`` all stay."""
    return lines.where("seq is not null").dropDuplicates(["seq"]).unionByName(lines.where("seq is null"))


def land_transactions(lines: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write the typed table and the quarantine, partitioned by arrival day.

    Each ``seq`` is used once and goes to exactly one of the two outputs, as does
    every line without a ``seq``.  The
    deduplicated lines are kept (memory, then disk) for the two writes so the
    feed is read and shuffled once; lost blocks are recomputed from the feed.
    """
    once = each_seq_once(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (valid_transactions(once).withColumn("arrival_day", utc_day("arrival_ts"))
         .write.mode("overwrite").partitionBy("arrival_day").parquet(valid_path))
        (quarantined_lines(once).withColumn("arrival_day", utc_day("arrival_ts"))
         .write.mode("overwrite").partitionBy("arrival_day").parquet(quarantine_path))
    finally:
        once.unpersist()


def valid_once(lines: DataFrame, *cols) -> DataFrame:
    """Valid lines, each seq once, as ``seq`` and ``cols`` (expressions over the
    typed columns of ``valid_transactions``).

    Copies are equal in every column, so grouping by ``seq`` and the narrow
    columns drops them; the validity flag rides along as an aggregated
    integer, which keeps the aggregation hash-based and the filter above it.
    """
    typed = classify(lines).withColumnsRenamed({"txn_time": "txn_time_text", "amount": "amount_text"}) \
        .withColumnsRenamed({"txn_ts": "txn_time", "amount_int": "amount"})
    narrow = typed.select("seq", F.col("reason").isNull().cast("int").alias("_valid"), *cols)
    keys = [c for c in narrow.columns if c != "_valid"]
    once = narrow.groupBy(*keys).agg(F.max("_valid").alias("_valid"))
    return once.where(F.col("_valid") == 1).drop("_valid")


def customer_daily_spend(lines: DataFrame) -> DataFrame:
    """Per customer and UTC arrival day: number and 64-bit total amount of valid rows."""
    rows = valid_once(lines, "customer_id", utc_day("arrival_ts").alias("day"), "amount")
    return (rows.groupBy("customer_id", "day")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(F.col("amount").cast("long")).alias("amount_sum")))


def city_hourly_volume(lines: DataFrame) -> DataFrame:
    """Per lower-cased (untrimmed) city and UTC arrival hour: count and total amount."""
    rows = valid_once(lines, F.lower("city").alias("city"), utc_hour_start("arrival_ts").alias("hour_start"),
                      "amount")
    return (rows.groupBy("city", "hour_start")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(F.col("amount").cast("long")).alias("amount_sum")))


def txn_resend_report(used: DataFrame) -> DataFrame:
    """Transaction ids delivered under two or more sequence numbers."""
    return (used.select("seq", "txn_id").dropDuplicates(["seq"]).groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("deliveries") >= 2))


def key_with_payload(used: DataFrame) -> DataFrame:
    """Customer key of each used line, keeping the raw line as given."""
    return used.select("seq", "customer_id", "line")


def distinct_cards_per_city_approx(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct cards per city and UTC day (HyperLogLog++ sketch per group)."""
    rows = valid_once(lines, F.lower("city").alias("city"), utc_day("arrival_ts").alias("day"), "card_id")
    return (rows.groupBy("city", "day")
            .agg(F.approx_count_distinct("card_id", relative_sd).cast("long").alias("est_cards")))


def amount_quantiles_approx(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact count and approximate median and 99th percentile amount.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most ``1 / accuracy`` of the group's size.
    """
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (valid_once(lines, F.lower("city").alias("city"), "amount").groupBy("city")
            .agg(F.count(F.lit(1)).alias("txn_count"), q.alias("_q"))
            .select("city", "txn_count", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p99")))


_VALID_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM txn_lines),
p AS (SELECT seq, arrival_ts, source, line,
             string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM d),
v AS (SELECT seq, arrival_ts, source, f[1] AS txn_id, f[2] AS txn_time_text, f[3] AS city,
             f[4] AS customer_id, f[5] AS account_id, f[6] AS card_id, f[7] AS amount_text
      FROM p WHERE len(f) = 7)
SELECT seq, arrival_ts, source, txn_id, CAST(strptime(txn_time_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS txn_time,
       city, customer_id, account_id, card_id, CAST(amount_text AS INTEGER) AS amount
FROM v
WHERE regexp_full_match(txn_time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(txn_time_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(amount_text, '-?[0-9]+') AND TRY_CAST(amount_text AS INTEGER) IS NOT NULL
  AND customer_id <> '' AND card_id <> ''
"""

TXN_FEED_INGEST_SQL = _VALID_SQL

CUSTOMER_DAILY_SPEND_SQL = f"""
SELECT customer_id, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS txn_count,
       CAST(SUM(amount) AS BIGINT) AS amount_sum
FROM ({_VALID_SQL}) GROUP BY 1, 2
"""

CITY_HOURLY_VOLUME_SQL = f"""
SELECT lower(city) AS city, date_trunc('hour', arrival_ts) AS hour_start, COUNT(*) AS txn_count,
       CAST(SUM(amount) AS BIGINT) AS amount_sum
FROM ({_VALID_SQL}) GROUP BY 1, 2
"""

_USED_SQL = r"""
SELECT seq, arrival_ts, line, f[1] AS txn_id, f[3] AS city, f[4] AS customer_id, f[6] AS card_id
FROM (SELECT seq, arrival_ts, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
      FROM (SELECT DISTINCT * FROM txn_lines))
WHERE len(f) = 7
"""

TXN_RESEND_REPORT_SQL = f"""
SELECT txn_id, COUNT(DISTINCT seq) AS deliveries, MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM ({_USED_SQL}) GROUP BY txn_id HAVING COUNT(DISTINCT seq) >= 2
"""

KEY_WITH_PAYLOAD_SQL = f"SELECT seq, customer_id, line FROM ({_USED_SQL})"


def txn_quarantine_from_tables(spark, tables_dir):
    return quarantined_lines(feed(spark, tables_dir))


def txn_feed_ingest_from_tables(spark, tables_dir):
    return valid_transactions(feed(spark, tables_dir))


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "txn_lines")


def customer_daily_spend_from_tables(spark, tables_dir):
    return customer_daily_spend(_raw(spark, tables_dir))


def city_hourly_volume_from_tables(spark, tables_dir):
    return city_hourly_volume(_raw(spark, tables_dir))


def txn_resend_report_from_tables(spark, tables_dir):
    return txn_resend_report(used_transactions(_raw(spark, tables_dir)))


def key_with_payload_from_tables(spark, tables_dir):
    return key_with_payload(used_transactions(feed(spark, tables_dir)))


def distinct_cards_per_city_approx_from_tables(spark, tables_dir):
    return distinct_cards_per_city_approx(_raw(spark, tables_dir))


def amount_quantiles_approx_from_tables(spark, tables_dir):
    return amount_quantiles_approx(_raw(spark, tables_dir))
