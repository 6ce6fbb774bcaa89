"""Fraud rules on a live transaction feed.

* ``run_fraud_stream``: all four rules against watch lists as they stand.
* ``run_velocity_stream``: the velocity rule alone.
* ``run_watch_lists``: both watch lists, which go on growing as a stream of their own.

The first two keep the landed lines by ranges of arrival time (see
``brook.operators.ranges``).  All windows of the rules lie inside one range, so a
micro-batch applies the batch form of the rules to the ranges it touched: a line
that lands late, or after a stop, changes the alerts of its time and no others.
The output folder always holds every alert once, with its latest count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.time import MICROS_PER_HOUR
from brook.functions.txn import field_count
from brook.operators.lookup import as_of_lookup
from brook.operators.ranges import LandedRows, RangedTable, time_range
from brook.plans.fraud import ALERT_COLUMNS, alert_details, fraud_velocity
from brook.plans.lists import lost_card_records
from brook.plans.transactions import used_transactions
from brook.sources.fs import child_names
from brook.streaming.runner import run_batches
from brook.tables import ALARMED_CUSTOMERS, LOST_CARDS, TXN_LINES, read_stream_table


def _run_rules(spark: SparkSession, feed_path: str, output_path: str, checkpoint_path: str,
               rules: Callable[[DataFrame], DataFrame], at: str, span_us: int, max_files_per_trigger: int | None) -> DataFrame:
    """Keep ``rules(used lines)`` current for every range; ``at`` is the alerts' arrival column.

    The rules drop copies of a line themselves, after the one shuffle that they need anyway.
    """
    landed, output = LandedRows(spark, f"{checkpoint_path}/lines"), RangedTable(spark, output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = landed.add(batch.where(field_count() == 7).withColumn("range", time_range("arrival_ts", span_us)), batch_id)
        if touched:
            alerts = rules(used_transactions(landed.read(touched, TXN_LINES)))
            output.replace(alerts.withColumn("range", time_range(at, span_us)), touched)

    run_batches(read_stream_table(spark, feed_path, "txn_lines", max_files_per_trigger), checkpoint_path, write)
    return spark.read.parquet(output_path).drop("range")


def run_fraud_stream(spark: SparkSession, feed_path: str, alarmed_path: str, lost_path: str, output_path: str,
                     checkpoint_path: str, span_us: int = MICROS_PER_HOUR, max_files_per_trigger: int | None = None) -> DataFrame:
    """Check everything landed in ``feed_path`` under the four rules and stop; returns all alerts so far.

    The lists are read again for every micro-batch.  ``span_us`` must be whole minutes.
    """
    def rules(used: DataFrame) -> DataFrame:
        alarmed = spark.read.schema(ALARMED_CUSTOMERS).parquet(alarmed_path)
        lost = spark.read.schema(LOST_CARDS).parquet(lost_path)
        return alert_details(used, alarmed, lost).select(*ALERT_COLUMNS, "arrival_ts")

    return _run_rules(spark, feed_path, output_path, checkpoint_path, rules, "arrival_ts", span_us, max_files_per_trigger)


def run_velocity_stream(spark: SparkSession, feed_path: str, checkpoint_path: str, output_path: str,
                        span_us: int = MICROS_PER_HOUR, max_files_per_trigger: int | None = None) -> DataFrame:
    """Velocity alerts for everything landed so far: one row per customer and window, whose count grows in place."""
    return _run_rules(spark, feed_path, output_path, checkpoint_path, fraud_velocity, "window_start", span_us, max_files_per_trigger)


# ---------------------------------------------------------------- growing watch lists

_LISTED = "rule string, id string, effective_at timestamp, batch_id long"
_USED = "seq long, arrival_ts timestamp, customer_id string, card_id string, batch_id long"
_HITS = "rule string, seq long, customer_id string, card_id string, effective_at timestamp, batch_id long"
#: The field of a transaction that each rule looks up.
_RULE_FIELDS = {"alarmed_customer": "customer_id", "lost_card": "card_id"}


def _hits(used: DataFrame, listed: DataFrame) -> DataFrame:
    """Transactions with an id that was listed by the time they arrived, with its earliest listing."""
    found = [as_of_lookup(used, listed.where(F.col("rule") == rule).select(F.col("id").alias(field), "effective_at"),
                          field, "effective_at", "arrival_ts")
             .select(F.lit(rule).alias("rule"), "seq", "customer_id", "card_id", "effective_at")
             for rule, field in _RULE_FIELDS.items()]
    return found[0].unionByName(found[1])


def run_watch_lists(spark: SparkSession, feed_path: str, alarmed_path: str, lost_path: str, checkpoint_path: str,
                    output_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Check a transaction feed against two watch lists, all three growing; returns the alerts so far.

    A transaction and a listing meet in the micro-batch in which the later of them
    lands: new transactions look up all listings, new listings look up the stored
    transactions that landed before.  ``effective_at`` is null for ids that were listed before the feed began.
    The output folder gets each micro-batch's alerts; ``read_watch_list_alerts`` makes them one row
    per rule and transaction, for a listing may land after one that took effect later.
    """
    feed = used_transactions(read_stream_table(spark, feed_path, "txn_lines", max_files_per_trigger))
    alarmed = read_stream_table(spark, alarmed_path, "alarmed_customers", max_files_per_trigger)
    lost = lost_card_records(read_stream_table(spark, lost_path, "lost_cards", max_files_per_trigger))
    rows = feed.select("seq", "arrival_ts", "customer_id", "card_id")
    rows = rows.unionByName(alarmed.select(F.lit("alarmed_customer").alias("rule"), F.col("customer_id").alias("id"),
                                           F.col("listed_at").alias("effective_at")), allowMissingColumns=True)
    rows = rows.unionByName(lost.select(F.lit("lost_card").alias("rule"), F.col("card_id").alias("id"),
                                        F.col("reported_ts").alias("effective_at")), allowMissingColumns=True)

    def stored(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{checkpoint_path}/{name}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where("rule is null").select("seq", "arrival_ts", "customer_id", "card_id").write.mode("overwrite").parquet(f"{checkpoint_path}/used/batch_id={batch_id}")
        (batch.where("rule is not null and id is not null").select("rule", "id", "effective_at").distinct()
         .write.mode("overwrite").parquet(f"{checkpoint_path}/listed/batch_id={batch_id}"))
        used, listed = stored("used", _USED), stored("listed", _LISTED)
        now, before = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        hits = _hits(used.where(now), listed.where(F.col("batch_id") <= batch_id))
        if batch_id and not listed.where(now).isEmpty():
            hits = hits.unionByName(_hits(used.where(before), listed.where(now)))
        hits.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    run_batches(rows, checkpoint_path, write)
    return read_watch_list_alerts(spark, output_path)


def read_watch_list_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per rule and transaction, with the earliest listing found for it."""
    if not child_names(spark, output_path):
        return spark.createDataFrame([], _HITS).drop("batch_id")
    hits = spark.read.schema(_HITS).parquet(output_path)
    earliest = F.min(F.struct(F.col("effective_at").isNotNull().alias("dated"), "effective_at", "customer_id", "card_id"))
    return (hits.groupBy("rule", "seq").agg(earliest.alias("e"))
            .select("rule", "seq", "e.customer_id", "e.card_id", "e.effective_at"))
