"""Watch lists and keyed merges: the current alarm list, the current lost-card
list, lost-card records, and the sales table merged by sequence number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.functions.time import parse_utc_seconds
from brook.operators.upsert import SnapshotTable, insert_new_keys, latest_wins, read_keyed
from brook.session import new_run_dir
from brook.tables import read_table


def lost_card_records(lost: DataFrame) -> DataFrame:
    """Lost-card rows as records with the report time parsed as UTC (null if malformed)."""
    return lost.select("card_id", parse_utc_seconds("reported_at").alias("reported_ts"), "holder_name", "status")


def merge_alarm_listings(current: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Upsert listings: per customer the latest listing wins (null time is earliest;
    ties by account_id, then reason, nulls lowest); ``listings`` counts them."""
    return latest_wins(current, listings, ["customer_id"], ["listed_at", "account_id", "reason"], [],
                       "listings").select("customer_id", "account_id", "listed_at", "reason", "listings")


def merge_lost_reports(current: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Upsert reports: per card the latest report wins (ties by status, then holder);
    ``reports`` counts them."""
    return latest_wins(current, reports, ["card_id"], ["reported_at", "status", "holder_name"], [],
                       "reports").select("card_id", "reported_at", "holder_name", "status", "reports")


def upsert_list(spark: SparkSession, table_path: str, updates: DataFrame, merge) -> DataFrame:
    """Merge a batch into the snapshot table at ``table_path``; returns the new snapshot."""
    table = SnapshotTable(spark, table_path)
    return table.replace(merge(table.current(), updates))


def merge_sales(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a sales batch into the table keyed by ``seq``; a redelivered batch is a no-op."""
    insert_new_keys(spark, table_path, batch, ["seq"])
    return read_keyed(spark, table_path)


ALARM_LIST_UPSERT_SQL = """
SELECT customer_id, b.account_id, b.listed_at, b.reason, n AS listings
FROM (SELECT customer_id, MAX({'l': listed_at IS NOT NULL, 'listed_at': listed_at, 'a': account_id IS NOT NULL,
                               'account_id': account_id, 'r': reason IS NOT NULL, 'reason': reason}) AS b,
             COUNT(*) AS n
      FROM alarmed_customers GROUP BY customer_id)
"""

LOST_CARD_UPSERT_SQL = """
SELECT card_id, b.reported_at, b.holder_name, b.status, n AS reports
FROM (SELECT card_id, MAX({'reported_at': reported_at, 's': status IS NOT NULL, 'status': status,
                           'h': holder_name IS NOT NULL, 'holder_name': holder_name}) AS b,
             COUNT(*) AS n
      FROM lost_cards GROUP BY card_id)
"""

LOST_CARD_RECORDS_SQL = r"""
SELECT card_id, CASE WHEN regexp_full_match(reported_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN CAST(try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS reported_ts,
       holder_name, status
FROM lost_cards
"""

PROFIT_FEED_MERGE_SQL = "SELECT DISTINCT seq, arrival_ts, sale_date, month, category, product, profit FROM profit_feed"


def lost_card_records_from_tables(spark, tables_dir):
    return lost_card_records(read_table(spark, tables_dir, "lost_cards"))


def alarm_list_upsert_from_tables(spark, tables_dir):
    path = new_run_dir(spark, "alarm-list")
    return upsert_list(spark, path, read_table(spark, tables_dir, "alarmed_customers"), merge_alarm_listings)


def lost_card_upsert_from_tables(spark, tables_dir):
    path = new_run_dir(spark, "lost-cards")
    return upsert_list(spark, path, read_table(spark, tables_dir, "lost_cards"), merge_lost_reports)


def profit_feed_merge_from_tables(spark, tables_dir):
    path = new_run_dir(spark, "sales-by-seq")
    batch = read_table(spark, tables_dir, "profit_feed")
    merge_sales(spark, path, batch)
    return merge_sales(spark, path, batch)
