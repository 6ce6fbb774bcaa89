"""Stored tables replayed through the streaming jobs.

Each function reads a stored table as a stream, runs the streaming job to
the end of the available input with a fresh checkpoint and output folder
under the session's shared folder (``spark.checkpoint.dir``), and returns
the job's final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.functions.time import MICROS_PER_DAY
from brook.plans.fraud import ALERT_COLUMNS
from brook.session import new_run_dir
from brook.streaming import counters, counting, feeds, fraud, meters, sales
from brook.tables import table_path


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/checkpoint", f"{run}/output"


def stream_broker_strings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "broker-strings")
    return feeds.run_broker_strings(spark, table_path(tables_dir, "message_log"), ck, out)


def stream_line_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "line-count")
    return counting.run_line_count(spark, table_path(tables_dir, "message_log"), ck, out)


def stream_word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "word-count")
    return counting.run_word_count(spark, table_path(tables_dir, "message_log"), ck, out)


def word_count_windowed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "windowed-word-count")
    return counting.run_windowed_word_count(spark, table_path(tables_dir, "message_log"), ck, out)


def table_from_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "table-from-stream")
    return feeds.run_table_from_stream(spark, table_path(tables_dir, "person_names"), "person_stream", ck, out)


def sink_rolling_text_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "rolling-text")
    return feeds.run_rolling_text(spark, table_path(tables_dir, "edit_events"), ck, out)


def count_batch_sum_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "count-batch-sum")
    return counters.run_count_batch_sum(spark, table_path(tables_dir, "counter_feed"), ck, out)


def running_avg_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "running-avg")
    return sales.run_running_avg(spark, table_path(tables_dir, "profit_feed"), ck, out)


def sales_running_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "sales-running")
    return sales.run_sales_running(spark, table_path(tables_dir, "profit_feed"), ck, out)


def sales_count_triggers_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "sales-count-triggers")
    return sales.run_sales_count_triggers(spark, table_path(tables_dir, "profit_feed"), ck, out)


def sales_windows_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed in arrival ranges of 30 days, as the stored feed spans months and lands at once."""
    ck, out = _dirs(spark, "sales-windows")
    return sales.run_sales_windows(spark, table_path(tables_dir, "profit_feed"), ck, out, span_us=30 * MICROS_PER_DAY)


def meter_event_windows_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "event-windows")
    return meters.run_event_windows(spark, table_path(tables_dir, "meter_ticks"), ck, out)


def fraud_alerts_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed in arrival ranges of a day."""
    ck, out = _dirs(spark, "fraud-alerts")
    return fraud.run_fraud_stream(spark, table_path(tables_dir, "txn_lines"), table_path(tables_dir, "alarmed_customers"),
                                  table_path(tables_dir, "lost_cards"), out, ck, span_us=MICROS_PER_DAY).select(ALERT_COLUMNS)


def fraud_watch_lists_live_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "watch-lists")
    return fraud.run_watch_lists(spark, table_path(tables_dir, "txn_lines"), table_path(tables_dir, "alarmed_customers"),
                                 table_path(tables_dir, "lost_cards"), ck, out)
