"""Declared schemas of the stored feeds and lists, and their readers.

Feeds are always read with these schemas, never inferred, so a malformed
file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

ALARMED_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

LOST_CARDS = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("reported_at", T.StringType()),
    T.StructField("holder_name", T.StringType()),
    T.StructField("status", T.StringType()),
])

PROFIT_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("profit", T.IntegerType()),
])

METER_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

COUNTER_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("counter_key", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

MESSAGE_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

EDIT_EVENTS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edit_ts", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("is_minor", T.BooleanType()),
    T.StructField("comment", T.StringType()),
])

PERSON_NAMES = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

PERSON_PLACES = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("location", T.StringType()),
])

SCHEMAS = {
    "txn_lines": TXN_LINES,
    "alarmed_customers": ALARMED_CUSTOMERS,
    "lost_cards": LOST_CARDS,
    "profit_feed": PROFIT_FEED,
    "meter_ticks": METER_TICKS,
    "counter_feed": COUNTER_FEED,
    "message_log": MESSAGE_LOG,
    "edit_events": EDIT_EVENTS,
    "person_names": PERSON_NAMES,
    "person_places": PERSON_PLACES,
}

# The column(s) that identify one delivery; rows equal in them are copies.
DELIVERY_KEYS = {
    "txn_lines": ["seq"],
    "profit_feed": ["seq"],
    "meter_ticks": ["seq"],
    "counter_feed": ["seq"],
    "message_log": ["topic", "partition", "offset"],
    "edit_events": ["edit_id"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """The file stream source lists folders; a single stored file is read
    through a one-name glob of its folder."""
    if path.rstrip("/").endswith(".parquet"):
        head, _, tail = path.rstrip("/").rpartition("/")
        return f"{head}/{{{tail}}}"
    return path


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or one file) of Parquet parts of a stored feed as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def once_per_delivery(df: DataFrame, name: str) -> DataFrame:
    """Keep one row per delivery of a feed (copies are equal in every column)."""
    return df.dropDuplicates(DELIVERY_KEYS[name])
