"""Streaming ingest and sinks: broker strings, landing feeds, text files,
named streaming tables, exactly-once CSV and hour-bucketed rolling text."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.time import utc_hour_label, utc_text
from brook.plans.edits import edit_log_line
from brook.plans.people import _checked
from brook.sources.broker import decode_messages
from brook.sources.fs import child_names
from brook.sources.text import stream_landing_feed, stream_text_lines
from brook.streaming.runner import run_available
from brook.tables import read_stream_table


def _to_parquet(stream: DataFrame, output_path: str, checkpoint_path: str, partition_by: str | None = None):
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return run_available(writer.option("path", output_path))


def run_broker_strings(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str) -> DataFrame:
    """Decode a stored message log, read as a stream, to text strings."""
    _to_parquet(decode_messages(read_stream_table(spark, source_path, "message_log")), output_path, checkpoint_path)
    return spark.read.parquet(output_path)


def run_text_files(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str) -> DataFrame:
    """Read every text file present once as a bounded stream, which then stops."""
    _to_parquet(stream_text_lines(spark, source_path), output_path, checkpoint_path)
    return spark.read.parquet(output_path)


def run_landing_feed(spark: SparkSession, landing_path: str, arrival_times: DataFrame | None,
                     checkpoint_path: str, output_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest ``seq<TAB>line`` landing files; a restart reads each file once."""
    feed = stream_landing_feed(spark, landing_path, arrival_times, max_files_per_trigger)
    _to_parquet(feed.select("seq", "line", "arrival_ts"), output_path, checkpoint_path)
    return spark.read.parquet(output_path)


def register_stream(stream: DataFrame, name: str, columns: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """Expose a stream under ``name`` and read it back as an append stream of ``columns``."""
    stream.createOrReplaceTempView(_checked(name))
    return stream.sparkSession.table(name).select(*columns)


def run_table_from_stream(spark: SparkSession, source_path: str, name: str, checkpoint_path: str,
                          output_path: str) -> DataFrame:
    people = read_stream_table(spark, source_path, "person_names")
    _to_parquet(register_stream(people, name), output_path, checkpoint_path)
    return spark.read.parquet(output_path)


def counter_csv_lines(values: DataFrame) -> DataFrame:
    """``seq,counter_key,value,arrival_ts`` lines, arrival time in UTC with microseconds."""
    return values.select(F.concat_ws(",", F.col("seq").cast("string"), F.col("counter_key").cast("string"),
                                     F.col("value").cast("string"), utc_text(F.col("arrival_ts"))).alias("value"))


def run_csv_stream(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                   max_files_per_trigger: int | None = None):
    """Append every counter row as a CSV line; the file sink's commit log makes it exactly once."""
    values = read_stream_table(spark, source_path, "counter_feed", max_files_per_trigger)
    writer = (counter_csv_lines(values).writeStream.format("text").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    return run_available(writer)


def edit_lines_stream(edits: DataFrame) -> DataFrame:
    """Edit log lines with their hour bucket, each edit_id once."""
    once = edits.dropDuplicates(["edit_id"])
    return once.select(utc_hour_label("edit_ts").alias("bucket"), edit_log_line().alias("value"))


def run_rolling_text(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Write edit lines into one folder per hour bucket, new part files per micro-batch."""
    edits = read_stream_table(spark, source_path, "edit_events", max_files_per_trigger)
    writer = (edit_lines_stream(edits).writeStream.format("text").outputMode("append").partitionBy("bucket")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    run_available(writer)
    return spark.read.text(output_path).select("bucket", F.col("value").alias("line"))


def land_transactions_stream(spark: SparkSession, source_path: str, checkpoint_path: str, valid_path: str,
                             quarantine_path: str, max_files_per_trigger: int | None = None):
    """Land the raw feed as it arrives: valid lines typed, the rest quarantined.

    Every ``seq`` is landed once, however late its line or a copy of it comes;
    lines without a ``seq`` are all landed.
    Copies share their arrival time, so a micro-batch is only held against landed
    rows from its own span of arrival times; no streaming state is kept.  Each
    micro-batch writes its two outputs under ``batch_id=N``, overwritten if the
    batch is replayed after a failure.
    """
    from brook.plans.transactions import each_seq_once, quarantined_lines, valid_transactions

    lines = read_stream_table(spark, source_path, "txn_lines", max_files_per_trigger)

    def landed_before(path: str, batch_id: int, span) -> DataFrame | None:
        if not any(name.startswith("batch_id=") for name in child_names(spark, path)):
            return None
        rows = spark.read.schema("seq long, arrival_ts timestamp, batch_id long").parquet(path)
        return rows.where((F.col("batch_id") < batch_id) & F.col("arrival_ts").between(span["first"], span["last"])).select("seq")

    def write(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last")).first()
        once = each_seq_once(batch)
        for path in (valid_path, quarantine_path):
            landed = landed_before(path, batch_id, span)
            once = once if landed is None else once.join(landed, "seq", "left_anti")
        valid_transactions(once).write.mode("overwrite").parquet(f"{valid_path}/batch_id={batch_id}")
        quarantined_lines(once).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = (lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path)
              .foreachBatch(write))
    return run_available(writer)


def run_list_upserts(spark: SparkSession, source_path: str, name: str, checkpoint_path: str, table_path: str,
                     merge, max_files_per_trigger: int | None = None):
    """Merge listings landing in ``source_path`` into the keyed table at ``table_path``.

    ``name`` is the list's stored layout (``alarmed_customers`` or
    ``lost_cards``) and ``merge`` its merge rule (``plans.lists.merge_alarm_listings``
    or ``merge_lost_reports``).  Each micro-batch becomes the next snapshot, marked
    with its checkpoint and number; a replayed batch finds its mark and is
    skipped, so no listing is counted twice.  The table may exist before, from a
    batch job or another stream.
    """
    from brook.operators.upsert import SnapshotTable

    table = SnapshotTable(spark, table_path)
    stream = hashlib.sha256(checkpoint_path.rstrip("/").encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        mark = f"{stream}-{batch_id}"
        if not table.has_merged(mark):
            table.replace(merge(table.current(), batch), mark)

    listings = read_stream_table(spark, source_path, name, max_files_per_trigger)
    writer = listings.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path) \
        .foreachBatch(write)
    return run_available(writer)
