"""Meter-reading jobs: event time, the ascending watermark, late readings and
event-time or arrival-time windows over ``meter_ticks``.

Event time is ``epoch_ms``; arrival order is ``arrival_ts`` then ``seq``.
The *watermark* a reading meets is the greatest event time among readings
that arrived before it, as an ascending-timestamp watermark would track it.
A window closes once the watermark is at or past its end; a reading for a
closed window is *late* and dropped by the event-time window jobs.

The watermark is a running maximum over all readings in arrival order.  It
is computed with the bucketed running aggregate over arrival-time buckets,
so the only unpartitioned step runs over one summary row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.time import epoch_ms_to_ts, utc_hour_start
from brook.operators.running import Measure, running_aggregate, time_bucket
from brook.tables import read_table

ARRIVAL_BUCKET_US = 60_000_000


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter readings as delivered; each job uses each ``seq`` once."""
    return read_table(spark, tables_dir, "meter_ticks")


def with_watermark(readings: DataFrame, bucket_us: int = ARRIVAL_BUCKET_US) -> DataFrame:
    """Add ``event_ts`` and ``watermark`` (null for the first reading)."""
    r = readings.withColumn("event_ts", epoch_ms_to_ts("epoch_ms"))
    return running_aggregate(r, [], ["arrival_ts", "seq"], time_bucket("arrival_ts", bucket_us),
                             [Measure("watermark", "max", F.col("event_ts"), inclusive=False)],
                             dedupe_on=["seq"])


def watermark_ascending(readings: DataFrame) -> DataFrame:
    return with_watermark(readings).select("seq", "event_ts", "watermark")


def _window_start_ms(size_ms: int):
    return F.col("epoch_ms") - F.pmod(F.col("epoch_ms"), F.lit(size_ms).cast("long"))


def with_lateness(readings: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Add ``window_start`` (tumbling, event time) and ``is_late``."""
    w = with_watermark(readings)
    start_ms = _window_start_ms(size_ms)
    end_ts = epoch_ms_to_ts(start_ms + size_ms)
    return (w.withColumn("window_start", epoch_ms_to_ts(start_ms))
            .withColumn("is_late", F.coalesce(end_ts <= F.col("watermark"), F.lit(False))))


def late_rows_dropped(readings: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Readings whose event-time window had closed before they arrived (a side output)."""
    return with_lateness(readings, size_ms).where("is_late").select("seq", "meter_id", "event_ts", "window_start")


def late_tick_share_hourly(readings: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Per UTC arrival hour: readings, late readings and their share."""
    lat = with_lateness(readings, size_ms)
    return (lat.groupBy(utc_hour_start("arrival_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_late"), 1)).alias("late_rows"))
            .withColumn("late_share", F.col("late_rows").cast("double") / F.col("rows").cast("double")))


def window_tumbling_all_event(readings: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Sum of all readings per tumbling event-time window, late readings dropped."""
    return event_windows_with_late_output(readings, size_ms)[0]


def event_windows_with_late_output(readings: DataFrame, size_ms: int = 5_000) -> tuple[DataFrame, DataFrame]:
    """Tumbling event-time window sums and, as a side output, the readings they dropped.

    Both come from one lateness computation, so every reading is in exactly
    one of the two: counted in its window, or listed as late.
    """
    lat = with_lateness(readings, size_ms)
    kept = lat.where(~F.col("is_late"))
    sums = (kept.groupBy("window_start")
            .agg(F.sum(F.col("value").cast("long")).alias("value_sum"), F.count(F.lit(1)).alias("row_count"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
                    .alias("window_end"), "value_sum", "row_count"))
    late = lat.where("is_late").select("seq", "meter_id", "event_ts", "window_start")
    return sums, late


def window_sliding_all_event(readings: DataFrame, size: str = "4 seconds", slide: str = "2 seconds") -> DataFrame:
    """Sum of all readings per sliding event-time window; lateness judged per window."""
    w = with_watermark(readings)
    expanded = w.withColumn("w", F.window("event_ts", size, slide))
    kept = expanded.where(F.col("watermark").isNull() | (F.col("w.end") > F.col("watermark")))
    return (kept.groupBy("w")
            .agg(F.sum(F.col("value").cast("long")).alias("value_sum"), F.count(F.lit(1)).alias("row_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "value_sum", "row_count"))


def window_tumbling_all_arrival(readings: DataFrame, size: str = "3 seconds") -> DataFrame:
    """Sum of all readings per tumbling arrival-time window; nothing is late."""
    return (readings.dropDuplicates(["seq"]).groupBy(F.window("arrival_ts", size).alias("w"))
            .agg(F.sum(F.col("value").cast("long")).alias("value_sum"), F.count(F.lit(1)).alias("row_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "value_sum", "row_count"))


def meter_minute_stats(readings: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per meter and event-time window: count, min, max and mean of non-null values."""
    return (readings.dropDuplicates(["seq"])
            .groupBy("meter_id", F.window(epoch_ms_to_ts("epoch_ms"), size).alias("w"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value"))
            .select("meter_id", F.col("w.start").alias("window_start"), "row_count", "min_value",
                    "max_value", "avg_value"))


_WM = """(SELECT *, make_timestamp(epoch_ms * 1000) AS event_ts,
         MAX(make_timestamp(epoch_ms * 1000)) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
         FROM (SELECT DISTINCT * FROM meter_ticks))"""

WATERMARK_ASCENDING_SQL = f"SELECT seq, event_ts, watermark FROM {_WM}"

_LATE = f"""(SELECT *, make_timestamp((epoch_ms - epoch_ms % 5000) * 1000) AS window_start,
             COALESCE(make_timestamp((epoch_ms - epoch_ms % 5000 + 5000) * 1000) <= watermark, false) AS is_late
             FROM {_WM})"""

LATE_ROWS_DROPPED_SQL = f"SELECT seq, meter_id, event_ts, window_start FROM {_LATE} WHERE is_late"

LATE_TICK_SHARE_HOURLY_SQL = f"""
SELECT date_trunc('hour', arrival_ts) AS hour_start, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_late) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE is_late) AS DOUBLE) / COUNT(*) AS late_share
FROM {_LATE} GROUP BY 1
"""

WINDOW_TUMBLING_ALL_EVENT_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, CAST(SUM(value) AS BIGINT) AS value_sum,
       COUNT(*) AS row_count
FROM {_LATE} WHERE NOT is_late GROUP BY window_start
"""

WINDOW_SLIDING_ALL_EVENT_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum, COUNT(*) AS row_count
FROM (SELECT w.*, (epoch_ms - epoch_ms % 2000) - k * 2000 AS ws FROM {_WM} w, range(0, 2) r(k))
WHERE watermark IS NULL OR make_timestamp((ws + 4000) * 1000) > watermark
GROUP BY ws
"""

WINDOW_TUMBLING_ALL_ARRIVAL_SQL = """
SELECT make_timestamp(w * 3000000) AS window_start, make_timestamp((w + 1) * 3000000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum, COUNT(*) AS row_count
FROM (SELECT *, epoch_us(arrival_ts) // 3000000 AS w FROM (SELECT DISTINCT * FROM meter_ticks)) GROUP BY w
"""

EVENT_WINDOWS_BY_PERIOD_SQL = """
WITH t AS (SELECT DISTINCT * FROM meter_ticks),
b AS (SELECT epoch_us(arrival_ts) // 21600000000 AS period, MAX(epoch_ms) AS latest FROM t GROUP BY 1),
m AS (SELECT period, MAX(latest) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum, COUNT(*) AS row_count
FROM (SELECT *, epoch_ms - epoch_ms % 5000 AS ws FROM t JOIN m ON epoch_us(t.arrival_ts) // 21600000000 = m.period)
WHERE mark IS NULL OR ws + 5000 > mark GROUP BY ws
"""

METER_MINUTE_STATS_SQL = """
SELECT meter_id, make_timestamp((epoch_ms - epoch_ms % 60000) * 1000) AS window_start, COUNT(*) AS row_count,
       MIN(value) AS min_value, MAX(value) AS max_value, AVG(value) AS avg_value
FROM (SELECT DISTINCT * FROM meter_ticks) GROUP BY 1, 2
"""


def watermark_ascending_from_tables(spark, tables_dir):
    return watermark_ascending(ticks(spark, tables_dir))


def late_rows_dropped_from_tables(spark, tables_dir):
    return late_rows_dropped(ticks(spark, tables_dir))


def late_tick_share_hourly_from_tables(spark, tables_dir):
    return late_tick_share_hourly(ticks(spark, tables_dir))


def window_tumbling_all_event_from_tables(spark, tables_dir):
    return window_tumbling_all_event(ticks(spark, tables_dir))


def window_sliding_all_event_from_tables(spark, tables_dir):
    return window_sliding_all_event(ticks(spark, tables_dir))


def window_tumbling_all_arrival_from_tables(spark, tables_dir):
    return window_tumbling_all_arrival(ticks(spark, tables_dir))


def meter_minute_stats_from_tables(spark, tables_dir):
    return meter_minute_stats(ticks(spark, tables_dir))
