"""Event-time windows over a live meter feed.

A window closes once the watermark, the greatest event time seen before, is at or
past its end; a reading for a closed window is late and goes to a second output.  The
watermark follows arrival times, not the order in which files land: readings
are kept by arrival ranges (see ``brook.operators.ranges``) with each range's greatest
event time, so readings that land behind later ones are judged as if in order,
and the later ranges are judged again.

``per_reading`` moves the watermark with every reading, which equals the batch job.
Without it the watermark stands still within a range, as that of a stream
does within a micro-batch that holds one arrival period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.time import MICROS_PER_HOUR, epoch_ms_to_ts, floor_div
from brook.operators.ranges import LandedRows, RangedTable, time_range
from brook.plans.meters import with_watermark
from brook.streaming.runner import run_batches
from brook.tables import METER_TICKS, read_stream_table

_LATEST = "latest_ms long"
_SUMS = "window_ms long, value_sum long, row_count long, crossing boolean"
#: The folder of windows that hold readings of several ranges.
CROSSING = -1


def run_event_windows(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str, late_path: str | None = None,
                      size_ms: int = 5_000, span_us: int = 6 * MICROS_PER_HOUR, per_reading: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sum and count of all meters' readings per tumbling event-time window; late ones go to ``late_path``.

    Returns the windows over all readings landed so far, open ones included.
    """
    landed, latest = LandedRows(spark, f"{checkpoint_path}/readings"), RangedTable(spark, f"{checkpoint_path}/latest")
    sums, output = RangedTable(spark, f"{checkpoint_path}/sums"), RangedTable(spark, output_path)
    late = RangedTable(spark, late_path or f"{checkpoint_path}/late")
    window_ms = floor_div(F.col("epoch_ms"), size_ms) * size_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = landed.add(batch.withColumn("range", time_range("arrival_ts", span_us)), batch_id)
        if not touched:
            return
        latest.replace(landed.read(touched, METER_TICKS).groupBy("range").agg(F.max("epoch_ms").alias("latest_ms")), touched)
        later = [n for n in landed.ranges() if n >= touched[0]]
        in_order = Window.partitionBy(F.lit(0)).orderBy("range")  # one row per range
        marks = latest.read(latest.ranges(), _LATEST).select(
            "range", F.max("latest_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("mark_ms"),
            F.max("latest_ms").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("next_mark_ms"))
        readings = landed.once(later, METER_TICKS)
        if per_reading:
            readings = with_watermark(readings).withColumn("met_ms", F.unix_millis("watermark")).drop("event_ts", "watermark")
        else:
            readings = readings.withColumn("met_ms", F.lit(None).cast("long"))
        judged = readings.join(marks, "range").withColumn("window_ms", window_ms)
        judged = judged.withColumn("late", F.coalesce(F.col("window_ms") + size_ms <= F.greatest("met_ms", "mark_ms"), F.lit(False)))
        late.replace(judged.where("late").select("seq", "meter_id", epoch_ms_to_ts("epoch_ms").alias("event_ts"),
                                                 epoch_ms_to_ts("window_ms").alias("window_start"), "range"), later)
        # another range can only add to a window that is still open at the border between them
        shared = F.coalesce(F.col("mark_ms") >= F.col("window_ms"), F.lit(False)) | (F.col("window_ms") + size_ms > F.col("next_mark_ms"))
        sums.replace(judged.where("not late").groupBy("range", "window_ms").agg(
            F.sum(F.col("value").cast("long")).alias("value_sum"), F.count(F.lit(1)).alias("row_count"),
            F.max(shared).alias("crossing")), later)
        inner = sums.read(later, _SUMS).where("not crossing")
        crossing = (sums.read(sums.ranges(), _SUMS).where("crossing").groupBy("window_ms")
                    .agg(F.sum("value_sum").alias("value_sum"), F.sum("row_count").alias("row_count"))
                    .withColumn("range", F.lit(CROSSING).cast("long")))
        output.replace(inner.drop("crossing").unionByName(crossing).select(
            epoch_ms_to_ts("window_ms").alias("window_start"), epoch_ms_to_ts(F.col("window_ms") + size_ms).alias("window_end"),
            "value_sum", "row_count", "range"), [*later, CROSSING])

    run_batches(read_stream_table(spark, source_path, "meter_ticks", max_files_per_trigger), checkpoint_path, write)
    return spark.read.parquet(output_path).drop("range")
