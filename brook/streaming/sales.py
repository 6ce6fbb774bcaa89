"""Sales jobs on a live feed: running aggregates, count triggers and arrival windows.

Every job gives what its batch form gives over all rows landed so far, whatever
their order, their micro-batches and the stops in between.  Landed rows and small
totals are kept by range (see ``brook.operators.ranges``) under the checkpoint
folder.  A row that lands behind later ones makes the job write its own range
and the later ones again; usually that is only the newest range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.time import MICROS_PER_HOUR
from brook.operators.ranges import LandedRows, RangedTable, seq_range, time_range
from brook.operators.running import Measure, range_totals, running_from_totals
from brook.operators.sessions import session_reduce
from brook.plans.sales import ROWS_PER_BUCKET, first_row, profit_count, profit_sum
from brook.streaming.runner import run_batches
from brook.tables import PROFIT_FEED, read_stream_table


def _run_running(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                 measures: dict[str, list[Measure]], result, rows_per_range: int, max_files_per_trigger: int | None) -> DataFrame:
    """Keep ``result(rows)`` current, where ``rows`` are all sales with their running ``measures`` by key."""
    landed, output = LandedRows(spark, f"{checkpoint_path}/rows"), RangedTable(spark, output_path)
    totals = {key: RangedTable(spark, f"{checkpoint_path}/totals-{key}") for key in measures}

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = landed.add(batch.withColumn("range", seq_range(rows_per_range)), batch_id)
        if not touched:
            return
        later = [n for n in landed.ranges() if n >= touched[0]]
        rows = landed.once(later, PROFIT_FEED)
        for key, wanted in measures.items():
            sums = range_totals(landed.once(touched, PROFIT_FEED), [key], wanted)
            totals[key].replace(sums, touched)
            rows = running_from_totals(rows, totals[key].read(totals[key].ranges(), sums.schema), [key], ["seq"], wanted)
        output.replace(result(rows), later)

    run_batches(read_stream_table(spark, source_path, "profit_feed", max_files_per_trigger), checkpoint_path, write)
    return spark.read.parquet(output_path).drop("range")


def run_running_avg(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                    rows_per_range: int = ROWS_PER_BUCKET, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running average profit per month label; per label and range, one sum and one count are kept."""
    average = F.when(F.col("profit_count") > 0, F.col("profit_sum").cast("double") / F.col("profit_count").cast("double"))
    return _run_running(spark, source_path, checkpoint_path, output_path, {"month": [profit_sum(), profit_count()]},
                        lambda rows: rows.select("seq", "month", average.alias("avg_profit"), "range"),
                        rows_per_range, max_files_per_trigger)


def run_sales_running(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                      rows_per_range: int = ROWS_PER_BUCKET, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every running aggregate of each sale in one table: per month label the total, count, least
    and greatest profit and the sales that hold them, per category the total and count."""
    sold = F.col("profit").isNotNull()
    by_month = [first_row(), Measure("running_sum", "sum", F.col("profit").cast("long")), profit_count(),
                Measure("least", "min", F.when(sold, F.struct("profit", "seq"))),
                Measure("greatest", "max", F.when(sold, F.struct("profit", (-F.col("seq")).alias("earlier"))))]
    by_category = [Measure("category_sum", "sum", F.col("profit").cast("long")), Measure("category_count", "count", F.col("profit"))]

    def result(rows: DataFrame) -> DataFrame:
        return rows.select(
            "seq", "month", "category", F.col("_first.category").alias("first_category"),
            F.col("_first.product").alias("first_product"), "running_sum", "profit_count",
            F.col("least.profit").alias("running_min"), F.col("greatest.profit").alias("running_max"),
            F.col("least.seq").alias("min_seq"), (-F.col("greatest.earlier")).alias("max_seq"),
            F.coalesce("category_sum", F.lit(0).cast("long")).alias("category_sum"), "category_count", "range")

    return _run_running(spark, source_path, checkpoint_path, output_path, {"month": by_month, "category": by_category},
                        result, rows_per_range, max_files_per_trigger)


def run_sales_count_triggers(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str, every: int = 5,
                             rows_per_range: int = ROWS_PER_BUCKET, max_files_per_trigger: int | None = None) -> DataFrame:
    """At each month label's ``every``-th sale, its totals so far and the profit of its last two sales."""
    before = Measure("before", "prev", F.struct("seq", "profit"))
    earlier = F.col("before.profit").cast("long")

    def result(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("row_count") % every == 0).select(
            "month", (F.col("row_count") / every).cast("long").alias("fire_no"), F.col("seq").alias("fire_seq"),
            F.col("_first.category").alias("category"), F.col("_first.product").alias("product"), "profit_sum", "row_count",
            F.coalesce(F.col("profit") + earlier, F.col("profit").cast("long"), earlier).alias("last_two_sum"), "range")

    return _run_running(spark, source_path, checkpoint_path, output_path,
                        {"month": [first_row(), profit_sum(), Measure("row_count", "count", F.lit(1)), before]},
                        result, rows_per_range, max_files_per_trigger)


# ---------------------------------------------------------------- windows

#: The folder of windows that reach over the border between two ranges.
CROSSING = -1
_WINDOW = (
    "kind string, month string, window_start timestamp, window_end timestamp, "
    "first struct<seq: long, category: string, product: string>, profit_sum long, row_count long, crossing boolean")


def _summed() -> list[Column]:
    return [F.min("first").alias("first"), F.sum("profit_sum").alias("profit_sum"), F.sum("row_count").alias("row_count")]


def windows_by_range(rows: DataFrame, size: str, slide_size: str, slide: str, gap_us: int, span_us: int) -> DataFrame:
    """What the rows of each range add to every window; ``crossing`` marks windows
    to which the range before or after may add something too."""
    reduced = [F.min(F.struct("seq", "category", "product")).alias("first"), F.sum(F.col("profit").cast("long")).alias("profit_sum"),
               F.count(F.lit(1)).alias("row_count")]
    parts = [rows.groupBy("range", "month", window.alias("w")).agg(*reduced)
             .select("range", F.lit(kind).alias("kind"), "month", F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), "first", "profit_sum", "row_count")
             for kind, window in (("tumbling", F.window("arrival_ts", size)), ("sliding", F.window("arrival_ts", slide_size, slide)))]
    sessions = session_reduce(rows, ["range", "month"], "arrival_ts", "seq", gap_us, reduced, bucket_us=60_000_000)
    parts.append(sessions.withColumnsRenamed({"session_start": "window_start", "session_end": "window_end"})
                 .withColumn("kind", F.lit("session")))
    start, end = F.unix_micros("window_start"), F.unix_micros("window_end")
    low, high = F.col("range") * span_us, (F.col("range") + 1) * span_us
    crossing = F.when(F.col("kind") == "session", (start - gap_us < low) | (end >= high)).otherwise((start < low) | (end > high))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("crossing", crossing)


def joined_windows(parts: DataFrame) -> DataFrame:
    """Whole windows from what several ranges add to them; sessions no more than a gap apart become one."""
    fixed = parts.where("kind <> 'session'").groupBy("kind", "month", "window_start", "window_end").agg(*_summed())
    in_time = Window.partitionBy("month").orderBy("window_start")
    opens = F.coalesce(F.col("window_start") > F.lag("window_end").over(in_time), F.lit(False))
    sessions = (parts.where("kind = 'session'").withColumn("opens", opens.cast("int"))
                .withColumn("no", F.sum("opens").over(in_time)).groupBy("kind", "month", "no")
                .agg(F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"), *_summed()).drop("no"))
    return fixed.unionByName(sessions)


def run_sales_windows(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str,
                      size: str = "5 seconds", slide_size: str = "2 seconds", slide: str = "1 second", gap_us: int = 1_000_000,
                      span_us: int = MICROS_PER_HOUR, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales per month label reduced in tumbling, sliding and session windows of arrival time.

    Rows are kept by arrival ranges of ``span_us``, a multiple of ``size``.  Windows inside a
    range follow from its rows.  The few at a border are put together from both sides
    and kept in a folder of their own, so a session may last any number of ranges.
    """
    landed, parts = LandedRows(spark, f"{checkpoint_path}/rows"), RangedTable(spark, f"{checkpoint_path}/windows")
    output = RangedTable(spark, output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = landed.add(batch.withColumn("range", time_range("arrival_ts", span_us)), batch_id)
        if not touched:
            return
        rows = landed.once(touched, PROFIT_FEED)
        parts.replace(windows_by_range(rows, size, slide_size, slide, gap_us, span_us), touched)
        inner = parts.read(touched, _WINDOW).where("not crossing").drop("crossing")
        crossing = joined_windows(parts.read(parts.ranges(), _WINDOW).where("crossing")).withColumn("range", F.lit(CROSSING).cast("long"))
        output.replace(inner.unionByName(crossing).select(
            "kind", "month", "window_start", "window_end", F.col("first.category").alias("category"),
            F.col("first.product").alias("product"), "profit_sum", "row_count", "range"), [*touched, CROSSING])

    run_batches(read_stream_table(spark, source_path, "profit_feed", max_files_per_trigger), checkpoint_path, write)
    return spark.read.parquet(output_path).drop("range")
