"""Keyed batch sums on a live counter feed: the sum of every ten values of a key, then a new start.

A key's state is the number of its rows and the sum of its open group, kept at the
end of every range of ``seq`` (see ``brook.operators.ranges``).  A value that lands
late makes the job start again from the state before its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.operators.counts import with_row_number
from brook.operators.ranges import LandedRows, RangedTable, seq_range
from brook.plans.sales import ROWS_PER_BUCKET
from brook.streaming.runner import run_batches
from brook.tables import COUNTER_FEED, read_stream_table

_STATE = "counter_key long, row_count long, open_sum long"


def batch_sums_from(rows: DataFrame, before: DataFrame, size: int) -> DataFrame:
    """What each range adds to each group of ``size`` values, and the group's sum and
    number of values by then; ``before`` is every key's state ahead of the first range."""
    numbered = with_row_number(rows, ["counter_key"], ["seq"], F.col("range"))
    placed = numbered.join(before, "counter_key", "left").withColumn("rn", F.col("rn") + F.coalesce("row_count", F.lit(0)))
    added = (placed.groupBy("counter_key", F.floor((F.col("rn") - 1) / size).alias("group"), "range")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.max("seq").alias("last_seq")))
    started = before.where(F.col("row_count") % size > 0).select(
        "counter_key", F.floor(F.col("row_count") / size).alias("group"), F.lit(None).cast("long").alias("range"),
        (F.col("row_count") % size).alias("n"), F.col("open_sum").alias("total"), F.lit(None).cast("long").alias("last_seq"))
    so_far = Window.partitionBy("counter_key", "group").orderBy(F.col("range").asc_nulls_first())
    return (added.unionByName(started).withColumn("n", F.sum("n").over(so_far))
            .withColumn("total", F.sum("total").over(so_far)).where("range is not null"))


def run_count_batch_sum(spark: SparkSession, source_path: str, checkpoint_path: str, output_path: str, size: int = 10,
                        rows_per_range: int = ROWS_PER_BUCKET, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sum of every ``size`` values per counter key in ``seq`` order, over all rows landed so far."""
    landed, states = LandedRows(spark, f"{checkpoint_path}/rows"), RangedTable(spark, f"{checkpoint_path}/states")
    groups, output = RangedTable(spark, f"{checkpoint_path}/groups"), RangedTable(spark, output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = landed.add(batch.withColumn("range", seq_range(rows_per_range)), batch_id)
        if not touched:
            return
        later = [n for n in landed.ranges() if n >= touched[0]]
        earlier = states.read([n for n in states.ranges() if n < touched[0]], _STATE)
        before = earlier.groupBy("counter_key").agg(F.max_by(F.struct("row_count", "open_sum"), "range").alias("s")).select("counter_key", "s.*")
        sums = batch_sums_from(landed.once(later, COUNTER_FEED), before, size)
        groups.replace(sums, later)
        sums = groups.read(later, sums.schema)
        last = sums.groupBy("counter_key", "range").agg(F.max(F.struct("group", "n", "total")).alias("g"))
        states.replace(last.select("counter_key", (F.col("g.group") * size + F.col("g.n")).alias("row_count"),
                                   F.when(F.col("g.n") < size, F.col("g.total")).otherwise(0).alias("open_sum"), "range"), later)
        output.replace(sums.where(F.col("n") == size).select(
            "counter_key", (F.col("group") + 1).alias("batch_no"), "last_seq", F.col("total").alias("value_sum"), "range"), later)

    run_batches(read_stream_table(spark, source_path, "counter_feed", max_files_per_trigger), checkpoint_path, write)
    return spark.read.parquet(output_path).drop("range")
