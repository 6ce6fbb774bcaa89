"""Running streaming queries over bounded input, and per-batch changelog sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, then stop; failures raise."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_batches(stream: DataFrame, checkpoint_path: str, write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand every available micro-batch to ``write(batch, batch_id)``, then stop.

    The query's progress lies under ``checkpoint_path/query``, so that a job can
    keep its own tables beside it.
    """
    return run_available(stream.writeStream.option("checkpointLocation", f"{checkpoint_path}/query").foreachBatch(write))


def changelog_batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``batch_id=N``.

    Replaying a batch after a failure overwrites the same folder, so every
    batch lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_changelog_latest(spark: SparkSession, path: str, schema: T.StructType,
                          keys: list[str]) -> DataFrame:
    """The current table of an update-mode changelog: the latest row per key."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    cols = [f.name for f in schema.fields]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_row"))
    return latest.select("_row.*")
