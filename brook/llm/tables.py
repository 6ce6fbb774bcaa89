"""Reading the text tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.session import new_run_dir
from brook.tables import table_path


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled_texts(texts: DataFrame, rows: int, most: int) -> list[str]:
    """About twice ``most`` distinct texts of ``texts`` (``text``, ``rows`` of them) by their hash, and of these the
    first ``most``.  Only the few that pass the hash travel, however large the table."""
    every = max(rows // (2 * most), 1)
    few = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).distinct()
    return [row.text for row in few.orderBy(F.xxhash64("text"), "text").limit(most).collect()]
