"""Writing tables out as text and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.session import new_run_dir
from brook.sources.sinks import read_lines, write_delimited, write_tuple_text
from brook.tables import read_table


def sink_csv_from_tables(spark: SparkSession, tables_dir: str, sep: str = ",", line_sep: str = "\n") -> DataFrame:
    """The sales feed written as delimited text, read back as lines."""
    out = new_run_dir(spark, "sink-csv")
    write_delimited(read_table(spark, tables_dir, "profit_feed"), out, sep, line_sep)
    return read_lines(spark, out, line_sep)


def sink_tuple_text_from_tables(spark: SparkSession, tables_dir: str, writers: int | None = None) -> DataFrame:
    """The people table written as tuple lines, read back."""
    out = new_run_dir(spark, "sink-tuple-text")
    write_tuple_text(read_table(spark, tables_dir, "person_names"), out, writers)
    return read_lines(spark, out)


SINK_CSV_SQL = """
SELECT concat_ws(',', CAST(seq AS VARCHAR), COALESCE(strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), ''),
       COALESCE(sale_date, ''), COALESCE(month, ''), COALESCE(category, ''), COALESCE(product, ''),
       COALESCE(CAST(profit AS VARCHAR), '')) AS line
FROM profit_feed
"""
