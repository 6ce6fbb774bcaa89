"""Page-edit jobs over ``edit_events``: log lines, editor sessions and hourly
volume.  Each ``edit_id`` is used once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.time import utc_hour_label, utc_hour_start
from brook.operators.sessions import session_reduce
from brook.tables import read_table

SESSION_GAP_US = 30 * 60 * 1_000_000


def edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit events as delivered; each job uses each ``edit_id`` once."""
    return read_table(spark, tables_dir, "edit_events")


def edit_log_line() -> Column:
    """``User: <user> | Bytes changed: <diff>``; a null diff is written as ``null``."""
    return F.concat(F.lit("User: "), F.col("user_name"), F.lit(" | Bytes changed: "),
                    F.coalesce(F.col("byte_diff").cast("string"), F.lit("null")))


def edit_feed_log(ev: DataFrame) -> DataFrame:
    return ev.dropDuplicates(["edit_id"]).select("edit_id", "edit_ts", edit_log_line().alias("line"))



def editor_sessions(ev: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Per user, sessions of edits split by more than ``gap``: count and net bytes."""
    return session_reduce(ev, ["user_name"], "edit_ts", "edit_id", gap_us,
                          [F.count(F.lit(1)).alias("edits"),
                           F.sum(F.col("byte_diff").cast("long")).alias("bytes_net")],
                          dedupe_on=["edit_id"]) \
        .select("user_name", "session_start", "session_end", "edits", "bytes_net")


def edit_hourly_volume(ev: DataFrame) -> DataFrame:
    """Per user and UTC hour: edits, bytes added and bytes removed."""
    d = F.col("byte_diff").cast("long")
    return (ev.dropDuplicates(["edit_id"]).groupBy("user_name", utc_hour_start("edit_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0).cast("long")).alias("bytes_added"),
                 F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0).cast("long")).alias("bytes_removed")))


EDIT_FEED_LOG_SQL = """
SELECT edit_id, edit_ts, 'User: ' || user_name || ' | Bytes changed: ' || COALESCE(CAST(byte_diff AS VARCHAR), 'null') AS line
FROM (SELECT DISTINCT * FROM edit_events)
"""

SINK_ROLLING_TEXT_SQL = """
SELECT strftime(edit_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       'User: ' || user_name || ' | Bytes changed: ' || COALESCE(CAST(byte_diff AS VARCHAR), 'null') AS line
FROM (SELECT DISTINCT * FROM edit_events)
"""

EDITOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM edit_events),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(edit_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_name ORDER BY edit_ts, edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, LAG(edit_ts) OVER (PARTITION BY user_name ORDER BY edit_ts, edit_id) AS prev FROM e))
SELECT user_name, MIN(edit_ts) AS session_start, MAX(edit_ts) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS edits, CAST(SUM(byte_diff) AS BIGINT) AS bytes_net
FROM s GROUP BY user_name, sid
"""

EDIT_HOURLY_VOLUME_SQL = """
SELECT user_name, date_trunc('hour', edit_ts) AS hour_start, COUNT(*) AS edits,
       CAST(COALESCE(SUM(byte_diff) FILTER (WHERE byte_diff > 0), 0) AS BIGINT) AS bytes_added,
       CAST(COALESCE(SUM(-byte_diff) FILTER (WHERE byte_diff < 0), 0) AS BIGINT) AS bytes_removed
FROM (SELECT DISTINCT * FROM edit_events) GROUP BY 1, 2
"""


def edit_feed_log_from_tables(spark, tables_dir):
    return edit_feed_log(edits(spark, tables_dir))


def editor_sessions_from_tables(spark, tables_dir):
    return editor_sessions(edits(spark, tables_dir))


def edit_hourly_volume_from_tables(spark, tables_dir):
    return edit_hourly_volume(edits(spark, tables_dir))
