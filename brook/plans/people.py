"""People and places: the id join family, replicated lookups and the table API.

``person_names`` (left: person_id, name, age) and ``person_places`` (right:
person_id, location) are joined on ``person_id``.  Ids repeat on both sides,
so every matching pair is one row; null ids never match.  Outer joins mark
the missing side with ``has_person`` / ``has_place``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import tuple_text
from brook.operators.joins import assert_join_strategy, keyed_join
from brook.operators.lookup import semi_lookup
from brook.tables import PERSON_NAMES, PERSON_PLACES, read_table


def people(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "person_names"), read_table(spark, tables_dir, "person_places")


def join_people(names: DataFrame, places: DataFrame, how: str, strategy: str = "auto") -> DataFrame:
    """People joined to places with the given join type and strategy request."""
    j = keyed_join(names.select("person_id", "name"), places, "person_id", how, strategy)
    cols = [F.col("person_id"), F.col("name"), F.col("location")]
    if how == "inner":
        return j.select(*cols)
    if how == "left":
        return j.select(*cols, F.col("_has_right").alias("has_place"))
    if how == "right":
        return j.select(*cols, F.col("_has_left").alias("has_person"))
    return j.select(*cols, F.col("_has_left").alias("has_person"), F.col("_has_right").alias("has_place"))


def lookup_places(names: DataFrame, places: DataFrame) -> DataFrame:
    """People whose id appears on the (replicated) places list; rows kept unchanged."""
    return semi_lookup(names, places, "person_id", "person_id", replicate=True).select("person_id", "name", "age")


def write_delimited_join(joined: DataFrame, path: str, sep: str = ",") -> None:
    """Write join rows as delimited text lines (null as an empty field)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in joined.columns])
    joined.select(line.alias("value")).write.mode("overwrite").text(path)


def run_join(spark: SparkSession, names_path: str, places_path: str, output_path: str, how: str = "right",
             strategy: str = "sort_merge") -> None:
    """Command-line job: read both inputs with declared schemas, join, write text."""
    names = spark.read.schema(PERSON_NAMES).parquet(names_path)
    places = spark.read.schema(PERSON_PLACES).parquet(places_path)
    joined = join_people(names, places, how, strategy)
    write_delimited_join(joined, output_path)
    expected = EXPECTED_OPERATOR.get(strategy)
    if expected:
        assert_join_strategy(joined, *expected)


# Join operator and hashed side each strategy request must produce.
EXPECTED_OPERATOR = {
    "broadcast_left": ("BroadcastHashJoin", "left"),
    "broadcast_right": ("BroadcastHashJoin", "right"),
    "shuffle_hash_left": ("ShuffledHashJoin", "left"),
    "shuffle_hash_right": ("ShuffledHashJoin", "right"),
    "sort_merge": ("SortMergeJoin", None),
}


# ---------------------------------------------------------------- table API

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for later queries and read it back."""
    df.createOrReplaceTempView(_checked(name))
    return df.sparkSession.table(name)


def table_filter_select(spark: SparkSession, name: str, condition: str = "age>30",
                        columns: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """Filter a named table and select columns with string expressions."""
    return spark.table(_checked(name)).where(condition).selectExpr(*columns)


def table_sql(spark: SparkSession, name: str) -> DataFrame:
    """The projection ``select name, age from <name>`` as SQL."""
    return spark.sql(f"select name, age from {_checked(name)}")



_J = """(SELECT person_id, name FROM person_names) l"""

JOIN_INNER_SQL = f"SELECT l.person_id, l.name, r.location FROM {_J} JOIN person_places r ON l.person_id = r.person_id"
JOIN_LEFT_SQL = f"""SELECT l.person_id, l.name, r.location, r.person_id IS NOT NULL AS has_place
FROM {_J} LEFT JOIN person_places r ON l.person_id = r.person_id"""
JOIN_RIGHT_SQL = f"""SELECT r.person_id, l.name, r.location, l.person_id IS NOT NULL AS has_person
FROM {_J} RIGHT JOIN person_places r ON l.person_id = r.person_id"""
JOIN_FULL_SQL = f"""SELECT COALESCE(l.person_id, r.person_id) AS person_id, l.name, r.location,
       l.k IS NOT NULL AS has_person, r.k IS NOT NULL AS has_place
FROM (SELECT person_id, name, 1 AS k FROM person_names) l
FULL JOIN (SELECT *, 1 AS k FROM person_places) r ON l.person_id = r.person_id"""
LOOKUP_BROADCAST_SQL = """SELECT person_id, name, age FROM person_names
WHERE person_id IN (SELECT person_id FROM person_places WHERE person_id IS NOT NULL)"""
TABLE_ROWS_SQL = "SELECT person_id, name, age FROM person_names"
TABLE_FILTER_SELECT_SQL = "SELECT name, age FROM person_names WHERE age > 30"
TABLE_SQL_SQL = "SELECT name, age FROM person_names"
SINK_TUPLE_TEXT_SQL = """SELECT '(' || COALESCE(CAST(person_id AS VARCHAR), 'null') || ',' || COALESCE(name, 'null') || ','
       || COALESCE(CAST(age AS VARCHAR), 'null') || ')' AS line FROM person_names"""


def join_inner_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "inner")


def join_left_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "left")


def join_right_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "right")


def join_full_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "full")


def join_auto_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "right", "auto")


def join_broadcast_left_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "right", "broadcast_left")


def join_broadcast_right_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "left", "broadcast_right")


def join_shuffle_hash_left_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "right", "shuffle_hash_left")


def join_shuffle_hash_right_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "right", "shuffle_hash_right")


def join_sort_merge_from_tables(spark, tables_dir):
    return join_people(*people(spark, tables_dir), "right", "sort_merge")


def lookup_broadcast_from_tables(spark, tables_dir):
    return lookup_places(*people(spark, tables_dir))


def table_from_batch_from_tables(spark, tables_dir):
    names, _ = people(spark, tables_dir)
    return register_table(names, "person_table")


def table_filter_select_from_tables(spark, tables_dir):
    names, _ = people(spark, tables_dir)
    register_table(names, "person_table")
    return table_filter_select(spark, "person_table")


def table_sql_from_tables(spark, tables_dir):
    names, _ = people(spark, tables_dir)
    register_table(names, "person_table")
    return table_sql(spark, "person_table")
