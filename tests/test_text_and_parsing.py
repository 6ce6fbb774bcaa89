"""Tokenizers, line terminators, tuple rendering and transaction-line checks."""

from pyspark.sql import functions as F

from brook.functions.text import nonempty_space_tokens, split_like_java, strip_one_cr, tuple_text
from brook.functions.time import parse_utc_seconds, utc_hour_label, utc_text
from brook.functions.txn import rejection_reason, with_parsed_values, with_txn_fields


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_split_like_java(spark):
    cases = {"a b": ["a", "b"], " a": ["", "a"], "a  b": ["a", "", "b"], "a b  ": ["a", "b"], "": [""],
             "   ": [], "a b\r": ["a", "b\r"], "a \r": ["a", "\r"], "x\ty": ["x\ty"]}
    for text, want in cases.items():
        assert _one(spark, split_like_java, text) == want, text


def test_nonempty_tokens(spark):
    assert _one(spark, nonempty_space_tokens, "  a  b ") == ["a", "b"]
    assert _one(spark, nonempty_space_tokens, "   ") == []


def test_strip_one_cr_only_once(spark):
    assert _one(spark, strip_one_cr, "abc\r\r") == "abc\r"
    assert _one(spark, strip_one_cr, "a\rb") == "a\rb"
    assert _one(spark, strip_one_cr, "abc") == "abc"


def test_tuple_text(spark):
    df = spark.createDataFrame([(1, None, " x")], "a long, b string, c string")
    assert df.select(tuple_text("a", "b", "c").alias("t")).first().t == "(1,null, x)"
    assert df.select(tuple_text("c").alias("t")).first().t == " x"


def test_utc_rendering_and_parsing(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-02 05:06:07",)], "s string").select(parse_utc_seconds("s").alias("t"))
        row = df.select(utc_text(F.col("t")).alias("a"), utc_hour_label(F.col("t")).alias("b")).first()
        assert row.a == "2026-03-02 05:06:07.000000"
        assert row.b == "2026-03-02--05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_txn_rejections(spark):
    # made-up transaction lines for the test, including malformed ones
    lines = ["T1,2026-03-02 00:00:01,Oslo,c1,a1,k1,12",
             "T2,2026-03-02 00:00:01,,c1,a1,k1,-5\r",
             "T3,2026-02-30 00:00:01,Oslo,c1,a1,k1,1",
             "T4,02/03/2026 10:00,Oslo,c1,a1,k1,1",
             "T5,2026-03-02 00:00:01,Oslo,c1,a1,k1,N/A",
             "T6,2026-03-02 00:00:01,Oslo,c1,a1,k1,1.5",
             "T7,2026-03-02 00:00:01,Oslo,,a1,k1,1",
             "T8,2026-03-02 00:00:01,Oslo,c1,a1,,1",
             "T9,2026-03-02 00:00:01,Oslo,c1,a1,k1,1,extra",
             "#heartbeat", "", "T10,2026-03-02 00:00:01,Oslo,c1,a1,k1,99999999999",
             "T11,2026-03-02 00:00:01,Oslo,c1,a1,k1,",
             "T12,2026-03-02 24:00:00,Oslo,c1,a1,k1,1", "T13,2026-02-29 10:00:00,Oslo,c1,a1,k1,1",
             "T14,2024-02-29 10:00:60,Oslo,c1,a1,k1,1", "T15,2024-02-29 10:00:59,Oslo,c1,a1,k1,1"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "seq long, line string")
    parsed = with_parsed_values(with_txn_fields(df)).withColumn("reason", rejection_reason())
    got = {r.seq: r.reason for r in parsed.collect()}
    assert got == {0: None, 1: None, 2: "bad_txn_time", 3: "bad_txn_time", 4: "bad_amount", 5: "bad_amount",
                   6: "empty_customer_id", 7: "empty_card_id", 8: "field_count", 9: "field_count",
                   10: "field_count", 11: "bad_amount", 12: "bad_amount", 13: "bad_txn_time", 14: "bad_txn_time",
                   15: "bad_txn_time", 16: None}
