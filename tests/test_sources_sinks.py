"""Round trips through the text readers and writers."""

import datetime as dt
import os

from brook.sources.sinks import read_lines, write_delimited, write_tuple_text
from brook.sources.text import read_text_lines


def test_delimited_round_trip_keeps_spaces_and_nulls(spark, scratch):
    ts = dt.datetime(2026, 3, 2, 1, 2, 3, 450000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, "pen ", None, ts), (1, "pen ", None, ts), (2, " x", 5, None)],
                               "seq long, product string, profit int, at timestamp")
    write_delimited(df, f"{scratch}/out", sep=";")
    got = sorted(r.line for r in read_lines(spark, f"{scratch}/out").collect())
    assert got == ["1;pen ;;2026-03-02 01:02:03.450000", "1;pen ;;2026-03-02 01:02:03.450000", "2; x;5;"]


def test_tuple_text_with_fixed_writers(spark, scratch):
    df = spark.createDataFrame([(i, f" n{i}" if i % 2 else None, None) for i in range(20)],
                               "person_id long, name string, age int")
    write_tuple_text(df, f"{scratch}/t", writers=3)
    parts = [f for f in os.listdir(f"{scratch}/t") if f.startswith("part-")]
    assert len(parts) == 3
    lines = sorted(r.line for r in read_lines(spark, f"{scratch}/t").collect())
    assert "(1, n1,null)" in lines and "(0,null,null)" in lines and len(lines) == 20


def test_text_lines_terminators(spark, scratch):
    folder = f"{scratch}/txt"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "wb") as fh:
        fh.write("first\r\nmid\rdle\n\n   \nlast é".encode("utf-8"))
    got = sorted(r.line for r in read_text_lines(spark, folder).collect())
    assert got == sorted(["first", "mid\rdle", "", "   ", "last é"])


def test_landing_feed_keeps_line_text_and_stamps_arrival(spark, scratch):
    from brook.streaming.feeds import run_landing_feed
    from brook.tables import TXN_LINES

    folder = f"{scratch}/landing"
    os.makedirs(folder)
    # made-up transaction lines for the test, with a tab inside, a trailing CR and an empty line
    with open(f"{folder}/part-1.txt", "wb") as fh:
        fh.write(b"1\tT1,a\tb,c\r\n2\t\n3\tT3,x\n3\tT3,x")
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    times = spark.createDataFrame([(s, at + dt.timedelta(seconds=s), "gw", "") for s in (1, 2, 3)], TXN_LINES)
    got = run_landing_feed(spark, folder, times, f"{scratch}/ck", f"{scratch}/out")
    rows = sorted((r.seq, r.line, r.arrival_ts.second) for r in got.collect())
    assert rows == [(1, "T1,a\tb,c\r", 1), (2, "", 2), (3, "T3,x", 3), (3, "T3,x", 3)]
