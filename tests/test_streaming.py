"""Streaming jobs equal their batch forms, also across a stop and restart."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from brook.plans import fraud
from brook.plans.counters import count_batch_sum
from brook.plans.sales import running_avg
from brook.plans.transactions import used_transactions
from brook.streaming.counters import run_count_batch_sum
from brook.streaming.fraud import run_fraud_stream
from brook.streaming.sales import run_running_avg
from brook.tables import COUNTER_FEED, PROFIT_FEED, TXN_LINES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _land(df, path, name):
    """Land one Parquet file named ``name`` directly in the folder ``path``."""
    staging = f"{path}-staging-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(path, exist_ok=True)
    (part,) = glob.glob(f"{staging}/part-*.parquet")
    os.rename(part, f"{path}/{name}.parquet")


def test_count_batch_sum_stream_survives_restart(spark, scratch):
    rows = [(s, 1 + s % 3, s * 7 % 11 - 2, T0 + dt.timedelta(seconds=s)) for s in range(1, 200)]
    rows += [rows[40], rows[41]]  # redelivered copies
    df = spark.createDataFrame(rows, COUNTER_FEED)
    feed, ck, out = f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/out"
    _land(df.where("seq <= 90"), feed, "part1")
    run_count_batch_sum(spark, feed, ck, out, max_files_per_trigger=1)
    _land(df.where("seq > 90"), feed, "part2")
    got = run_count_batch_sum(spark, feed, ck, out, max_files_per_trigger=1)
    want = count_batch_sum(df)
    cols = ["counter_key", "batch_no", "last_seq", "value_sum"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_running_avg_stream(spark, scratch):
    rows = [(s, T0, "01-07-2025", ["July", "june"][s % 2], "c", "p", None if s % 5 == 0 else s) for s in range(1, 60)]
    df = spark.createDataFrame(rows, PROFIT_FEED)
    _land(df, f"{scratch}/feed", "p")
    got = run_running_avg(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/out")
    want = running_avg(df)
    assert sorted(map(tuple, got.select("seq", "month", "avg_profit").collect())) == sorted(map(tuple, want.select("seq", "month", "avg_profit").collect()))


def test_fraud_stream_matches_batch_across_restart(spark, scratch):
    cities = ["A", "B", "A", "C", "", "D"]
    rows = []
    for s in range(1, 160):
        cust = "hot" if s % 3 else f"c{s % 7}"
        # made-up transaction lines for the test
        line = f"T{s},2026-03-02 00:00:00,{cities[s % 6]},{cust},acc,{s % 9},10" + ("\r" if s % 4 == 0 else "")
        rows.append((s, T0 + dt.timedelta(seconds=0.4 * s), "gw", line))
    rows.append((999, T0 + dt.timedelta(seconds=70), "gw", "#heartbeat"))
    df = spark.createDataFrame(rows, TXN_LINES)
    alarmed = spark.createDataFrame([("c3", None, None, None)], "customer_id string, account_id string, "
                                    "listed_at timestamp, reason string")
    lost = spark.createDataFrame([("4", "2026-01-01 00:00:00", None, "x")], "card_id string, reported_at string, "
                                 "holder_name string, status string")
    alarmed.write.parquet(f"{scratch}/alarmed")
    lost.write.parquet(f"{scratch}/lost")
    feed = f"{scratch}/feed"
    args = (f"{scratch}/alarmed", f"{scratch}/lost", f"{scratch}/alerts", f"{scratch}/ck")
    _land(df.where("seq <= 70"), feed, "a")
    run_fraud_stream(spark, feed, *args, max_files_per_trigger=1)
    _land(df.where("seq > 70"), feed, "b")
    run_fraud_stream(spark, feed, *args, max_files_per_trigger=1)
    got = spark.read.parquet(f"{scratch}/alerts").select(fraud.ALERT_COLUMNS)
    want = fraud.fraud_alerts(used_transactions(df), alarmed, lost)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert want.where(F.col("rule") == "velocity").count() > 0
    assert want.where(F.col("rule") == "city_change").count() > 0


def test_word_and_line_counts_survive_restart(spark, scratch):
    from brook.plans.messages import java_split_word_count, line_count
    from brook.streaming.counting import run_line_count, run_word_count
    from brook.tables import MESSAGE_LOG

    texts = ["a b", "a  b ", "", "   ", "N x\r", "a b", None, "é a"]
    rows = [(None, None if t is None else t.encode(), "t", i % 2, i, T0 + dt.timedelta(seconds=i), 0)
            for i, t in enumerate(texts)]
    rows.append(rows[0])  # a redelivered message
    df = spark.createDataFrame(rows, MESSAGE_LOG)
    feed = f"{scratch}/feed"
    _land(df.where("offset < 4"), feed, "a")
    run_word_count(spark, feed, f"{scratch}/wck", f"{scratch}/w")
    run_line_count(spark, feed, f"{scratch}/lck", f"{scratch}/l")
    _land(df.where("offset >= 4"), feed, "b")
    words = run_word_count(spark, feed, f"{scratch}/wck", f"{scratch}/w")
    lines = run_line_count(spark, feed, f"{scratch}/lck", f"{scratch}/l")
    assert sorted(map(tuple, words.collect())) == sorted(map(tuple, java_split_word_count(df).collect()))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, line_count(df).collect()))


def test_transaction_landing_stream_writes_each_seq_once(spark, scratch):
    from brook.plans.transactions import quarantined_lines, valid_transactions
    from brook.streaming.feeds import land_transactions_stream

    # made-up transaction lines for the test, some malformed
    lines = ["T1,2026-03-02 00:00:01,Oslo,c1,a1,k1,12", "bad line", "T3,2026-03-02 00:00:03,Rome,c2,a2,k2,x",
             "T4,2026-03-02 00:00:04,Oslo,c1,a1,k1,7\r"]
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), "gw", ln) for i, ln in enumerate(lines)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, TXN_LINES)
    feed = f"{scratch}/feed"
    args = (f"{scratch}/ck", f"{scratch}/valid", f"{scratch}/quarantine")
    _land(df.where("seq <= 2"), feed, "a")
    land_transactions_stream(spark, feed, *args)
    _land(df.where("seq > 2"), feed, "b")
    land_transactions_stream(spark, feed, *args)
    valid = spark.read.parquet(f"{scratch}/valid").drop("batch_id")
    quarantine = spark.read.parquet(f"{scratch}/quarantine").drop("batch_id")
    once = df.dropDuplicates(["seq"])
    assert sorted(map(str, valid.collect())) == sorted(map(str, valid_transactions(once).collect()))
    assert sorted(r.seq for r in quarantine.collect()) == sorted(r.seq for r in quarantined_lines(once).collect())
    assert sorted(r.seq for r in valid.collect()) == [1, 4]


def test_rolling_edit_log_one_folder_per_hour(spark, scratch):
    from brook.streaming.feeds import run_rolling_text
    from brook.tables import EDIT_EVENTS

    rows = [(i, T0 + dt.timedelta(minutes=25 * i), "t", f"user{i % 2}", (-1) ** i * i if i != 3 else None,
             False, False, None) for i in range(1, 7)]
    rows.append(rows[1])
    df = spark.createDataFrame(rows, EDIT_EVENTS)
    _land(df, f"{scratch}/feed", "a")
    got = run_rolling_text(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/out")
    assert sorted(os.listdir(f"{scratch}/out"))[:1] == ["_spark_metadata"]
    folders = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("bucket="))
    assert folders == ["bucket=2026-03-02--00", "bucket=2026-03-02--01", "bucket=2026-03-02--02"]
    lines = sorted((r.bucket, r.line) for r in got.collect())
    assert ("2026-03-02--01", "User: user1 | Bytes changed: null") in lines
    assert ("2026-03-02--00", "User: user0 | Bytes changed: 2") in lines
    assert len(lines) == 6


def test_list_upserts_stream_counts_each_listing_once(spark, scratch):
    from brook.operators.upsert import SnapshotTable
    from brook.plans.lists import merge_alarm_listings
    from brook.streaming.feeds import run_list_upserts
    from brook.tables import ALARMED_CUSTOMERS

    rows = [("c1", "a1", None, "x"), ("c1", "a0", T0, "y"), ("c2", None, None, None),
            ("c1", None, T0 + dt.timedelta(days=1), None), ("C1", "a9", T0, "z")]
    df = spark.createDataFrame(rows, ALARMED_CUSTOMERS)
    args = ("alarmed_customers", f"{scratch}/ck", f"{scratch}/table", merge_alarm_listings)
    _land(df.limit(2), f"{scratch}/feed", "a")
    run_list_upserts(spark, f"{scratch}/feed", *args, max_files_per_trigger=1)
    _land(spark.createDataFrame(rows[2:], ALARMED_CUSTOMERS), f"{scratch}/feed", "b")
    run_list_upserts(spark, f"{scratch}/feed", *args, max_files_per_trigger=1)
    got = SnapshotTable(spark, f"{scratch}/table").current()
    want = merge_alarm_listings(None, df)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_landing_keeps_late_lines_and_drops_late_copies(spark, scratch):
    from brook.streaming.feeds import land_transactions_stream

    # made-up lines: seq 2 lands two hours behind, seq 1 comes again in the last batch
    line = "T{0},2026-03-02 00:00:01,Oslo,c1,a1,k1,12"
    rows = [(1, T0 + dt.timedelta(hours=3), "gw", line.format(1)), (2, T0, "gw", line.format(2)), (3, T0, "gw", "bad")]
    for name, part in (("a", rows[:1]), ("b", rows[1:]), ("c", rows[:1])):
        _land(spark.createDataFrame(part, TXN_LINES), f"{scratch}/feed", name)
        land_transactions_stream(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/valid", f"{scratch}/quarantine")
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/valid").collect()) == [1, 2]
    assert [r.seq for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [3]


def test_list_upserts_into_an_existing_table(spark, scratch):
    from brook.operators.upsert import SnapshotTable
    from brook.plans.lists import merge_alarm_listings
    from brook.streaming.feeds import run_list_upserts
    from brook.tables import ALARMED_CUSTOMERS

    table = SnapshotTable(spark, f"{scratch}/table")
    table.replace(merge_alarm_listings(None, spark.createDataFrame([("c1", None, None, None)], ALARMED_CUSTOMERS)))
    _land(spark.createDataFrame([("c2", None, None, None)], ALARMED_CUSTOMERS), f"{scratch}/feed", "a")
    for checkpoint in ("one", "two"):
        run_list_upserts(spark, f"{scratch}/feed", "alarmed_customers", f"{scratch}/{checkpoint}", f"{scratch}/table", merge_alarm_listings)
    assert sorted(r.customer_id for r in table.current().collect()) == ["c1", "c2"]


def test_landing_lines_without_a_tab_are_kept(spark, scratch):
    from brook.sources.text import stream_landing_feed
    from brook.streaming.runner import run_available

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.txt", "w") as file:  # made-up landing file
        file.write("1\tx\ty\nno tab\nz\tw\n")
    feed = stream_landing_feed(spark, f"{scratch}/landing")
    run_available(feed.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck"))
    assert sorted((str(r.seq), r.line) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("1", "x\ty"), ("None", "no tab"), ("None", "z\tw")]


def test_landing_keeps_every_line_without_seq(spark, scratch):
    from brook.plans.transactions import land_transactions
    from brook.streaming.feeds import land_transactions_stream

    # made-up malformed lines
    lines = spark.createDataFrame([(None, T0, "gw", "bad"), (None, T0, "gw", "worse"), (1, T0, "gw", "x"), (1, T0, "gw", "x")], TXN_LINES)
    _land(lines, f"{scratch}/feed", "a")
    land_transactions_stream(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/valid", f"{scratch}/quarantine")
    land_transactions(lines, f"{scratch}/valid2", f"{scratch}/quarantine2")
    for path in ("quarantine", "quarantine2"):
        assert sorted(r.line for r in spark.read.parquet(f"{scratch}/{path}").collect()) == ["bad", "worse", "x"]
