"""Property tests against small Python models, classic sample expectations,
and plan checks for the keyed batch operators."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brook.functions.text import split_like_java
from brook.operators.joins import plan_text
from brook.plans import counters, fraud, messages, sales
from brook.plans.transactions import used_transactions
from brook.tables import COUNTER_FEED, MESSAGE_LOG, PROFIT_FEED, TXN_LINES


def java_split(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=[" ", "a", "B", "\r", "é", "\t"], max_size=8), min_size=1, max_size=20))
def test_split_like_java_property(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", split_like_java("t").alias("p")).collect()}
    assert got == {i: java_split(t) for i, t in enumerate(texts)}


T0 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _sales(spark, rows):
    data = [(i + 1, T0 + dt.timedelta(seconds=i), "01-07-2025", m, c, p, v) for i, (m, c, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, PROFIT_FEED)


def test_count_triggers_on_repeated_sample(spark):
    # a 12-row sample (June 12, August 22, July 31, four times) sent five times
    base = [("June", "c1", "Bat", 12), ("August", "c2", "PC", 22), ("July", "c3", "Pen", 31)] * 4
    feed = _sales(spark, base * 5)
    cum = {(r.month, r.fire_no): (r.profit_sum, r.row_count)
           for r in sales.count_trigger_cumulative(feed).collect()}
    assert [cum[("June", n)] for n in (1, 2, 3, 4)] == [(60, 5), (120, 10), (180, 15), (240, 20)]
    evict = sales.count_trigger_evict_job(feed).collect()
    assert sorted({(r.month, r.profit_sum, r.row_count) for r in evict}) == [
        ("August", 44, 2), ("July", 62, 2), ("June", 24, 2)]
    assert len(evict) == 12
    one_pass = _sales(spark, base)
    assert sales.count_trigger_cumulative(one_pass).count() == 0


def test_batches_of_ten_on_alternating_keys(spark):
    rows = [(v, v % 2 + 1, v, T0) for v in range(1, 46)]
    out = counters.count_batch_sum(spark.createDataFrame(rows, COUNTER_FEED))
    got = sorted((r.counter_key, r.value_sum) for r in out.collect())
    assert got == [(1, 110), (1, 310), (2, 100), (2, 300)]


def test_prefix_line_count_counts_whole_lines(spark):
    words = ["Namem"] * 5 + ["Naman"] * 3 + ["naman", " Namem", "Other"]
    rows = [(None, w.encode(), "t", 0, i, T0, 0) for i, w in enumerate(words)]
    got = {r.line: r.n for r in messages.prefix_line_count(spark.createDataFrame(rows, MESSAGE_LOG)).collect()}
    assert got == {"Namem": 5, "Naman": 3}


def test_keyed_operators_stay_in_the_jvm_and_spread_keys(spark):
    feed = _sales(spark, [("June", "c", "p", 1)] * 30)
    txn = spark.createDataFrame([(1, T0, "gw", "T,2026-03-02 00:00:00,X,c,a,k,1")], TXN_LINES)
    bucketed = [sales.running_avg(feed), sales.running_min_by(feed), sales.count_trigger_evict_job(feed),
                sales.window_session_keyed(feed),
                counters.count_batch_sum(spark.createDataFrame([(1, 1, 1, T0)], COUNTER_FEED))]
    by_minute = [fraud.running_change_count(used_transactions(txn)), fraud.fraud_velocity(used_transactions(txn))]
    for df in bucketed + by_minute:
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text and "BatchEvalPython" not in text
        exchanges = [ln for ln in text.splitlines() if "Exchange" in ln and "Broadcast" not in ln]
        if df in bucketed:
            assert any("hashpartitioning(_rg" in ln and "_rb" in ln for ln in exchanges), text
        else:
            assert any("hashpartitioning(customer_id" in ln and "minute" in ln for ln in exchanges), text
            assert text.count("lag(city_lc") <= 1
        assert not any("SinglePartition" in ln for ln in exchanges), text


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", None]), st.integers(0, 40)), min_size=1, max_size=40),
       st.sampled_from([1, 3, 7]))
def test_sessions_match_model(spark, events, bucket_s):
    from brook.operators.sessions import session_reduce

    # naive times are read in the session time zone, UTC, and come back the same way
    rows = [(i, k, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)) for i, (k, s) in enumerate(events)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp")
    out = session_reduce(df, ["k"], "ts", "id", gap_us=5_000_000,
                         aggs=[F.count(F.lit(1)).alias("n")], bucket_us=bucket_s * 1_000_000)
    got = sorted((r.k or "", r.session_start, r.session_end, r.n) for r in out.collect())
    want = []
    for key in {k for _, k, _ in rows}:
        times = sorted(t for _, k, t in rows if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 5:
                want.append((key or "", start, prev + dt.timedelta(seconds=5), n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((key or "", start, prev + dt.timedelta(seconds=5), n))
    assert got == sorted(want)


def test_event_windows_side_output_partitions_readings(spark):
    from brook.plans.meters import event_windows_with_late_output
    from brook.tables import METER_TICKS

    # arrival order: 1 (t=1s), 2 (t=7s), 3 (t=2s, late: window [0,5) closed by 7s), 4 (t=6s, open window)
    rows = [(1, "m", 1000, 1, T0), (2, "m", 7000, 2, T0 + dt.timedelta(seconds=1)),
            (3, "m", 2000, 4, T0 + dt.timedelta(seconds=2)), (4, "m", 6000, 8, T0 + dt.timedelta(seconds=3)),
            (4, "m", 6000, 8, T0 + dt.timedelta(seconds=3))]
    sums, late = event_windows_with_late_output(spark.createDataFrame(rows, METER_TICKS))
    assert [r.seq for r in late.collect()] == [3]
    got = sorted((r.window_start.second, r.value_sum, r.row_count) for r in sums.collect())
    assert got == [(0, 1, 1), (5, 10, 2)]
