"""Streams give what the batch jobs give, however their rows land."""

import datetime as dt
import os
import random

import pytest

from brook.plans import counters as counter_plans
from brook.plans import fraud as fraud_plans
from brook.plans import meters as meter_plans
from brook.plans import sales as sales_plans
from brook.plans.transactions import used_transactions
from brook.streaming import counters, fraud, meters, sales
from brook.tables import ALARMED_CUSTOMERS, COUNTER_FEED, LOST_CARDS, METER_TICKS, PROFIT_FEED, TXN_LINES
from tests.test_streaming import _land

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MINUTE = 60_000_000


def rows_of(df, *cols):
    return sorted(map(str, (tuple(r) for r in df.select(*cols or df.columns).collect())))


def land_out_of_order(spark, run, rows, schema, path):
    """Land the middle, the end with copies, then the start; the job runs and stops after each."""
    cut = len(rows) // 3
    parts = [rows[cut:2 * cut], rows[2 * cut:] + rows[cut + 1:cut + 4], rows[:cut] + rows[-2:]]
    result = None
    for i, part in enumerate(parts):
        _land(spark.createDataFrame(part, schema), path, f"part{i}")
        result = run()
    return result, spark.createDataFrame([r for part in parts for r in part], schema)


def made_up_sales(n=160):
    rng = random.Random(5)
    at, rows = T0 + dt.timedelta(minutes=58), []
    for seq in range(1, n + 1):
        at += dt.timedelta(seconds=rng.choice([0, 0.4, 1, 1, 1.2, 3, 20]))
        rows.append((seq, at, "01-07-2025", rng.choice(["July", "July", "june", "May"]), rng.choice("abc"),
                     f"p{rng.randrange(5)}", None if seq % 7 == 0 else rng.randrange(-5, 40)))
    return rows


@pytest.fixture()
def sales_feed(spark, scratch):
    def run(job, **options):
        return land_out_of_order(
            spark, lambda: job(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/out", max_files_per_trigger=1, **options),
            made_up_sales(), PROFIT_FEED, f"{scratch}/feed")
    return run


def test_running_average(sales_feed):
    got, feed = sales_feed(sales.run_running_avg, rows_per_range=25)
    assert rows_of(got, "seq", "month", "avg_profit") == rows_of(sales_plans.running_avg(feed), "seq", "month", "avg_profit")


def test_all_running_aggregates(sales_feed):
    got, feed = sales_feed(sales.run_sales_running, rows_per_range=25)
    assert got.count() == 160
    for plan, theirs, ours in [
            (sales_plans.running_sum, ["category", "product", "running_sum"], ["first_category", "first_product", "running_sum"]),
            (sales_plans.running_min, ["running_min"], ["running_min"]), (sales_plans.running_max, ["running_max"], ["running_max"]),
            (sales_plans.running_min_by, ["best_seq"], ["min_seq"]), (sales_plans.running_max_by, ["best_seq"], ["max_seq"]),
            (sales_plans.running_reduce, ["profit_count"], ["profit_count"]),
            (sales_plans.running_fold, ["category", "profit_sum", "profit_count"], ["category", "category_sum", "category_count"])]:
        assert rows_of(got, "seq", "month", *ours) == rows_of(plan(feed), "seq", "month", *theirs), plan.__name__


def test_count_triggers(sales_feed):
    got, feed = sales_feed(sales.run_sales_count_triggers, rows_per_range=25)
    shared = ["month", "fire_no", "fire_seq", "category", "product", "profit_sum", "row_count"]
    assert rows_of(got, *shared) == rows_of(sales_plans.count_trigger_cumulative(feed), *shared)
    assert rows_of(got, "month", "fire_no", "last_two_sum") == rows_of(
        sales_plans.count_trigger_evict_job(feed), "month", "fire_no", "profit_sum")


def test_sales_windows_across_range_borders(sales_feed):
    got, feed = sales_feed(sales.run_sales_windows, span_us=MINUTE)
    rest = ["category", "product", "profit_sum", "row_count"]
    for kind, plan in [("tumbling", sales_plans.window_tumbling_keyed), ("sliding", sales_plans.window_sliding_keyed)]:
        cols = ["month", "window_start", "window_end", *rest]
        assert rows_of(got.where(f"kind = '{kind}'"), *cols) == rows_of(plan(feed), *cols)
    want = sales_plans.window_session_keyed(feed)
    assert rows_of(got.where("kind = 'session'"), "month", "window_start", "window_end", *rest) == rows_of(
        want, "month", "session_start", "session_end", *rest)


def test_a_session_longer_than_several_ranges(spark, scratch):
    rows = [(i, T0 + dt.timedelta(seconds=i), "01-07-2025", "July", "a", "p", 1) for i in range(200)]
    got, _ = land_out_of_order(
        spark, lambda: sales.run_sales_windows(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/out", span_us=MINUTE),
        rows, PROFIT_FEED, f"{scratch}/feed")
    (session,) = got.where("kind = 'session'").collect()
    assert (session.row_count, session.profit_sum) == (200, 200)


def test_batch_sums_of_keys(spark, scratch):
    rng = random.Random(2)
    rows = [(s, rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(-3, 50), T0) for s in range(1, 260)]
    got, feed = land_out_of_order(
        spark, lambda: counters.run_count_batch_sum(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/out",
                                                    rows_per_range=30, max_files_per_trigger=1), rows, COUNTER_FEED, f"{scratch}/feed")
    cols = ["counter_key", "batch_no", "last_seq", "value_sum"]
    assert rows_of(got, *cols) == rows_of(counter_plans.count_batch_sum(feed), *cols)


def made_up_lines(n=300):
    """Made-up transaction lines: bursts of one customer, city changes, some malformed lines."""
    rng = random.Random(3)
    at, rows = T0 + dt.timedelta(minutes=59), []
    for seq in range(1, n + 1):
        at += dt.timedelta(seconds=rng.choice([0, 0.3, 0.5, 1, 2]))
        line = f"T{seq},2026-03-02 00:00:00,{rng.choice(['Oslo', 'oslo', 'Rome', ''])},{rng.choice(['hot', 'hot', 'c1', 'c2'])},a,k{rng.randrange(9)},5"
        rows.append((seq, at, "gw", "#heartbeat" if seq % 50 == 0 else line + "\r" * (seq % 4 == 0)))
    return rows


def test_fraud_alerts_and_velocity_read_as_they_are(spark, scratch):
    alarmed = spark.createDataFrame([("c1", None, None, None), ("c1", "a", T0, "x")], ALARMED_CUSTOMERS)
    lost = spark.createDataFrame([("k4", "2026-01-01 00:00:00", None, "x")], LOST_CARDS)
    alarmed.write.parquet(f"{scratch}/alarmed")
    lost.write.parquet(f"{scratch}/lost")

    def run():
        fraud.run_fraud_stream(spark, f"{scratch}/feed", f"{scratch}/alarmed", f"{scratch}/lost", f"{scratch}/alerts",
                               f"{scratch}/ck", span_us=MINUTE, max_files_per_trigger=1)
        fraud.run_velocity_stream(spark, f"{scratch}/feed", f"{scratch}/vck", f"{scratch}/velocity", span_us=MINUTE)

    _, feed = land_out_of_order(spark, run, made_up_lines(), TXN_LINES, f"{scratch}/feed")
    run()  # without new input nothing changes
    used = used_transactions(feed)
    want = fraud_plans.fraud_alerts(used, alarmed, lost)
    assert {r.rule for r in want.select("rule").distinct().collect()} == set(fraud_plans.ALERT_TEXT)
    assert rows_of(spark.read.parquet(f"{scratch}/alerts"), *want.columns) == rows_of(want)
    velocity = fraud_plans.fraud_velocity(used)
    assert rows_of(spark.read.parquet(f"{scratch}/velocity"), *velocity.columns) == rows_of(velocity)


def test_batch_alerts_are_brought_up_to_date_on_a_longer_feed(spark, scratch):
    rows = made_up_lines()
    spark.createDataFrame([("c1", None, None, None)], ALARMED_CUSTOMERS).write.parquet(f"{scratch}/alarmed")
    spark.createDataFrame([("k4", "2026-01-01 00:00:00", None, "x")], LOST_CARDS).write.parquet(f"{scratch}/lost")
    for part in (rows[:150], rows):
        spark.createDataFrame(part, TXN_LINES).write.mode("overwrite").parquet(f"{scratch}/feed")
        fraud_plans.run_fraud_alerts(spark, f"{scratch}/feed", f"{scratch}/alarmed", f"{scratch}/lost", f"{scratch}/out", f"{scratch}/text")
    want = fraud_plans.alert_details(used_transactions(spark.createDataFrame(rows, TXN_LINES)),
                                     spark.read.parquet(f"{scratch}/alarmed"), spark.read.parquet(f"{scratch}/lost"))
    assert rows_of(spark.read.parquet(f"{scratch}/out"), *want.columns) == rows_of(want)
    assert rows_of(spark.read.text(f"{scratch}/text")) == rows_of(fraud_plans.fraud_alert_text(want), "text")


def test_listings_find_transactions_that_landed_before_them(spark, scratch):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    lines = made_up_lines()
    listings = [("hot", None, at(62), None), ("c1", None, at(61), None), ("c1", None, None, None), ("hot", None, at(60), "x"), ("c9", None, None, None)]
    cards = [("k4", "2026-03-02 01:01:00", None, "x"), ("k5", "soon", None, "x"), ("k4", "2026-03-02 01:00:30", None, "y")]
    args = [f"{scratch}/{name}" for name in ("feed", "alarmed", "lost", "ck", "out")]
    steps = [(lines[100:200], listings[:2], cards[:1]), (lines[200:] + lines[120:125], [], cards[1:]), (lines[:100], listings[2:], [])]
    for i, parts in enumerate(steps):
        for part, schema, path in zip(parts, (TXN_LINES, ALARMED_CUSTOMERS, LOST_CARDS), args):
            os.makedirs(path, exist_ok=True)
            if part:
                _land(spark.createDataFrame(part, schema), path, f"part{i}")
        got = fraud.run_watch_lists(spark, *args, max_files_per_trigger=1)
    used = used_transactions(spark.createDataFrame(lines, TXN_LINES))
    want = fraud_plans.lookup_as_of_arrival(used, spark.createDataFrame(listings, ALARMED_CUSTOMERS))
    assert rows_of(got.where("rule = 'alarmed_customer'"), "seq", "customer_id", "effective_at") == rows_of(want)
    by_card = {"k4": at(60.5), "k5": None}
    hits = [(r.seq, by_card[r.card_id]) for r in used.collect()
            if r.card_id in by_card and (by_card[r.card_id] is None or by_card[r.card_id] <= r.arrival_ts.astimezone(dt.timezone.utc))]
    assert sorted(r.seq for r in got.where("rule = 'lost_card'").collect()) == sorted(seq for seq, _ in hits)


def made_up_readings(n=400):
    rng = random.Random(8)
    rows = []
    for seq in range(n):
        at = T0 + dt.timedelta(seconds=seq * 1.3)
        behind = rng.choice([0.1] * 9 + [40, 200])
        rows.append((seq, f"m{seq % 3}", int((at.timestamp() - behind) * 1000), None if seq % 11 == 0 else seq % 100, at))
    return rows


@pytest.mark.parametrize("per_reading", [True, False])
def test_event_windows_and_late_readings(spark, scratch, per_reading):
    got, feed = land_out_of_order(
        spark, lambda: meters.run_event_windows(spark, f"{scratch}/feed", f"{scratch}/ck", f"{scratch}/out", f"{scratch}/late",
                                                span_us=MINUTE, per_reading=per_reading), made_up_readings(), METER_TICKS, f"{scratch}/feed")
    late = spark.read.parquet(f"{scratch}/late")
    if per_reading:
        want, dropped = meter_plans.event_windows_with_late_output(feed)
        assert rows_of(got) == rows_of(want)
        assert rows_of(late, *dropped.columns) == rows_of(dropped)
        return
    # the same rules in plain Python, one arrival minute after the other
    sums, gone, mark = {}, set(), None
    by_minute = {}
    for row in made_up_readings():
        by_minute.setdefault(int(row[4].timestamp()) // 60, []).append(row)
    for minute in sorted(by_minute):
        for seq, _, ms, value, _ in by_minute[minute]:
            start = ms - ms % 5000
            if mark is not None and start + 5000 <= mark:
                gone.add(seq)
            else:
                total, n = sums.get(start, (None, 0))
                sums[start] = (total if value is None else (total or 0) + value, n + 1)
        mark = max([mark or 0, *(r[2] for r in by_minute[minute])])
    assert {r.seq for r in late.collect()} == gone and gone
    assert {(int(r.window_start.timestamp() * 1000), r.value_sum, r.row_count) for r in got.collect()} == {
        (start, *found) for start, found in sums.items()}
    assert got.count() == len(sums)


def test_rules_get_landed_lines_without_a_shuffle(spark, scratch):
    lines = [(i, T0 + dt.timedelta(seconds=i // 4), "gw", f"T{i},2026-03-02 00:00:00,X,c1,acc,k,10") for i in range(60)]  # made up for the test
    _land(spark.createDataFrame(lines + lines[:9], TXN_LINES), f"{scratch}/feed", "part0")
    plans = []

    def rules(used):
        plans.append(used._jdf.queryExecution().executedPlan().toString())
        return fraud_plans.fraud_velocity(used)

    found = fraud._run_rules(spark, f"{scratch}/feed", f"{scratch}/alerts", f"{scratch}/checkpoint", rules, "window_start", MINUTE, None)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert sorted(r.txn_count for r in found.collect()) == [20, 40]
