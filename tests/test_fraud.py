"""The four fraud rules on small made-up feeds with their edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from brook.plans import fraud
from brook.plans.transactions import used_transactions
from brook.tables import ALARMED_CUSTOMERS, LOST_CARDS, TXN_LINES

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    """rows: (seq, seconds after T0, customer, city, card); lines are made up for the test."""
    data = [(seq, T0 + dt.timedelta(seconds=s), "gw", f"T{seq},2026-03-02 00:00:00,{city},{cust},acc,{card},10")
            for seq, s, cust, city, card in rows]
    return spark.createDataFrame(data, TXN_LINES)


def test_velocity_needs_more_than_ten(spark):
    rows = [(i, 0.5 * i, "c10", "X", "k") for i in range(1, 11)]            # exactly 10 in [0, 10)
    rows += [(100 + i, 20 + 0.5 * i, "c11", "X", "k") for i in range(0, 11)]  # 11 in [20, 30)
    rows += [(200, 20.0, "c11", "X", "k")] * 1                                # one more, and a copy below
    rows += [(200, 20.0, "c11", "X", "k")]
    used = used_transactions(_feed(spark, rows))
    got = [(r.customer_id, r.txn_count, r.first_seq) for r in fraud.fraud_velocity(used).collect()]
    assert got == [("c11", 12, 100)]


def test_city_changes_walk(spark):
    cities = ["A", "B", "A", "a", "A ", "", "B", "C"]
    rows = [(i + 1, float(i), "c1", c, "k") for i, c in enumerate(cities)]
    rows.append((50, 61.0, "c1", "Z", "k"))                                  # next minute starts over
    used = used_transactions(_feed(spark, rows))
    got = {r.seq: r.change_count for r in fraud.running_change_count(used).collect()}
    # A->B 1, B->A 2, A->a none, a->"a " 3, "a "->"" 4, ""->B not counted, B->C 5
    assert got == {1: 0, 2: 1, 3: 2, 4: 2, 5: 3, 6: 4, 7: 4, 8: 5, 50: 0}
    alerts = {r.seq for r in fraud.fraud_city_change(used).collect()}
    assert alerts == {3, 4, 5, 6, 7, 8}


def test_list_rules_and_as_of_lookup(spark):
    rows = [(1, 1.0, "cA", "X", "111"), (2, 100.0, "cA", "X", "222"), (3, 5.0, "CA", "X", "111 "),
            (4, 200.0, "cB", "X", "333")]
    used = used_transactions(_feed(spark, rows))
    alarmed = spark.createDataFrame(
        [("cA", None, T0 + dt.timedelta(seconds=50), "r"), ("cA", "x", None, None),
         ("cB", None, T0 + dt.timedelta(seconds=300), None)], ALARMED_CUSTOMERS)
    lost = spark.createDataFrame([("111", "2026-01-01 00:00:00", None, "Blocked"),
                                  ("111", "2026-01-02 00:00:00", "n", "open"),
                                  ("333 ", "2026-01-01 00:00:00", None, "x")], LOST_CARDS)
    assert sorted(r.seq for r in fraud.fraud_alarmed_customer(used, alarmed).collect()) == [1, 2, 4]
    assert sorted(r.seq for r in fraud.fraud_lost_card(used, lost).collect()) == [1]
    # cA is listed from the start (null listing); cB is listed after its transaction
    assert sorted(r.seq for r in fraud.lookup_as_of_arrival(used, alarmed).collect()) == [1, 2]


def test_alert_text_and_daily_counts(spark):
    rows = [(i, 0.1 * i, "c1", "X", "k") for i in range(1, 13)]
    used = used_transactions(_feed(spark, rows))
    alarmed = spark.createDataFrame([], ALARMED_CUSTOMERS)
    lost = spark.createDataFrame([], LOST_CARDS)
    details = fraud.alert_details(used, alarmed, lost)
    texts = [r.text for r in fraud.fraud_alert_text(details).collect()]
    assert texts == ["(__ALARM__,(c1,T1,2026-03-02 00:00:00,X,c1,acc,k,10,12) marked for >10 TXNs)"]
    counts = fraud.alert_counts_daily(details).collect()
    assert [(r.rule, str(r.day), r.alerts, r.customers) for r in counts] == [("velocity", "2026-03-02", 1, 1)]
    assert details.where(F.col("rule") == "velocity").count() == 1


def test_sliding_velocity_across_spans_and_copies(spark):
    # twelve rows around the ten-minute mark, one of them delivered twice, and eleven that never share a window
    rows = [(i, 594.5 + 0.9 * i, "c1", "X", "k") for i in range(12)] + [(3, 594.5 + 0.9 * 3, "c1", "X", "k")]
    rows += [(100 + i, 30.0 + i, "c2", "X", "k") for i in range(11)]
    found = fraud.fraud_velocity_sliding(used_transactions(_feed(spark, rows)))
    expected = []
    for start in range(580, 610):
        inside = [seq for seq, s, cust, *_ in rows[:12] if start <= s < start + 10]
        if len(inside) > 10:
            expected.append(("c1", T0 + dt.timedelta(seconds=start), len(inside), min(inside)))
    got = [(r.customer_id, r.window_start.astimezone(dt.timezone.utc), r.txn_count, r.first_seq) for r in found.collect()]
    assert expected and sorted(got) == expected


def test_sliding_velocity_moves_rows_before_they_are_put_into_windows(spark):
    plan = fraud.fraud_velocity_sliding(used_transactions(_feed(spark, [(1, 1.0, "c", "X", "k")])))._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan[plan.index("Expand"):]
