"""Iteration limits, routing, upserts and approximate summaries."""

import pytest
from pyspark.sql import functions as F

from brook.operators.iterate import RoundLimitExceeded, iterate_until
from brook.operators.routing import even_odd_rules, select_route, split_labels, union_all
from brook.operators.upsert import insert_new_keys, latest_wins, read_keyed
from brook.plans.counters import steps_to_target
from brook.plans.lists import merge_alarm_listings


def test_iterate_counts_steps_and_stops_at_limit(spark):
    starts = spark.createDataFrame([(1, 10), (2, -3), (3, 0)], "seq long, start long")
    got = {r.seq: (r.final_value, r.steps) for r in steps_to_target(starts).collect()}
    assert got == {1: (10, 0), 2: (10, 13), 3: (10, 10)}
    above = spark.createDataFrame([(1, 12)], "seq long, start long")
    with pytest.raises(RoundLimitExceeded):
        iterate_until(above, "start", lambda v: v + 1, lambda v: v == 10, max_rounds=30).collect()


def test_routing_labels(spark):
    df = spark.createDataFrame([(1, 4), (2, -3), (3, 0)], "seq long, value long")
    tagged = split_labels(df, even_odd_rules() + [("small", F.col("value") < 1)])
    got = {r.seq: r.labels for r in tagged.collect()}
    assert got == {1: ["even"], 2: ["odd", "small"], 3: ["even", "small"]}
    routes = sorted((r.route, r.seq) for r in select_route(tagged).collect())
    assert routes == [("even", 1), ("even", 3), ("odd", 2), ("small", 2), ("small", 3)]


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k long")
    assert union_all([a, b]).count() == 3


def test_insert_new_keys_is_idempotent(spark, scratch):
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "seq long, v string")
    insert_new_keys(spark, f"{scratch}/t", batch, ["seq"])
    insert_new_keys(spark, f"{scratch}/t", batch, ["seq"])
    insert_new_keys(spark, f"{scratch}/t", spark.createDataFrame([(3, "c")], "seq long, v string"), ["seq"])
    assert sorted(map(tuple, read_keyed(spark, f"{scratch}/t").collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_latest_wins_merges_in_steps(spark):
    schema = "customer_id string, account_id string, listed_at timestamp, reason string"
    first = spark.createDataFrame([("c", "a1", None, "x"), ("C", None, None, None)], schema)
    second = spark.createDataFrame([("c", None, None, "y"), ("c", "a0", None, "z")], schema)
    step = merge_alarm_listings(merge_alarm_listings(None, first), second)
    once = merge_alarm_listings(None, first.unionByName(second))
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, once.collect()))
    row = [r for r in step.collect() if r.customer_id == "c"][0]
    assert (row.account_id, row.listings) == ("a1", 3)
    assert latest_wins(None, first, ["customer_id"], ["listed_at"], ["reason"], "n").count() == 2
