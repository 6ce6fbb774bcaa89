"""Bucketed running aggregates against a plain Python model, on small
made-up rows with null keys, null values, ties and copies."""

import random

import pytest
from pyspark.sql import functions as F

from brook.operators.counts import count_batches, count_trigger_evict
from brook.operators.running import Measure, running_aggregate, running_transitions


def _rows(seed, n=150):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([None, 1, 5, -3, 7, 7])) for i in range(1, n)]
    # copies of a delivery are equal in every column
    rows += [r for r in rows if r[0] % 17 == 0]
    rnd.shuffle(rows)
    return rows


def _model(rows):
    seen, out, state = set(), {}, {}
    for seq, k, v in sorted(rows):
        if seq in seen:
            continue
        seen.add(seq)
        st = state.setdefault(k, {"s": None, "c": 0, "mn": None, "p": None, "n": 0, "mxb": None})
        mx_before = st["mxb"]
        if v is not None:
            st["s"] = v if st["s"] is None else st["s"] + v
            st["c"] += 1
            st["mn"] = (v, seq) if st["mn"] is None or (v, seq) < st["mn"] else st["mn"]
            st["mxb"] = v if st["mxb"] is None or v > st["mxb"] else st["mxb"]
        st["n"] += 1
        out[seq] = (st["s"], st["c"], st["mn"], st["p"], st["n"], mx_before)
        st["p"] = (seq, v)
    return out


@pytest.mark.parametrize("bucket_rows", [1, 7, 1000])
def test_running_aggregate_matches_model(spark, bucket_rows):
    rows = _rows(bucket_rows)
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = running_aggregate(df, ["k"], ["seq"], F.floor(F.col("seq") / bucket_rows).cast("long"), [
        Measure("s", "sum", F.col("v")), Measure("c", "count", F.col("v")),
        Measure("mn", "min", F.when(F.col("v").isNotNull(), F.struct("v", "seq"))),
        Measure("p", "prev", F.struct("seq", "v")), Measure("n", "count", F.lit(1)),
        Measure("mxb", "max", F.col("v"), inclusive=False)], dedupe_on=["seq"])
    got = {r.seq: (r.s, r.c, None if r.mn is None else (r.mn.v, r.mn.seq),
                   None if r.p is None else (r.p.seq, r.p.v), r.n, r.mxb) for r in out.collect()}
    assert got == _model(rows)


def test_running_aggregate_over_all_rows(spark):
    rows = [(i, (i * 37) % 11) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "seq long, v int")
    out = running_aggregate(df, [], ["seq"], (F.col("seq") / 5).cast("long"),
                            [Measure("mx", "max", F.col("v"), inclusive=False)])
    got = {r.seq: r.mx for r in out.collect()}
    best, want = None, {}
    for seq, v in rows:
        want[seq] = best
        best = v if best is None else max(best, v)
    assert got == want


@pytest.mark.parametrize("bucket_us", [1, 3, 100])
def test_running_transitions_match_model(spark, bucket_us):
    rnd = random.Random(bucket_us)
    cities = ["A", "B", "", "a", None]
    rows = [(i, rnd.choice(["x", "y"]), rnd.choice(cities)) for i in range(1, 120)]
    df = spark.createDataFrame(rows, "seq long, k string, c string")

    def change(prev, cur):
        return prev.isNotNull() & (prev != "") & (cur != prev)

    out = running_transitions(df, ["k"], ["seq"], (F.col("seq") / bucket_us).cast("long"), F.col("c"), change,
                              "n")
    got = {r.seq: r.n for r in out.collect()}
    want, last, count = {}, {}, {}
    for seq, k, c in rows:
        p = last.get(k, "<none>")
        if p != "<none>" and p is not None and p != "" and c is not None and c != p:
            count[k] = count.get(k, 0) + 1
        want[seq] = count.get(k, 0)
        last[k] = c
    assert got == want


def test_count_batches_reset_and_drop_partial(spark):
    rows = [(1 + i % 2, i, i) for i in range(1, 46)]
    df = spark.createDataFrame(rows, "key long, seq long, value long")
    out = count_batches(df, ["key"], "seq", (F.col("seq") / 4).cast("long"), 10,
                        [F.sum("value").alias("total")])
    got = sorted((r.key, r.batch_no, r.total) for r in out.collect())
    # key 2 holds the odd values 1, 3, ..., key 1 the even ones
    assert got == [(1, 1, 110), (1, 2, 310), (2, 1, 100), (2, 2, 300)]


@pytest.mark.parametrize("every,keep", [(5, 2), (3, 5), (4, 4)])
def test_count_trigger_evict_matches_model(spark, every, keep):
    rows = [(("m1", "m2")[i % 2], i, i * 3 % 7) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    out = count_trigger_evict(df, ["k"], "seq", (F.col("seq") / 6).cast("long"), every, keep,
                              [F.sum("v").alias("total"), F.count(F.lit(1)).alias("n")])
    got = sorted((r.k, r.fire_no, r.fire_order, r.total, r.n) for r in out.collect())
    want = []
    for k in ("m1", "m2"):
        seq_rows = [(s, v) for kk, s, v in rows if kk == k]
        for pos in range(every, len(seq_rows) + 1, every):
            kept = seq_rows[max(0, pos - keep):pos]
            want.append((k, pos // every, seq_rows[pos - 1][0], sum(v for _, v in kept), len(kept)))
    assert got == sorted(want)
