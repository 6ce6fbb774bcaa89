"""Approximate summaries within their stated error bounds, against exact answers."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brook.plans import messages, transactions
from tests.conftest import data_root


def _dir():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_cards_within_bound(spark):
    est = {(r.city, r.day): r.est_cards
           for r in transactions.distinct_cards_per_city_approx_from_tables(spark, _dir()).collect()}
    valid = transactions.valid_transactions(transactions.feed(spark, _dir()))
    exact = {(r.city, r.day): r.n for r in valid.groupBy(F.lower("city").alias("city"),
                                                          F.to_date("arrival_ts").alias("day"))
             .agg(F.count_distinct("card_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1, (k, est[k], n)


def test_quantiles_within_rank_bound(spark):
    got = {r.city: r for r in transactions.amount_quantiles_approx_from_tables(spark, _dir()).collect()}
    valid = transactions.valid_transactions(transactions.feed(spark, _dir()))
    amounts = defaultdict(list)
    for r in valid.select(F.lower("city").alias("city"), "amount").collect():
        amounts[r.city].append(r.amount)
    assert set(got) == set(amounts)
    for city, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[city].txn_count == n
        for q, v in ((0.5, got[city].p50), (0.99, got[city].p99)):
            # the k-th smallest of n values covers the positions (k - 1, k]; ties cover their joint range
            low = vals.index(v)
            high = n - vals[::-1].index(v)
            assert low <= (q + 0.01) * n and high >= (q - 0.01) * n, (city, q, v, low, high, n)


def test_top_words_bounds(spark):
    top = {r.word: r.est_count for r in messages.top_words_approx_from_tables(spark, _dir()).collect()}
    exact = Counter({r.word: r.n for r in messages.word_count_total_from_tables(spark, _dir()).collect()})
    total = sum(exact.values())
    e = 0.001 * total
    assert len(top) <= 100
    ranked = sorted(exact.values(), reverse=True)
    ck = ranked[99] if len(ranked) >= 100 else 0
    for w, c in top.items():
        assert abs(c - exact[w]) <= e
        assert exact[w] >= ck - 2 * e
    for w, c in exact.items():
        if c > ck + 2 * e:
            assert w in top
