"""Join semantics with repeated and null keys, and the requested strategies."""

import pytest

from brook.operators.joins import JoinStrategyError, assert_join_strategy
from brook.plans.people import join_people, lookup_places
from brook.tables import PERSON_NAMES, PERSON_PLACES


@pytest.fixture()
def sides(spark):
    names = spark.createDataFrame([(1, "a", 30), (1, "a2", None), (2, None, 40), (3, "c", 50), (1, "a", 30)],
                                  PERSON_NAMES)
    places = spark.createDataFrame([(1, "X"), (1, None), (2, "Y"), (None, "Z"), (9, "W")], PERSON_PLACES)
    return names, places


def test_inner_pairs(sides):
    rows = sorted(map(tuple, join_people(*sides, "inner").collect()), key=str)
    assert len(rows) == 3 * 2 + 1
    assert (2, None, "Y") in rows


def test_outer_markers(sides):
    left = join_people(*sides, "left").collect()
    assert sorted((r.person_id, r.has_place) for r in left if not r.has_place) == [(3, False)]
    assert any(r.location is None and r.has_place for r in left)
    right = join_people(*sides, "right").collect()
    assert sorted(((r.person_id, r.location) for r in right if not r.has_person), key=str) == [(9, "W"), (None, "Z")]
    full = join_people(*sides, "full").collect()
    assert len(full) == 7 + 1 + 2


@pytest.mark.parametrize("strategy,op,side", [
    ("broadcast_left", "BroadcastHashJoin", "left"),
    ("shuffle_hash_left", "ShuffledHashJoin", "left"),
    ("shuffle_hash_right", "ShuffledHashJoin", "right"),
    ("sort_merge", "SortMergeJoin", None),
])
def test_right_join_strategies(sides, strategy, op, side):
    df = join_people(*sides, "right", strategy)
    assert sorted(map(str, df.collect())) == sorted(map(str, join_people(*sides, "right").collect()))
    assert_join_strategy(df, op, side)


def test_broadcast_right_only_where_possible(sides):
    df = join_people(*sides, "left", "broadcast_right")
    assert_join_strategy(df, "BroadcastHashJoin", "right")
    for how in ("right", "full"):
        with pytest.raises(JoinStrategyError):
            join_people(*sides, how, "broadcast_right")
    with pytest.raises(JoinStrategyError):
        join_people(*sides, "left", "broadcast_left")


def test_lookup_is_semi_and_replicated(sides):
    df = lookup_places(*sides)
    assert sorted(r.person_id for r in df.collect()) == [1, 1, 1, 2]
    assert_join_strategy(df, "BroadcastHashJoin", "right")


def test_replication_beyond_the_limit_is_an_error(spark):
    from brook.operators.joins import keyed_join
    from brook.operators.lookup import ReplicationError

    side = spark.createDataFrame([(1, "x" * 100)], "id long, text string")
    with pytest.raises(ReplicationError, match="bytes"):
        keyed_join(side, side, "id", "inner", "broadcast_right", max_replicated_bytes=50)
    assert keyed_join(side, side, "id", "inner", "broadcast_right").count() == 1
