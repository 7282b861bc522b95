"""Pairs of users who share a channel, compared with pairs counted one by one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from geomarts.operators import social


def _tables(spark):
    """Made-up subscriptions and contacts: user 0 follows every channel and writes to every third user."""
    rng = random.Random(5)
    subs = {(c, u) for u in range(1, 40) for c in rng.sample(range(12), rng.randint(1, 5))} | {(c, 0) for c in range(12)}
    contacts = {(0, u) for u in range(3, 40, 3)} | {tuple(sorted(rng.sample(range(1, 50), 2))) for _ in range(150)}
    counts = Counter((a, b) for c in range(12) for a, b in combinations(sorted(u for x, u in subs if x == c), 2))
    return (
        spark.createDataFrame(sorted(subs), "channel_id long, user_id long"),
        spark.createDataFrame(sorted(contacts), "user_left long, user_right long"),
        counts,
        {pair: n for pair, n in counts.items() if pair not in contacts},
    )


@pytest.mark.parametrize("max_listed", [0, 3, 500])
def test_pairs_are_whole_however_many_channels_users_carry(spark, max_listed):
    subs, contacts, counts, uncontacted = _tables(spark)
    found = social.co_subscriber_pairs(subs, 4, max_listed).collect()
    assert sorted(map(tuple, found)) == sorted((*pair, n) for pair, n in counts.items())
    found = social.uncontacted_co_subscribers(subs, contacts, 4, max_listed).collect()
    assert sorted(map(tuple, found)) == sorted((*pair, n) for pair, n in uncontacted.items())


@pytest.mark.parametrize("max_listed", [3, 500])
def test_each_user_of_a_pair_keeps_its_position(spark, max_listed):
    subs, contacts, _, uncontacted = _tables(spark)
    positions = spark.range(1, 35).selectExpr("id user_id", "id / 2 lat", "-id / 1 lon")
    found = social.co_subscriber_pair_positions(subs, contacts, positions, 4, max_listed)
    rows = found.select("user_left", "user_right", "lat_left", "lon_left", "lat_right", "lon_right").collect()
    expected = [(a, b, a / 2, -a, b / 2, -b) for a, b in uncontacted if 1 <= a < 35 and 1 <= b < 35]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_pairs_are_neither_shuffled_nor_sorted(spark):
    subs, contacts, _, _ = _tables(spark)
    positions = spark.range(40).selectExpr("id user_id", "0D lat", "0D lon")
    for pairs in (
        social.co_subscriber_pairs(subs),
        social.uncontacted_co_subscribers(subs, contacts),
        social.co_subscriber_pair_positions(subs, contacts, positions),
    ):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan
        assert "user_left" not in "".join(line for line in plan.splitlines() if "Exchange" in line or "Sort " in line or "Aggregate" in line)
