"""Properties: block splitting and the radius grid change nothing; samples repeat; results do
not depend on partitioning; approximate answers stay within their bounds."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of
from geomarts.operators import social
from geomarts.operators.locate import located_messages
from geomarts.operators.sampling import repeatable_sample
from geomarts.operators.users import user_geo_mart
from geomarts.plans import jobs
from geomarts.plans.tables import Tables


def test_block_split_equals_plain_pairs(spark, sf001):
    subs = social.distinct_subscriptions(Tables(spark, sf001).flat())
    plain = rows_of(social.co_subscriber_pairs(subs, block=10**9))
    split = rows_of(social.co_subscriber_pairs(subs, block=7))
    assert split == plain and len(plain) > 0


def _brute_pairs(points, radius, metric):
    out = {}
    for i, (u, a, b, ch_u) in enumerate(points):
        for v, c, d, ch_v in points[i + 1 :]:
            if u == v or not (ch_u & ch_v):
                continue
            if metric == "haversine":
                p1, p2 = math.radians(a), math.radians(c)
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
                dist = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))
            else:
                dist = 111.0 * math.sqrt((a - c) ** 2 + (b - d) ** 2)
            if dist <= radius:
                out[(min(u, v), max(u, v))] = dist
    return out


@pytest.mark.parametrize("metric", ["haversine", "planar"])
@pytest.mark.parametrize("radius", [0.5, 1.0, 25.0])
def test_grid_join_equals_brute_force(spark, metric, radius):
    rng = random.Random(7)
    # Made-up positions: clusters near the date line, near a pole, on the equator and in a
    # mid-latitude city, so the grid's wrap-around and pole rules are exercised.
    centres = [(0.0, 179.999), (89.99, 10.0), (-33.9, 151.2), (0.0, 0.0), (-89.995, -120.0)]
    points = []
    for uid in range(1, 241):
        la, lo = centres[uid % len(centres)]
        lat = max(-90.0, min(90.0, la + rng.uniform(-0.02, 0.02)))
        lon = lo + rng.uniform(-0.02, 0.02)
        lon = (lon + 180.0) % 360.0 - 180.0
        chans = {rng.randrange(3) for _ in range(2)}
        points.append((uid, lat, lon, chans))
    pos = spark.createDataFrame([(u, a, b) for u, a, b, _ in points], "user_id BIGINT, lat DOUBLE, lon DOUBLE")
    subs = spark.createDataFrame([(c, u) for u, _, _, cs in points for c in cs], "channel_id BIGINT, user_id BIGINT")
    got = {
        (r["user_left"], r["user_right"]): r["distance_km"]
        for r in social.nearby_co_subscribers(subs, pos, radius, metric, block=5).collect()
    }
    want = _brute_pairs(points, radius, metric)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_radius_is_monotone(spark, sf001):
    small = {(r[0], r[1]) for r in jobs.pairs_within_radius(spark, sf001, 0.5).collect()}
    large = {(r[0], r[1]) for r in jobs.pairs_within_radius(spark, sf001, 2.0).collect()}
    assert small <= large


def test_friend_mart_laws(spark, sf001):
    mart = jobs.friend_recommendation_mart(spark, sf001)
    contacts = jobs.contact_pairs(spark, sf001)
    assert mart.where(F.col("user_left") >= F.col("user_right")).count() == 0
    assert mart.join(contacts, ["user_left", "user_right"], "left_semi").count() == 0
    assert mart.count() == mart.select("user_left", "user_right").distinct().count()


def test_sample_is_repeatable_across_partitioning(spark, sf001):
    lm = jobs.located_messages(spark, sf001)
    a = rows_of(repeatable_sample(lm.repartition(3), 0.2, seed=11))
    b = rows_of(repeatable_sample(lm.repartition(7).orderBy(F.rand(5)), 0.2, seed=11))
    n = lm.count()
    assert a == b
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1
    assert repeatable_sample(lm, 1.0).count() == n


def test_a_sample_of_unique_rows_is_the_same_without_their_shuffle(spark, sf001):
    ev = jobs.located_events(spark, sf001)
    known = repeatable_sample(ev, 0.2, seed=3, unique_by=["user_id", "message_id"])
    assert rows_of(known) == rows_of(repeatable_sample(ev, 0.2, seed=3))
    ids = spark.range(1000).select("id", F.when(F.col("id") < 20, 1).alias("value"))
    plan = repeatable_sample(ids, 0.5, unique_by=["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_user_mart_does_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    base = rows_of(user_geo_mart(located_messages(t.flat(), t.cities())))
    shuffled = rows_of(user_geo_mart(located_messages(t.flat().repartition(5).orderBy(F.rand(3)), t.cities())))
    assert base == shuffled


def test_zone_counters_sum_to_located_events(spark, sf001):
    zm = jobs.zone_geo_mart(spark, sf001)
    total = zm.select(sum(F.col(c) for c in ["week_message", "week_reaction", "week_subscription", "week_user"])).groupBy().sum().first()[0]
    assert total == jobs.located_events(spark, sf001).count()
    msgs = jobs.zone_geo_mart_messages_only(spark, sf001).groupBy().sum("week_message").first()[0]
    assert msgs == jobs.located_messages(spark, sf001).count()


def test_travel_counts_sum_to_located_messages(spark, sf001):
    h = jobs.user_travel_history(spark, sf001)
    assert h.groupBy().sum("travel_count").first()[0] == jobs.located_messages(spark, sf001).count()
    assert h.where(F.size("travel_array") != F.col("travel_count")).count() == 0


def test_approx_distinct_senders_within_bounds(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_senders_per_zone_week(spark, sf001).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in jobs.located_events(spark, sf001)
        .where(F.col("event_type") == "message")
        .groupBy("week", "city")
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        bound = 0.05 * n if n >= 1000 else 2 + 0.05 * n
        assert abs(got[k] - n) <= bound


def test_travel_count_quantiles_rank_error(spark, sf001):
    mart = jobs.user_geo_mart(spark, sf001).select("act_city", "travel_count").collect()
    by_city = {}
    for city, n in mart:
        by_city.setdefault(city, []).append(n)
    for r in jobs.approx_travel_count_quantiles(spark, sf001).collect():
        vals = sorted(by_city[r["city"]])
        assert r["users"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            frac = sum(1 for x in vals if x <= v) / len(vals)
            below = sum(1 for x in vals if x < v) / len(vals)
            assert below - 0.01 <= q <= frac + 0.01


def test_approx_zone_counts_from_sample_within_bounds(spark, sf001):
    f = 0.1
    est = {(r[0], r[1]): r for r in jobs.approx_zone_counts_from_sample(spark, sf001, f, 3).collect()}
    cols = ["week_message", "week_reaction", "week_subscription", "week_user"]
    for r in jobs.zone_geo_mart(spark, sf001).collect():
        e = est.get((r[0], r[1]))
        for c in cols:
            got = e[c] if e else 0
            assert abs(got - r[c]) <= 4 * math.sqrt(r[c] * (1 - f) / f) + 1 / f
    full = rows_of(jobs.approx_zone_counts_from_sample(spark, sf001, 1.0))
    assert full == rows_of(jobs.zone_geo_mart(spark, sf001))


def test_components_match_union_find(spark, sf001):
    edges = [(r[0], r[1]) for r in jobs.contact_pairs(spark, sf001).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in parent}
    sizes = {}
    for v, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r[0]: (r[1], r[2]) for r in jobs.contact_graph_components(spark, sf001).collect()}
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}


def test_earliest_messages_are_the_head_of_the_order(spark, sf001):
    got = jobs.earliest_located_messages(spark, sf001, n=50).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 51))
    con = duck(sf001)
    from geomarts.plans.reference_sql import EARLIEST_LOCATED_MESSAGES_SQL

    want = con.execute(EARLIEST_LOCATED_MESSAGES_SQL.replace("LIMIT 100", "LIMIT 50")).fetchall()
    assert [tuple(r)[1:3] for r in got] == [tuple(r)[1:3] for r in want]
    assert jobs.earliest_located_messages(spark, sf001, n=0).count() == 0


def test_repartition_gives_exactly_n_partitions(spark, sf001):
    df = jobs.repartition_located_messages(spark, sf001, n=5)
    assert df.rdd.getNumPartitions() == 5
    assert rows_of(df) == rows_of(jobs.located_messages(spark, sf001))


def test_frequent_places_shares(spark, sf001):
    fp = jobs.frequent_places_per_user(spark, sf001)
    assert fp.where((F.col("share") <= 0) | (F.col("share") > 1) | (F.col("place") > 3)).count() == 0
    assert fp.groupBy("user_id").agg(F.sum("share").alias("s")).where(F.col("s") > 1 + 1e-9).count() == 0
    users = jobs.user_geo_mart(spark, sf001).select("user_id")
    assert fp.select("user_id").distinct().count() == users.count()


def test_next_city_prediction_covers_every_user(spark, sf001):
    pred = jobs.predict_next_city(spark, sf001)
    mart = jobs.user_geo_mart(spark, sf001)
    assert pred.count() == mart.count() == pred.select("user_id").distinct().count()
    assert pred.where(F.col("predicted_city").isNull()).count() == 0
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
