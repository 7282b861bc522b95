"""Queries without a fixed output: frequent places against a brute-force version, and the
next-city predictor by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geomarts.functions.geo import PLANAR_KM_PER_DEGREE
from geomarts.operators.locate import located_messages
from geomarts.operators.places import city_steps, frequent_places, predict_next_city
from geomarts.operators.users import user_geo_mart
from geomarts.plans.tables import Tables
from sparkfixtures import data_root


def _cell(lat: float, lon: float, step: float, row: int | None = None) -> tuple[int, int]:
    row = math.floor(lat / step) if row is None else row
    return row, math.floor(lon * max(math.cos(math.radians((row + 0.5) * step)), 1e-6) / step)


def _places(points: list[tuple[float, float]], step: float) -> list[int]:
    """Sizes of a user's places, largest first: every cell climbs to its busiest neighbour until there is none."""
    members = defaultdict(list)
    for point in points:
        members[_cell(*point, step)].append(point)
    busy = lambda cell: (-len(members[cell]), cell)

    def peak(cell):
        lon = sum(p[1] for p in members[cell]) / len(members[cell])
        around = [(row, _cell(0, lon, step, row)[1] + i) for row in range(cell[0] - 1, cell[0] + 2) for i in (-1, 0, 1)]
        best = min((near for near in around if near in members), key=busy)
        return cell if best == cell else peak(best)

    return sorted(Counter(peak(cell) for cell, own in list(members.items()) for _ in own).values(), reverse=True)


def test_frequent_places_match_brute_force(spark, sf0001):
    t = Tables(spark, sf0001)
    msgs = located_messages(t.flat(), t.cities())
    points = defaultdict(list)
    for r in msgs.select("user_id", "lat", "lon").collect():
        points[r["user_id"]].append((r["lat"], r["lon"]))
    got = defaultdict(list)
    for r in frequent_places(msgs, 0.5, 3).orderBy("user_id", "place").collect():
        got[r["user_id"]].append((r["place"], r["visits"], round(r["share"], 12)))
    want = {u: _places(own, 0.5 / PLANAR_KM_PER_DEGREE)[:3] for u, own in points.items()}
    assert got == {u: [(i + 1, n, round(n / len(points[u]), 12)) for i, n in enumerate(sizes)] for u, sizes in want.items()}


def test_a_place_on_the_edge_of_cells_is_one(spark):
    """Made-up positions: 40 around a corner where four cells meet, and 10 at a spot 3 km away."""
    step = 0.5 / PLANAR_KM_PER_DEGREE
    corner = [((100 + i / 50) * step, (70 + j / 50) * step / math.cos(math.radians(100.5 * step))) for i in (-2, -1, 1, 2) for j in range(-5, 6) if j]
    rows = [(1, lat, lon, "a") for lat, lon in corner] + [(1, 106.5 * step, corner[0][1], "b")] * 10
    found = frequent_places(spark.createDataFrame(rows, "user_id long, lat double, lon double, city string")).orderBy("place").collect()
    assert [(r.visits, r.city, r.share) for r in found] == [(40, "a", 0.8), (10, "b", 0.2)]
    assert abs(found[0].lat - 100 * step) < step / 10


def test_city_steps_follow_the_travel_history_without_collecting_it(spark, sf0001):
    t = Tables(spark, sf0001)
    msgs = located_messages(t.flat(), t.cities()).cache()
    want = Counter()
    for r in user_geo_mart(msgs).collect():
        cities = [None, None, *r["travel_array"]]
        want.update((r["user_id"], *step) for step in zip(cities, cities[1:], cities[2:]))
    assert Counter((r["user_id"], r["before"], r["at"], r["city"]) for r in city_steps(msgs).collect()) == want
    assert "collect_list" not in predict_next_city(msgs)._jdf.queryExecution().toString()


def test_next_city_of_hand_worked_users(spark):
    """Made-up users: most go back home after one message from elsewhere; user 9 has just arrived in b."""
    trips = {user: "aabaabaaba" for user in range(8)} | {8: "ccc", 9: "aaab", 10: "b"}
    rows = [(u, i, dt.datetime(2025, 3, 1 + i), city) for u, cities in trips.items() for i, city in enumerate(cities)]
    found = {r.user_id: r for r in predict_next_city(spark.createDataFrame(rows, "user_id long, message_id long, datetime timestamp_ntz, city string")).collect()}
    assert {u: r.predicted_city for u, r in found.items()} == {u: "a" for u in range(8)} | {8: "c", 9: "a", 10: "b"}
    assert found[9].act_city == "b" and found[9].probability == 1.0


def test_next_city_beats_staying_put_on_held_out_messages(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.1"))
    msgs = located_messages(t.flat(), t.cities()).where("datetime is not null")
    order = Window.partitionBy("user_id").orderBy(F.desc("datetime"), F.col("message_id").desc_nulls_first(), F.desc("city"))
    ranked = msgs.withColumn("_rev", F.row_number().over(order)).cache()
    held_out = ranked.where("_rev = 1").select("user_id", F.col("city").alias("actual"))
    rows = predict_next_city(ranked.where("_rev > 1").drop("_rev")).join(held_out, "user_id").toPandas()
    stay, model = (rows["act_city"] == rows["actual"]).mean(), (rows["predicted_city"] == rows["actual"]).mean()
    assert len(rows) > 10_000 and model >= stay + 0.015, (len(rows), model, stay)
