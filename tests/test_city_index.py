"""Nearest cities against all distances, for city lists from one to 25,000 made-up cities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.operators.city_index import FEW, city_index, nearest_city
from geomarts.operators.locate import city_distance_matrix

CITIES = "city_id string, city string, city_lat double, city_lng double, city_timezone string"


def made_up_cities(n: int, spread: float) -> np.ndarray:
    """Positions all over the globe, half of them crowded within ``spread`` degrees near the date line."""
    rng = np.random.default_rng(n)
    around = np.column_stack([rng.uniform(-90, 90, n), rng.uniform(-180, 180, n)])
    crowded = np.array([-36.0, 179.8]) + rng.normal(0, spread, (n // 2, 2))
    around[: n // 2] = np.column_stack([crowded[:, 0], (crowded[:, 1] + 180) % 360 - 180])
    return around


def distances(point: np.ndarray, cities: np.ndarray) -> np.ndarray:
    a, b = np.radians(point), np.radians(cities)
    h = np.sin((b[:, 0] - a[0]) / 2) ** 2 + np.cos(a[0]) * np.cos(b[:, 0]) * np.sin((b[:, 1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(h, 1)))


@pytest.mark.parametrize(("n", "spread"), [(1, 1.0), (10, 0.5), (65, 0.2), (400, 0.01), (25_000, 2.0)])
def test_every_list_length_finds_the_nearest(spark, n, spread):
    cities = made_up_cities(n, spread)
    rows = [(str(i), f"c{i:05d}", float(a), float(b), None) for i, (a, b) in enumerate(cities)]
    rng = np.random.default_rng(0)
    points = np.column_stack([rng.uniform(-90, 90, 600), rng.uniform(-180, 180, 600)])
    points[:200] = cities[rng.integers(0, n, 200)] + rng.normal(0, 0.05, (200, 2))
    points[200:206] = [(90, 0), (-90, 45), (0, 180), (0, -180), (12.5, 179.9999), (-89.9, -179.9)]
    points[206:300] = (cities[rng.integers(0, n, 94)] + cities[rng.integers(0, n, 94)]) / 2
    points[:, 0] = points[:, 0].clip(-90, 90)
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)], "point long, lat double, lon double")
    found = nearest_city(df, spark.createDataFrame(rows, CITIES))
    assert "CartesianProduct" not in found._jdf.queryExecution().toString() and "NestedLoop" not in found._jdf.queryExecution().toString()
    got = {r.point: r for r in found.collect()}
    assert len(got) == len(points)
    for i, point in enumerate(points):
        near = distances(point, cities)
        assert got[i].distance_km == pytest.approx(near.min(), abs=1e-6)
        assert near[int(got[i].city_id)] == pytest.approx(near.min(), abs=1e-9)


def test_ties_and_missing_values(spark):
    rows = [(str(i), name, 10.0, 20.0, "UTC") for i, name in enumerate(["b", "a", "a", "c", "d", "e"])] + [("9", "z", 10.0, 22.0, None)]
    assert len(rows) > FEW
    points = spark.createDataFrame([(10.0, 20.5, 1), (None, 20.0, 2), (10.0, None, 3), (10.0, 21.0, 4)], "y double, x double, city_lat int")
    found = nearest_city(points, spark.createDataFrame(rows, CITIES), "y", "x").orderBy("city_lat").collect()
    assert [(r.city_lat, r.city, r.city_id, r.city_timezone) for r in found] == [(1, "a", "1", "UTC"), (4, "a", "1", "UTC")]
    assert nearest_city(points, spark.createDataFrame([], CITIES), "y", "x").count() == 0


def test_an_index_is_built_once_per_content(spark):
    rows = [(str(i), f"c{i}", i * 3.0, i * 5.0, None) for i in range(9)]
    assert city_index(spark.createDataFrame(rows, CITIES)) is city_index(spark.createDataFrame(rows[::-1], CITIES))
    assert city_index(spark.createDataFrame(rows, CITIES)) is not city_index(spark.createDataFrame(rows[1:], CITIES))


def test_all_ordered_pairs_have_a_distance(spark):
    rows = [(str(i), "same", 0.0, float(i), None) for i in range(40)]
    found = city_distance_matrix(spark.createDataFrame(rows, CITIES))
    assert found.count() == found.select("from_city_id", "to_city_id").distinct().count() == 40 * 39
    assert found.where("from_city_id = '0' and to_city_id = '1'").select(F.round("distance_km", 6)).first()[0] == 111.194927
