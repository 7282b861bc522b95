"""Distances, parsing and time helpers on literal values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.functions import haversine_km, local_time, parse_decimal_comma, planar_km, week_start


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((-33.865, 151.2094), (-37.8136, 144.9631), 713.704668),
        ((0.0, 0.0), (1.0, 0.0), 111.194927),
        ((0.0, 179.999), (0.0, -179.999), 0.222390),
        ((0.0, 0.0), (0.0, 180.0), 20015.086796),
        ((-33.865, 151.2094), (-33.865, 151.2194), 0.923310),
    ],
)
def test_haversine_known_values(spark, a, b, km):
    row = spark.range(1).select(
        haversine_km(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])).alias("ab"),
        haversine_km(F.lit(b[0]), F.lit(b[1]), F.lit(a[0]), F.lit(a[1])).alias("ba"),
    ).first()
    assert row["ab"] == pytest.approx(km, abs=1e-6)
    assert row["ab"] == pytest.approx(row["ba"], abs=1e-9)


def test_planar_distance(spark):
    d = spark.range(1).select(planar_km(F.lit(-33.865), F.lit(151.2094), F.lit(-33.865), F.lit(151.2194))).first()[0]
    assert d == pytest.approx(1.11, abs=1e-9)


def test_parse_decimal_comma(spark):
    df = spark.createDataFrame(
        [("-33,865",), ("151.2",), ("x",), ("",), (None,), ("-37,8,1",), ("+5",), (" 5",)], "s STRING"
    )
    got = [r[0] for r in df.select(parse_decimal_comma("s")).collect()]
    assert got == [-33.865, 151.2, None, None, None, None, 5.0, None]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 5, 1),), (dt.date(2022, 5, 2),), (dt.date(2025, 4, 6),)], "d DATE"
    )
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.datetime(2022, 4, 25), dt.datetime(2022, 5, 2), dt.datetime(2025, 3, 31)]


def test_local_time_across_daylight_saving_end(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 4, 5, 15, 30), "Australia/Sydney"), (dt.datetime(2025, 4, 5, 16, 30), "Australia/Sydney"), (dt.datetime(2025, 4, 5, 16, 30), None)],
        "t TIMESTAMP_NTZ, tz STRING",
    )
    got = [r[0] for r in df.select(local_time("t", "tz")).collect()]
    assert got == [dt.datetime(2025, 4, 6, 2, 30), dt.datetime(2025, 4, 6, 2, 30), None]
